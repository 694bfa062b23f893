"""Intermediate models: spines, side-neutral matches, type-2 player history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import season_label
from touchline.operators.reshape import unpivot_sides
from touchline.operators.windows import (
    extend_last_period,
    flag_changes,
    flag_current_version,
    flag_latest,
    flag_latest_nested,
    number_runs,
)

SEASON_LAST_GAMEWEEK = 38


def int_season_spine(stg_matches: DataFrame) -> DataFrame:
    """One row per season with a match: label and current flag."""
    seasons = stg_matches.select(F.col("season").alias("season_id")).distinct()
    return flag_latest(seasons, "season_id").select(
        "season_id", season_label("season_id").alias("season_label"), "is_current")


def int_gameweek_spine(stg_matches: DataFrame) -> DataFrame:
    """One row per observed (season, gameweek); the latest of the latest season is current."""
    gws = stg_matches.select("season", F.col("gameweek").cast("int").alias("gameweek_number")).distinct()
    return flag_latest_nested(gws, "season", "gameweek_number").select(
        "season", "gameweek_number", "is_current")


SPINE_TEAM_COLUMNS = [
    "team_code", "team_id", "name", "short_name", "season", "strength", "strength_overall_home",
    "strength_overall_away", "strength_attack_home", "strength_attack_away",
    "strength_defence_home", "strength_defence_away",
]


def int_team_season_spine(stg_teams: DataFrame) -> DataFrame:
    """Team identity and strengths per season; the latest season is current."""
    return flag_latest(stg_teams.select(*SPINE_TEAM_COLUMNS), "season", "is_current")


UNPIVOT_SIDED = {
    "team_code": ("home_team", "away_team"),
    "team_elo": ("home_team_elo", "away_team_elo"),
    "score": ("home_score", "away_score"),
    "possession": ("home_possession", "away_possession"),
    "expected_goals_xg": ("home_expected_goals_xg", "away_expected_goals_xg"),
    "total_shots": ("home_total_shots", "away_total_shots"),
    "shots_on_target": ("home_shots_on_target", "away_shots_on_target"),
    "big_chances": ("home_big_chances", "away_big_chances"),
    "accurate_passes": ("home_accurate_passes", "away_accurate_passes"),
    "tackles_won_pct": ("home_tackles_won_pct", "away_tackles_won_pct"),
    "duels_won": ("home_duels_won", "away_duels_won"),
    "yellow_cards": ("home_yellow_cards", "away_yellow_cards"),
    "red_cards": ("home_red_cards", "away_red_cards"),
}
UNPIVOT_MIRRORED = {
    "opponent_team_code": "team_code",
    "opponent_team_elo": "team_elo",
    "opponent_score": "score",
}
UNPIVOT_COLUMNS = [
    "match_id", "season", "gameweek", "kickoff_time", "is_home", "team_code", "opponent_team_code",
    "team_elo", "opponent_team_elo", "score", "opponent_score", "possession", "expected_goals_xg",
    "total_shots", "shots_on_target", "big_chances", "accurate_passes", "tackles_won_pct",
    "duels_won", "yellow_cards", "red_cards",
]


def int_match_team_unpivoted(stg_matches: DataFrame) -> DataFrame:
    """Two side-neutral rows per match, each with its opponent's team, rating and score."""
    return unpivot_sides(stg_matches, ["match_id", "season", "gameweek", "kickoff_time"],
                         UNPIVOT_SIDED, UNPIVOT_MIRRORED, order=UNPIVOT_COLUMNS)


HISTORY_COLUMNS = [
    "player_id", "first_name", "second_name", "display_name", "position", "team_code", "season",
    "gameweek_effective_from", "gameweek_effective_to", "is_current",
]


def int_player_team_history(stg_players: DataFrame, horizon: int = SEASON_LAST_GAMEWEEK) -> DataFrame:
    """Type-2 history: one row per unbroken run of team and position in a season.

    A snapshot starts a new run when its team differs from the previous
    snapshot's, or else its position does (null compares as no change).  The
    season's last run is extended to ``horizon``.  The lag, running sum and
    grouping share one partitioning by (player_id, season).
    """
    keys = ["player_id", "season"]
    snaps = stg_players.select(
        "player_id", "season", "gameweek", "first_name", "second_name",
        F.col("official_fpl_display_name").alias("display_name"),
        F.col("official_fpl_position").alias("position"),
        F.col("official_fpl_team_code").alias("team_code"))
    flagged = flag_changes(snaps, keys, ["gameweek"], ["team_code", "position"])
    runs = number_runs(flagged, keys, ["gameweek"])
    periods = runs.groupBy(*keys, "run_id").agg(
        F.min("first_name").alias("first_name"),
        F.min("second_name").alias("second_name"),
        F.min("display_name").alias("display_name"),
        F.min("position").alias("position"),
        F.min("team_code").alias("team_code"),
        F.min("gameweek").cast("int").alias("gameweek_effective_from"),
        F.max("gameweek").cast("int").alias("gameweek_effective_to"),
    )
    periods = extend_last_period(periods, keys, "gameweek_effective_from", "gameweek_effective_to", horizon)
    periods = flag_current_version(periods, ["player_id"],
                                   [F.col("season").desc(), F.col("gameweek_effective_from").desc()])
    return periods.select(*HISTORY_COLUMNS)
