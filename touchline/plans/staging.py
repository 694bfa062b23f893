"""Staging models: bronze tables shaped for modelling.

Each function takes a bronze DataFrame and returns a DataFrame; staging
views are inlined by the optimizer into whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import decode_status, recode_value
from touchline.operators.windows import newest_then_smallest
from touchline.sources.contracts import MATCH_COLUMNS, PLAYERMATCHSTATS_COLUMNS, PLAYERSTATS_COLUMNS

TRACKING_COLUMNS = ("home_distance_covered", "away_distance_covered", "home_top_speed", "away_top_speed")

STG_MATCH_COLUMNS = [c for c in MATCH_COLUMNS if c != "tournament" and c not in TRACKING_COLUMNS] + ["season"]


def stg_matches(bronze: DataFrame) -> DataFrame:
    """Bronze matches without competition, tournament, tracking and load time."""
    return bronze.select(*STG_MATCH_COLUMNS)


def stg_players(bronze: DataFrame) -> DataFrame:
    """One row per (player_id, season, gameweek) with the official name, team
    and position; 'Unknown' positions (team managers) become 'Manager'."""
    deduped = newest_then_smallest(
        bronze.select("player_id", "season", "gameweek", "ingested_at", "player_code", "first_name",
                      "second_name", "web_name", "team_code", "position", "competition"),
        ["player_id", "season", "gameweek"])
    return deduped.select(
        "player_id", "first_name", "second_name",
        F.col("web_name").alias("official_fpl_display_name"),
        F.col("team_code").alias("official_fpl_team_code"),
        recode_value("position", "Unknown", "Manager").alias("official_fpl_position"),
        "season", "gameweek", "ingested_at",
    )


TEAM_COLUMNS = [
    "team_code", "team_id", "name", "short_name", "strength", "strength_overall_home",
    "strength_overall_away", "strength_attack_home", "strength_attack_away",
    "strength_defence_home", "strength_defence_away", "pulse_id", "fotmob_name", "season", "ingested_at",
]


def _renamed_teams(bronze: DataFrame) -> DataFrame:
    return bronze.withColumnsRenamed({"code": "team_code", "id": "team_id"})


def stg_teams(bronze: DataFrame) -> DataFrame:
    """One row per (team_code, team_id, season): newest load, then smallest row."""
    renamed = _renamed_teams(bronze)
    order = ["team_code", "team_id", "season", "ingested_at"] + [
        c for c in TEAM_COLUMNS if c not in ("team_code", "team_id", "season", "ingested_at")] + ["competition"]
    deduped = newest_then_smallest(renamed.select(*order), ["team_code", "team_id", "season"])
    return deduped.select(*TEAM_COLUMNS)


def team_competitions(bronze_teams: DataFrame) -> DataFrame:
    """The competition of each (team_code, season), from the staged team rows.

    A code seen in two competitions in one season takes the smallest name.
    """
    renamed = _renamed_teams(bronze_teams)
    return renamed.groupBy("team_code", "season").agg(F.min("competition").alias("competition"))


def stg_playermatchstats(bronze: DataFrame) -> DataFrame:
    """The feed's statistic columns only; repeated rows stay repeated."""
    return bronze.select(*PLAYERMATCHSTATS_COLUMNS)


PLAYERSTATS_STAGED = [
    "id", "status", "gameweek", "chance_of_playing_next_round", "now_cost", "cost_change_event",
    "selected_by_percent", "total_points", "event_points", "form", "bonus", "bps", "expected_goals",
    "expected_assists", "influence", "creativity", "threat", "ict_index", "transfers_in",
    "transfers_out", "news", "minutes", "goals_scored", "assists", "clean_sheets", "starts",
]


def distinct_playerstats(bronze: DataFrame) -> DataFrame:
    """One bronze row per (id, season, gameweek), with its competition."""
    keep = list(PLAYERSTATS_COLUMNS) + ["competition", "season", "ingested_at"]
    return newest_then_smallest(bronze.select(*keep), ["id", "season", "gameweek"])


def stg_playerstats(bronze: DataFrame) -> DataFrame:
    """One row per (id, season, gameweek) with the decoded availability status."""
    return distinct_playerstats(bronze).select(*PLAYERSTATS_STAGED, decode_status("status").alias("status_detailed"),
                          "season", "ingested_at")


def stg_fixtures(bronze: DataFrame) -> DataFrame:
    """The fixture list with is_-prefixed flags; gameweek is the folder's."""
    return bronze.select(
        "kickoff_time", "home_team", "home_team_elo", "away_team", "away_team_elo",
        F.col("finished").alias("is_finished"), "match_id", "tournament", "fotmob_id",
        F.col("stats_processed").alias("is_stats_processed"),
        F.col("player_stats_processed").alias("is_player_stats_processed"),
        "home_score", "away_score", "home_possession", "away_possession",
        "home_expected_goals_xg", "away_expected_goals_xg", "home_total_shots", "away_total_shots",
        "season", "gameweek", "ingested_at",
    )


def stg_player_gameweek_stats(bronze: DataFrame) -> DataFrame:
    """Per-gameweek player statistics with decoded status; no dedupe."""
    return bronze.select(
        "id", "first_name", "second_name", "web_name", "status", "news", "now_cost", "total_points",
        "event_points", "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "bonus",
        F.col("bps").alias("total_bonus_point_system_score"), "influence", "creativity", "threat",
        "ict_index", "expected_goals", "expected_assists", decode_status("status").alias("status_detailed"),
        "season", "gameweek", "ingested_at",
    )
