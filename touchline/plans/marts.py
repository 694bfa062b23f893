"""Marts: team results per gameweek and season, player form and season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import full_name, safe_ratio
from touchline.operators.aggregates import result_aggs
from touchline.operators.joins import lookup_keys, point_in_time_join
from touchline.operators.windows import rank_standings
from touchline.plans.ingest import latest_batches

MART_TEAM_GAMEWEEK_COLUMNS = [
    "team_sk", "gameweek_sk", "team_code", "season", "gameweek", "team_name", "short_name",
    "matches_played", "wins", "draws", "losses", "points", "goals_for", "goals_against",
    "goal_difference", "expected_goals", "total_shots", "shots_on_target", "big_chances", "avg_possession",
]


def mart_team_gameweek_summary(fact: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Team × gameweek results and attacking totals; several matches add up.

    Season and gameweek are the fact's own copies of the match's values, so
    the match dimension is not joined again.
    """
    teams = dim_team.select("team_sk", F.col("name").alias("team_name"), "short_name",
                            F.col("team_code").alias("dim_team_code"))
    df = fact.join(teams, "team_sk", "left")
    agg = df.groupBy("team_sk", "gameweek_sk", F.col("dim_team_code").alias("team_code"), "season",
                     "gameweek", "team_name", "short_name").agg(
        *result_aggs(),
        F.sum("expected_goals_xg").alias("expected_goals"),
        F.sum("total_shots").alias("total_shots"),
        F.sum("shots_on_target").alias("shots_on_target"),
        F.sum("big_chances").alias("big_chances"),
        F.avg("possession").alias("avg_possession"),
    )
    return agg.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).select(
        *MART_TEAM_GAMEWEEK_COLUMNS)


MART_TEAM_SEASON_COLUMNS = [
    "team_sk", "team_code", "competition", "team_name", "short_name", "season", "played", "won",
    "drawn", "lost", "goals_for", "goals_against", "goal_difference", "points", "total_expected_goals",
    "season_avg_possession", "league_position",
]


def mart_team_season_summary(gameweek_summary: DataFrame, team_competitions: DataFrame) -> DataFrame:
    """The league table: season totals re-aggregated from gameweek totals.

    Possession is the unweighted mean of the gameweek means.  Position ranks
    within (competition, season) by points, goal difference and goals for.
    """
    agg = gameweek_summary.groupBy("team_sk", "team_code", "team_name", "short_name", "season").agg(
        F.sum("matches_played").alias("played"),
        F.sum("wins").alias("won"),
        F.sum("draws").alias("drawn"),
        F.sum("losses").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("goal_difference").alias("goal_difference"),
        F.sum("points").alias("points"),
        F.sum("expected_goals").alias("total_expected_goals"),
        F.avg("avg_possession").alias("season_avg_possession"),
    )
    agg = lookup_keys(agg, team_competitions, {"team_code": "team_code", "season": "season"},
                      {"competition": "competition"})
    ranked = rank_standings(agg, ["competition", "season"], ["points", "goal_difference", "goals_for"],
                            "league_position")
    return ranked.select(*MART_TEAM_SEASON_COLUMNS)


MART_PLAYER_FORM_COLUMNS = [
    "player_sk", "player_id", "display_name", "position", "season", "gameweek", "total_minutes",
    "goals", "assists", "expected_goals", "expected_assists", "goal_involvements", "rolling_3_gw_goals",
]


def mart_player_form(fact: DataFrame, dim_player: DataFrame, window_rows: int = 3) -> DataFrame:
    """Player version × gameweek totals and a rolling goal sum over rows.

    The rolling sum covers this row and the two before it of the same
    player version, ordered by gameweek: rows, not calendar gameweeks.  Rows
    without a player version get no rolling value, so they never form one
    giant window partition.
    """
    players = dim_player.select("player_sk", F.col("player_id").alias("dim_player_id"),
                                "display_name", "position")
    df = fact.join(players, "player_sk", "left")
    agg = df.groupBy("player_sk", F.col("dim_player_id").alias("player_id"), "display_name", "position",
                     "season", "gameweek").agg(
        F.sum("minutes_played").alias("total_minutes"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("xg").alias("expected_goals"),
        F.sum("xa").alias("expected_assists"),
        F.sum(F.col("goals") + F.col("assists")).alias("goal_involvements"),
    )
    # Rows without a version each get their own window partition (their
    # grouping key is unique per season and gameweek), so no single task
    # ever holds all of them.
    lone = F.when(F.col("player_sk").isNull(), F.struct("season", "gameweek"))
    w = (Window.partitionBy("player_sk", lone).orderBy("gameweek")
         .rowsBetween(-(window_rows - 1), Window.currentRow))
    rolling = F.when(F.col("player_sk").isNotNull(), F.sum("goals").over(w))
    return agg.withColumn("rolling_3_gw_goals", rolling).select(*MART_PLAYER_FORM_COLUMNS)


# Season totals of the player summary: output name → fact column.
SEASON_TOTALS = {
    "total_minutes": "minutes_played", "total_goals": "goals", "total_assists": "assists",
    "total_shots": "total_shots", "total_shots_on_target": "shots_on_target", "total_xg": "xg",
    "total_xa": "xa", "total_xgot": "xgot", "total_successful_dribbles": "successful_dribbles",
    "total_big_chances_missed": "big_chances_missed",
    "total_touches_opposition_box": "touches_opposition_box", "total_touches": "touches",
    "total_accurate_passes": "accurate_passes", "total_chances_created": "chances_created",
    "total_accurate_crosses": "accurate_crosses", "total_tackles_won": "tackles_won",
    "total_interceptions": "interceptions", "total_recoveries": "recoveries",
    "total_blocks": "blocks", "total_clearances": "clearances", "total_duels_won": "duels_won",
    "total_duels_lost": "duels_lost", "total_ground_duels_won": "ground_duels_won",
    "total_aerial_duels_won": "aerial_duels_won", "total_was_fouled": "was_fouled",
    "total_fouls_committed": "fouls_committed", "total_saves": "saves",
    "total_goals_conceded": "goals_conceded", "total_tackles": "tackles",
    "total_team_goals_conceded": "team_goals_conceded", "total_penalties_scored": "penalties_scored",
    "total_penalties_missed": "penalties_missed", "total_dispossessed": "dispossessed",
    "total_corners": "corners", "total_distance_covered": "distance_covered",
    "total_defensive_contributions": "defensive_contributions",
}

# Per-90 rates: output prefix → season total it divides by minutes.
PER_90 = {
    "goals": "total_goals", "assists": "total_assists", "xg": "total_xg", "xa": "total_xa",
    "xgot": "total_xgot", "shots": "total_shots", "chances_created": "total_chances_created",
    "touches_opp_box": "total_touches_opposition_box", "tackles_won": "total_tackles_won",
    "interceptions": "total_interceptions",
}


def mart_player_season_summary(fact: DataFrame, dim_player: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Player version × season: appearances, season totals, per-90 rates.

    Appearances count every fact row, zero-minute rows included; starts are
    rows with start_min = 0 and substitute appearances rows with start_min
    > 0.  Rates divide summed measures by summed minutes, × 90, to two
    places (null at zero minutes); the duel win rate is won ÷ (won + lost) ×
    100 to one place.
    """
    players = dim_player.select("player_sk", F.col("player_id").alias("p_player_id"),
                                F.col("season_sk").alias("p_season_sk"), F.col("team_sk").alias("p_team_sk"),
                                "first_name", "second_name", "display_name", "position")
    teams = dim_team.select(F.col("team_sk").alias("t_team_sk"), F.col("name").alias("team_name"),
                            F.col("short_name").alias("team_short_name"))
    df = fact.join(players, "player_sk", "left")
    df = df.join(teams, F.col("p_team_sk") == F.col("t_team_sk"), "left")
    group = [F.col("player_sk"), F.col("p_player_id").alias("player_id"), "season",
             F.col("p_season_sk").alias("season_sk"), F.col("p_team_sk").alias("team_sk"),
             "first_name", "second_name", "display_name", "position", "team_name", "team_short_name"]
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(F.col("start_min") == 0).alias("starts"),
        F.count_if(F.col("start_min") > 0).alias("substitute_appearances"),
        *[F.sum(src).alias(out) for out, src in SEASON_TOTALS.items()],
    )
    rates = [safe_ratio(F.col(total), F.col("total_minutes"), 90.0, 2).alias(f"{name}_per_90")
             for name, total in PER_90.items()]
    duel = safe_ratio(F.col("total_duels_won"), F.col("total_duels_won") + F.col("total_duels_lost"),
                      100.0, 1).alias("duel_win_rate_pct")
    return agg.select(
        "player_sk", "player_id", "season", "season_sk", "team_sk", "first_name", "second_name",
        "display_name", full_name("first_name", "second_name").alias("full_name"), "position",
        "team_name", "team_short_name", "matches_played", "starts", "substitute_appearances",
        *SEASON_TOTALS.keys(), duel, *rates)


# Season totals of the match details feed → the measure each one sums, and the places it is rounded to.
DETAIL_TOTALS = {
    "total_offsides": ("offsides", None), "total_final_third_passes": ("final_third_passes", None),
    "total_accurate_long_balls": ("accurate_long_balls", None),
    "total_headed_clearances": ("headed_clearances", None), "total_dribbled_past": ("dribbled_past", None),
    "total_saves_inside_box": ("saves_inside_box", None), "total_xgot_faced": ("xgot_faced", 2),
    "total_goals_prevented": ("goals_prevented", 2), "total_sweeper_actions": ("sweeper_actions", None),
    "total_high_claims": ("high_claim", None), "total_sprints": ("number_of_sprints", None),
    "total_sprinting_distance": ("sprinting_distance", 3),
}


def mart_player_season_details(details: DataFrame, matches: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Player version × season: totals of the match details feed.

    ``details`` are landed rows, of which each gameweek folder's latest
    landing counts.  A row belongs to the season and gameweek of its match,
    and rows of unknown matches are left out.  Rows without a player version
    add up to one row per season.
    """
    measures = [c for c, _ in DETAIL_TOTALS.values()]
    landed = latest_batches(details).dropDuplicates().select("player_id", "match_id", *measures)
    rows = landed.join(matches.select("match_id", "season", "gameweek"), "match_id")
    rows = point_in_time_join(rows, dim_player, {"player_id": "player_id", "season": "season"}, "gameweek",
                              "gameweek_effective_from", "gameweek_effective_to", {"player_sk": "player_sk"})
    totals = rows.groupBy("player_sk", "season").agg(*(
        (F.sum(c) if places is None else F.round(F.sum(c), places)).alias(total)
        for total, (c, places) in DETAIL_TOTALS.items()))
    versions = dim_player.select("player_sk", "player_id", "gameweek_effective_from", "display_name", "position")
    return totals.join(versions, "player_sk", "left").select(
        "player_id", "season", F.col("gameweek_effective_from").cast("int").alias("gameweek_effective_from"),
        "display_name", "position", *DETAIL_TOTALS)
