"""Dimensions with deterministic surrogate keys.

Keys are MD5 hashes of business columns, so they are computed where they
are needed instead of being looked up: a fact that knows a match id knows
its match key without joining the match dimension.  Lookups remain only
where a miss must give null (a team code the team dimension lacks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import surrogate_key
from touchline.operators.joins import lookup_keys


def season_key(col: str = "season") -> F.Column:
    return surrogate_key(col)


def gameweek_key(gameweek: str = "gameweek", season: str = "season") -> F.Column:
    return surrogate_key(F.col(gameweek).cast("int"), season)


def team_key(team_id: str = "team_id", season: str = "season") -> F.Column:
    return surrogate_key(team_id, season)


def match_key(match_id: str = "match_id") -> F.Column:
    return surrogate_key(match_id)


def player_key(player_id: str = "player_id", season: str = "season",
               start: str = "gameweek_effective_from") -> F.Column:
    return surrogate_key(player_id, season, start)


def dim_season(int_season_spine: DataFrame) -> DataFrame:
    return int_season_spine.select(season_key("season_id").alias("season_sk"),
                                   "season_id", "season_label", "is_current")


def _season_lookup(df: DataFrame, dim_season: DataFrame, season_col: str = "season") -> DataFrame:
    """season_sk of the season, null when the season dimension lacks it."""
    return lookup_keys(df, dim_season, {season_col: "season_id"}, {"season_sk": "season_sk"})


def dim_gameweek(int_gameweek_spine: DataFrame, dim_season: DataFrame) -> DataFrame:
    with_season = _season_lookup(int_gameweek_spine, F.broadcast(dim_season))
    return with_season.select(gameweek_key("gameweek_number").alias("gameweek_sk"), "season_sk",
                              "season", "gameweek_number", "is_current")


DIM_TEAM_COLUMNS = [
    "team_sk", "season_sk", "team_code", "team_id", "name", "short_name", "season", "strength",
    "strength_overall_home", "strength_overall_away", "strength_attack_home", "strength_attack_away",
    "strength_defence_home", "strength_defence_away", "is_current",
]


def dim_team(int_team_season_spine: DataFrame, dim_season: DataFrame) -> DataFrame:
    """Keyed by (team_id, season); other models look teams up by (team_code, season)."""
    with_season = _season_lookup(int_team_season_spine, F.broadcast(dim_season))
    return with_season.withColumn("team_sk", team_key()).select(*DIM_TEAM_COLUMNS)


DIM_PLAYER_COLUMNS = [
    "player_sk", "team_sk", "season_sk", "player_id", "first_name", "second_name", "display_name",
    "position", "team_code", "season", "gameweek_effective_from", "gameweek_effective_to", "is_current",
]


def dim_player(int_player_team_history: DataFrame, dim_team: DataFrame) -> DataFrame:
    """One row per history period; team and season keys come from the team row."""
    joined = lookup_keys(int_player_team_history, dim_team, {"team_code": "team_code", "season": "season"},
                         {"team_sk": "team_sk", "season_sk": "season_sk"})
    return joined.withColumn("player_sk", player_key()).select(*DIM_PLAYER_COLUMNS)


DIM_MATCH_COLUMNS = [
    "match_sk", "match_id", "season", "gameweek", "kickoff_time", "home_team_sk", "away_team_sk",
    "gameweek_sk", "season_sk", "home_team_code", "away_team_code", "home_score", "away_score",
    "home_team_elo", "away_team_elo", "finished", "stats_processed", "player_stats_processed",
]


def team_sk_by_code(dim_team: DataFrame) -> DataFrame:
    """(team_code, season) → team_sk, the lookup other models use."""
    return dim_team.select("team_code", "season", "team_sk")


def dim_match(stg_matches: DataFrame, dim_team: DataFrame, dim_gameweek: DataFrame,
              dim_season: DataFrame) -> DataFrame:
    """One row per match with home, away, gameweek and season keys (null on a miss)."""
    teams = team_sk_by_code(dim_team)
    df = stg_matches.select("match_id", "season", "gameweek", "kickoff_time",
                            F.col("home_team").alias("home_team_code"),
                            F.col("away_team").alias("away_team_code"),
                            "home_score", "away_score", "home_team_elo", "away_team_elo",
                            "finished", "stats_processed", "player_stats_processed")
    df = lookup_keys(df, teams, {"home_team_code": "team_code", "season": "season"}, {"team_sk": "home_team_sk"})
    df = lookup_keys(df, teams, {"away_team_code": "team_code", "season": "season"}, {"team_sk": "away_team_sk"})
    # Gameweek and season dimensions hold one row per observed season and
    # gameweek: bounded by 38 per season, so broadcasting them is safe.
    df = lookup_keys(df, F.broadcast(dim_gameweek.select(
        F.col("gameweek_number").cast("bigint").alias("gameweek_number"), "season", "gameweek_sk")),
        {"gameweek": "gameweek_number", "season": "season"}, {"gameweek_sk": "gameweek_sk"})
    df = _season_lookup(df, F.broadcast(dim_season))
    return df.withColumn("match_sk", match_key()).select(*DIM_MATCH_COLUMNS)
