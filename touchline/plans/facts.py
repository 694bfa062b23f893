"""Facts: team and player performance per match, player snapshots per gameweek.

Each fact has a full-build function and shares one incremental rule: a run
adds only (season, gameweek) partitions the stored fact does not hold yet,
replacing rows with the same unique key.  That rule is why a late match in
an already-loaded gameweek is skipped until the next full refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup_keys, new_partitions_only, point_in_time_join
from touchline.plans.dimensions import gameweek_key, match_key, team_sk_by_code
from touchline.sources.contracts import PLAYERMATCHSTATS_COLUMNS

PARTITION_KEYS = ("season", "gameweek")

FACT_MATCH_TEAM_COLUMNS = [
    "match_sk", "team_sk", "opponent_team_sk", "gameweek_sk", "match_id", "season", "gameweek",
    "kickoff_time", "is_home", "team_code", "opponent_team_code", "team_elo", "opponent_team_elo",
    "score", "opponent_score", "possession", "expected_goals_xg", "total_shots", "shots_on_target",
    "big_chances", "accurate_passes", "tackles_won_pct", "duels_won", "yellow_cards", "red_cards",
]
FACT_MATCH_TEAM_KEY = ("match_sk", "team_sk")


def fact_match_team_performance(unpivoted: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Full build: one row per side of every match with its keys.

    Match and gameweek keys are hashes of columns the row already has (the
    match and gameweek dimensions hold every staged match, so a lookup could
    never miss); team keys are looked up by (team code, season).
    """
    teams = team_sk_by_code(dim_team)
    df = lookup_keys(unpivoted, teams, {"team_code": "team_code", "season": "season"}, {"team_sk": "team_sk"})
    df = lookup_keys(df, teams, {"opponent_team_code": "team_code", "season": "season"},
                     {"team_sk": "opponent_team_sk"})
    return (df.withColumn("match_sk", match_key())
            .withColumn("gameweek_sk", gameweek_key())
            .select(*FACT_MATCH_TEAM_COLUMNS))


FACT_PLAYER_MATCH_COLUMNS = (
    ["player_sk", "match_sk", "team_sk", "player_id", "match_id", "season", "gameweek"]
    + [c for c in PLAYERMATCHSTATS_COLUMNS if c not in ("player_id", "match_id")]
)


def fact_player_match_performance(stg_playermatchstats: DataFrame, dim_match: DataFrame,
                                  dim_player: DataFrame) -> DataFrame:
    """Full build: player rows of known matches, attached to the player version
    valid at the match's gameweek (both ends inclusive)."""
    matches = dim_match.select("match_id", "match_sk", "season", "gameweek")
    df = stg_playermatchstats.join(matches, "match_id", "inner")
    df = point_in_time_join(df, dim_player, {"player_id": "player_id", "season": "season"}, "gameweek",
                            "gameweek_effective_from", "gameweek_effective_to",
                            {"player_sk": "player_sk", "team_sk": "team_sk"})
    return df.select(*FACT_PLAYER_MATCH_COLUMNS)


FACT_SNAPSHOT_COLUMNS = [
    "player_sk", "gameweek_sk", "id", "season", "gameweek", "status_detailed", "status",
    "chance_of_playing_next_round", "now_cost", "cost_change_event", "selected_by_percent",
    "total_points", "event_points", "form", "bonus", "bps", "expected_goals", "expected_assists",
    "influence", "creativity", "threat", "ict_index", "transfers_in", "transfers_out", "news",
    "minutes", "goals_scored", "assists", "clean_sheets", "starts",
]


def fact_player_gameweek_snapshot(stg_playerstats: DataFrame, dim_gameweek: DataFrame,
                                  dim_player: DataFrame) -> DataFrame:
    """Full build: one row per staged game-data snapshot, values passed through."""
    # One row per observed season and gameweek: bounded, safe to broadcast.
    gws = F.broadcast(dim_gameweek.select(F.col("gameweek_number").cast("bigint").alias("gw"),
                                          F.col("season").alias("gw_season"), "gameweek_sk"))
    df = lookup_keys(stg_playerstats, gws, {"gameweek": "gw", "season": "gw_season"},
                     {"gameweek_sk": "gameweek_sk"})
    df = point_in_time_join(df, dim_player, {"id": "player_id", "season": "season"}, "gameweek",
                            "gameweek_effective_from", "gameweek_effective_to", {"player_sk": "player_sk"})
    return df.select(*FACT_SNAPSHOT_COLUMNS)


def incremental_fact(new_rows: DataFrame, existing: DataFrame | None,
                     unique_key: Sequence[str] | None = None,
                     partition_keys: Sequence[str] = PARTITION_KEYS,
                     full_refresh: bool = False) -> DataFrame:
    """The stored fact after one incremental run.

    A first run or a full refresh is the full build.  Otherwise only rows of
    (season, gameweek) partitions absent from ``existing`` are added; stored
    rows with the same ``unique_key`` as an added row are replaced.
    """
    if existing is None or full_refresh:
        return new_rows
    added = new_partitions_only(new_rows, existing, partition_keys)
    kept = existing
    if unique_key:
        kept = existing.join(added.select(*unique_key).distinct(), list(unique_key), "left_anti")
    return kept.unionByName(added)
