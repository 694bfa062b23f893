"""Load checks, feed audits and the warehouse's declared data tests.

Load checks look at each partition's latest landed batch (exact repeats
once) and at the bronze rows under its replace key:

* partition not empty   — the batch has at least one valid row
* quarantine rate       — rejected ÷ (valid + rejected) ≤ 5 %, warning only
* rows loaded           — bronze holds rows under a partition that landed
* row count matches     — the batch's valid rows equal bronze's rows

Feed audits read the landed tables as they are: row counts, repeated rows,
column profiles, and batches that bronze constraints would refuse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.aggregates import numeric_columns, profile_columns
from touchline.operators.joins import find_orphans
from touchline.operators.quality import ModelTests, run_tests
from touchline.plans.ingest import (
    ERROR_COLUMN,
    LOAD_GAMEWEEK,
    RULE_DUPLICATE_ID,
    RULE_OTHER_PARTITION,
    IngestResult,
    latest_batches,
    local_violations,
    replace_key,
)
from touchline.sources.contracts import PLAYER_POSITIONS, PLAYER_STATUSES, REPLACE_SEASON, TEAM_STRENGTHS

QUARANTINE_LIMIT = 0.05
PARTITION = ["competition", "season", LOAD_GAMEWEEK]


def latest_batch_counts(result: IngestResult) -> DataFrame:
    """Valid and rejected rows of each partition's latest batch."""
    latest = latest_batches(result.batches, ["competition", "season", "gw_folder"])
    return latest.groupBy(*PARTITION, "landed_at").agg(
        F.sum("rows_valid").alias("valid"), F.sum("rows_rejected").alias("rejected"))


def _with_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), *df.columns)


def quarantine_rate_check(result: IngestResult, threshold: float = QUARANTINE_LIMIT) -> DataFrame:
    counts = latest_batch_counts(result)
    rate = F.coalesce(F.try_divide(F.col("rejected").cast("double"),
                                   (F.col("valid") + F.col("rejected")).cast("double")), F.lit(0.0))
    out = counts.select(*PARTITION, "valid", "rejected", rate.alias("rate"))
    out = out.withColumn("passed", F.col("rate") <= threshold).withColumn("severity", F.lit("warn"))
    return _with_dataset(out.withColumnRenamed(LOAD_GAMEWEEK, "gameweek"), result.contract.dataset)


def partition_not_empty(result: IngestResult) -> DataFrame:
    counts = latest_batch_counts(result)
    out = counts.select(*PARTITION, F.col("valid").alias("valid_rows"), (F.col("valid") > 0).alias("passed"))
    return _with_dataset(out.withColumnRenamed(LOAD_GAMEWEEK, "gameweek"), result.contract.dataset)


def _bronze_counts(result: IngestResult, bronze: DataFrame) -> tuple[DataFrame, list[str]]:
    rk = replace_key(result.contract)
    return bronze.groupBy(*rk).agg(F.count(F.lit(1)).alias("table_rows")), rk


def rows_loaded_check(result: IngestResult, bronze: DataFrame) -> DataFrame:
    """Per landed partition: bronze rows under its replace key; passes when > 0."""
    landed = result.batches.select(*PARTITION).distinct()
    counts, rk = _bronze_counts(result, bronze)
    out = (landed.join(counts, rk, "left")
           .select(*PARTITION, F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("rows_loaded")))
    out = out.withColumn("passed", F.col("rows_loaded") > 0)
    return _with_dataset(out.withColumnRenamed(LOAD_GAMEWEEK, "gameweek"), result.contract.dataset)


def row_count_reconciliation(result: IngestResult, bronze: DataFrame) -> DataFrame:
    """Latest batch's valid rows against bronze rows under its replace key."""
    c = result.contract
    counts, rk = _bronze_counts(result, bronze)
    if c.replace == REPLACE_SEASON:
        latest = latest_batches(result.batches, ["competition", "season"])
        batch = latest.groupBy("competition", "season").agg(
            F.max(LOAD_GAMEWEEK).alias(LOAD_GAMEWEEK),
            F.sum("rows_valid").alias("batch_rows"))
    else:
        batch = latest_batch_counts(result).select(*PARTITION, F.col("valid").alias("batch_rows"))
    out = (batch.join(counts, rk, "left")
           .select(*PARTITION, "batch_rows", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")))
    out = out.withColumn("passed", F.col("batch_rows") == F.col("table_rows")).withColumn("severity", F.lit("error"))
    return _with_dataset(out.withColumnRenamed(LOAD_GAMEWEEK, "gameweek"), c.dataset)


def load_checks(result: IngestResult, bronze: DataFrame) -> dict[str, DataFrame]:
    """The four load checks of one dataset."""
    return {
        "partition_not_empty": partition_not_empty(result),
        "quarantine_rate_check": quarantine_rate_check(result),
        "rows_loaded_check": rows_loaded_check(result, bronze),
        "row_count_reconciliation": row_count_reconciliation(result, bronze),
    }


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enforce_bronze_constraints(result: IngestResult) -> DataFrame:
    """Latest batches that bronze would refuse, with the first broken rule.

    A match id counts as repeated across partitions when another partition's
    latest batch holds it too; ids are grouped once to find those shared by
    two or more partitions, so no pairs of batches are formed.
    """
    c = result.contract
    key = ["competition", "season", "gw_folder", "landed_at"]
    latest = latest_batches(result.rows, ["competition", "season", "gw_folder"])
    valid = latest.where(F.col(ERROR_COLUMN).isNull())
    local = local_violations(valid, c, include_kickoff=False)
    if c.unique_match_id:
        part = F.struct("competition", "season", "gw_folder")
        ids = valid.select(*key, "match_id").distinct()
        shared = (ids.groupBy("match_id").agg(F.min(part).alias("lo"), F.max(part).alias("hi"))
                  .where(F.col("lo") != F.col("hi")).select("match_id"))
        cross = (ids.join(shared, "match_id", "left_semi").select(*key).distinct()
                 .withColumn("rule", F.lit(RULE_OTHER_PARTITION)))
        local = (local.join(cross.withColumnRenamed("rule", "_cross"), key, "full")
                 .select(*key, F.coalesce(F.when(F.col("rule") == RULE_DUPLICATE_ID, F.col("rule")),
                                          "_cross", "rule").alias("rule")))
    return _with_dataset(local.select(*key, "rule"), c.dataset)


def source_freshness(bronze: Mapping[str, DataFrame], now: Column | None = None,
                     warn_hours: float = 30.0, error_hours: float = 48.0,
                     exempt: Sequence[str] = ("teams",)) -> DataFrame:
    """Age of each source's newest load graded against warn and error limits."""
    now = now if now is not None else F.current_timestamp()
    parts = []
    for name, df in bronze.items():
        if name in exempt:
            continue
        parts.append(df.agg(F.max("ingested_at").alias("newest")).select(F.lit(name).alias("source"), "newest"))
    df = union_all(parts)
    age = (F.unix_micros(now.cast("timestamp")) - F.unix_micros("newest")) / F.lit(3_600_000_000.0)
    status = (F.when(F.col("newest").isNull(), "error").when(F.col("age_hours") > error_hours, "error")
              .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    return df.withColumn("age_hours", age).withColumn("status", status)


def table_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and non-null first-column values per feed table and landed partition."""
    parts = []
    for table, df in feeds.items():
        first = df.columns[0]
        parts.append(df.groupBy("competition", "season", "gw_folder").agg(
            F.count(F.lit(1)).alias("rows"), F.count(first).alias("key_non_null"))
            .select(F.lit(table).alias("table_name"), "competition", "season", "gw_folder", "rows", "key_non_null"))
    return union_all(parts)


def duplicate_row_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per feed table and landed file (nulls compare equal).

    Groups by every column with partial aggregation, so a file made of one
    row repeated many times still spreads over many tasks before the merge.
    """
    parts = []
    keys = ["competition", "season", "gw_folder", "landed_at"]
    for table, df in feeds.items():
        per_row = df.groupBy(*df.columns).count()
        per_file = (per_row.groupBy(*keys).agg(F.sum(F.col("count") - 1).alias("repeated"))
                    .where(F.col("repeated") > 0))
        parts.append(per_file.select(F.lit(table).alias("table_name"), *keys,
                                     F.col("repeated").cast("bigint").alias("repeated")))
    return union_all(parts)


def column_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """describe() of every numeric column, one row per column."""
    return profile_columns(df, numeric_columns(df, exclude))


def find_orphan_player_match_rows(stg_playermatchstats: DataFrame, dim_match: DataFrame) -> DataFrame:
    return find_orphans(stg_playermatchstats.select("match_id"), dim_match, "match_id")


def history_fanout_audit(stg_playermatchstats: DataFrame, dim_match: DataFrame, history: DataFrame) -> DataFrame:
    """Player-match pairs matched by more than one history period."""
    pairs = stg_playermatchstats.select("player_id", "match_id").distinct()
    with_gw = pairs.join(dim_match.select("match_id", "season", "gameweek"), "match_id", "inner")
    periods = history.select(F.col("player_id").alias("h_player_id"), F.col("season").alias("h_season"),
                             "gameweek_effective_from", "gameweek_effective_to")
    joined = with_gw.join(periods, (F.col("player_id") == F.col("h_player_id"))
                          & (F.col("season") == F.col("h_season"))
                          & (F.col("gameweek") >= F.col("gameweek_effective_from"))
                          & (F.col("gameweek") <= F.col("gameweek_effective_to")))
    return (joined.groupBy("player_id", "match_id").agg(F.count(F.lit(1)).alias("periods"))
            .where(F.col("periods") > 1))


# The warehouse's declared data tests.
MODEL_TESTS: tuple[ModelTests, ...] = (
    ModelTests("stg_matches", not_null=("match_id", "season", "gameweek", "home_team", "away_team"),
               unique=("match_id",)),
    ModelTests("stg_players", not_null=("player_id", "season", "gameweek", "official_fpl_team_code"),
               combinations=(("player_id", "season", "gameweek"),),
               accepted_values={"official_fpl_position": PLAYER_POSITIONS[:4] + ("Manager",)}),
    ModelTests("stg_teams", not_null=("team_code", "team_id", "season", "name"),
               combinations=(("team_code", "team_id", "season"),),
               accepted_values={"strength": TEAM_STRENGTHS}),
    ModelTests("stg_playerstats", not_null=("id", "season", "gameweek", "status_detailed"),
               combinations=(("id", "season", "gameweek"),),
               accepted_values={"status": PLAYER_STATUSES}),
    ModelTests("stg_playermatchstats", not_null=("player_id", "match_id")),
    ModelTests("int_season_spine", not_null=("season_id", "season_label", "is_current"), unique=("season_id",)),
    ModelTests("int_gameweek_spine", not_null=("season", "gameweek_number", "is_current"),
               combinations=(("season", "gameweek_number"),)),
    ModelTests("int_match_team_unpivoted", not_null=("match_id", "team_code", "is_home"),
               combinations=(("match_id", "is_home"),)),
    ModelTests("int_player_team_history",
               not_null=("player_id", "season", "gameweek_effective_from", "gameweek_effective_to", "is_current"),
               combinations=(("player_id", "season", "gameweek_effective_from"),),
               accepted_range={"gameweek_effective_from": (1, 38), "gameweek_effective_to": (1, 38)}),
    ModelTests("dim_season", not_null=("season_sk", "season_id", "season_label", "is_current"),
               unique=("season_sk", "season_id", "season_label")),
    ModelTests("dim_gameweek", not_null=("gameweek_sk", "season", "gameweek_number", "is_current", "season_sk"),
               unique=("gameweek_sk",), accepted_range={"gameweek_number": (1, 38)},
               relationships={"season_sk": ("dim_season", "season_sk")}),
    ModelTests("dim_team", not_null=("team_sk", "team_code", "team_id", "season", "name"),
               unique=("team_sk",), combinations=(("team_code", "season"),),
               relationships={"season_sk": ("dim_season", "season_sk")}),
    ModelTests("dim_player", not_null=("player_sk", "player_id", "season", "gameweek_effective_from"),
               unique=("player_sk",),
               relationships={"team_sk": ("dim_team", "team_sk"), "season_sk": ("dim_season", "season_sk")}),
    ModelTests("dim_match", not_null=("match_sk", "match_id", "season", "gameweek"), unique=("match_sk", "match_id"),
               relationships={"home_team_sk": ("dim_team", "team_sk"), "away_team_sk": ("dim_team", "team_sk"),
                              "gameweek_sk": ("dim_gameweek", "gameweek_sk"),
                              "season_sk": ("dim_season", "season_sk")}),
    ModelTests("fact_match_team_performance", not_null=("match_sk", "match_id", "season", "gameweek"),
               combinations=(("match_sk", "is_home"),),
               relationships={"match_sk": ("dim_match", "match_sk"), "team_sk": ("dim_team", "team_sk"),
                              "gameweek_sk": ("dim_gameweek", "gameweek_sk")}),
    ModelTests("fact_player_match_performance", not_null=("match_sk", "player_id", "season", "gameweek"),
               relationships={"match_sk": ("dim_match", "match_sk"), "player_sk": ("dim_player", "player_sk")}),
    ModelTests("fact_player_gameweek_snapshot", not_null=("id", "season", "gameweek"),
               combinations=(("id", "season", "gameweek"),),
               relationships={"player_sk": ("dim_player", "player_sk"),
                              "gameweek_sk": ("dim_gameweek", "gameweek_sk")}),
    ModelTests("mart_team_gameweek_summary", not_null=("season", "gameweek", "matches_played"),
               relationships={"team_sk": ("dim_team", "team_sk")}),
    ModelTests("mart_team_season_summary", not_null=("season", "played", "points", "league_position"),
               accepted_range={"league_position": (1, 20)}),
    ModelTests("mart_player_form", not_null=("season", "gameweek"),
               relationships={"player_sk": ("dim_player", "player_sk")}),
    ModelTests("mart_player_season_summary", not_null=("season", "matches_played"),
               accepted_range={"total_minutes": (0, 4000), "goals_per_90": (0, None),
                               "duel_win_rate_pct": (0, 100)},
               relationships={"player_sk": ("dim_player", "player_sk")}),
)


def model_data_tests(models: Mapping[str, DataFrame], specs: Sequence[ModelTests] = MODEL_TESTS) -> DataFrame:
    """Run the declared tests; one row per test with its failure count."""
    return run_tests(dict(models), specs)
