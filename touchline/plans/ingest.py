"""From landed feed rows to bronze: clean, validate, quarantine, replace.

A *batch* is the rows of one landed file: they share competition, season,
gw_folder and landed_at.  Batches apply in landing order and each one
replaces everything earlier under its *replace key* — (competition, season,
folder gameweek) for per-gameweek datasets, (competition, season) for teams.
A batch that breaks a bronze constraint fails as a whole and changes
nothing, so the bronze state after any sequence of loads is:

    for every replace key, the valid rows of its latest batch that did not fail.

That statement is set-based, which is how it is computed here: a status per
batch from grouped aggregates, then one join of rows to surviving batches.
The only order-dependent rule — a match id already loaded under another key
fails the batch — is resolved by a short fixed-point iteration over batches,
since a batch's status depends only on batches that landed before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    folder_gameweek,
    parse_utc_timestamp,
    validation_reason,
)
from touchline.session import prepare_session, stage
from touchline.sources.contracts import (
    BATCH_KEY,
    PER_GAMEWEEK,
    PLAYER_POSITIONS,
    PLAYER_STATUSES,
    REPLACE_GAMEWEEK,
    SEASON_CONFIG,
    SEASON_VERSION,
    SINGLE_FILE,
    TEAM_STRENGTHS,
    FeedContract,
    contract,
)
from touchline.sources.feeds import read_feed

# Names of the rules that fail a whole batch, in the order they are checked.
RULE_POSITION = "position not allowed"
RULE_STATUS = "status not allowed"
RULE_THREAT = "threat is null"
RULE_STRENGTH = "strength not allowed"
RULE_DUPLICATE_ID = "match_id repeated in batch"
RULE_OTHER_PARTITION = "match_id in another partition"
RULE_KICKOFF = "kickoff_time not parseable"

LOAD_GAMEWEEK = "load_gameweek"
ERROR_COLUMN = "_validation_error"


@dataclass
class IngestResult:
    """Everything one ingest computes, as lazy DataFrames.

    rows        every distinct landed row with its batch key, load gameweek and
                validation error (null when valid)
    batches     one row per batch: counts, first failed rule, whether it is
                the surviving batch of its replace key
    bronze      the final bronze table (contract columns)
    quarantine  rejected rows of the surviving batches, with the reason
    """

    contract: FeedContract
    rows: DataFrame
    batches: DataFrame
    bronze: DataFrame
    quarantine: DataFrame

    @property
    def replace_key(self) -> list[str]:
        return replace_key(self.contract)


def replace_key(c: FeedContract) -> list[str]:
    """Columns identifying what a batch replaces in bronze."""
    if c.replace == REPLACE_GAMEWEEK:
        return ["competition", "season", LOAD_GAMEWEEK]
    return ["competition", "season"]


def eligible_condition(dataset: str) -> Column:
    """Rows of seasons that configure the dataset; single files only in GW1."""
    cond = F.lit(False)
    for season, datasets in SEASON_CONFIG.items():
        mode = datasets.get(dataset)
        if mode == PER_GAMEWEEK:
            cond = cond | (F.col("season") == season)
        elif mode == SINGLE_FILE:
            cond = cond | ((F.col("season") == season) & (F.col("gw_folder") == "GW1"))
    return cond


def _version(season: Column) -> Column:
    expr = None
    for name, version in SEASON_VERSION.items():
        expr = F.when(season == name, version) if expr is None else expr.when(season == name, version)
    return expr.otherwise(F.lit(max(SEASON_VERSION.values())))


# Above this number of repeated hashes they are no longer sent to all tasks.
REPEATED_HASHES = 2_000_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with exact repeats once.

    Landed files repeat few rows, so only rows whose hash occurs again are
    compared in full.  The others stay where they are, instead of travelling
    with all their columns to be grouped by them.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    repeated = stage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-hashes")
    found = repeated.count()
    if found == 0:
        return rows
    if found > REPEATED_HASHES:
        return rows.dropDuplicates()
    repeated = F.broadcast(repeated)
    # Stored, as they are few and every reader of the rows would look for them in the whole feed again.
    again = stage(hashed.join(repeated, "_hash", "left_semi").dropDuplicates(), "repeated-rows")
    return hashed.join(repeated, "_hash", "left_anti").unionByName(again).drop("_hash")


def prepare_rows(feed: DataFrame, c: FeedContract, eligible_only: bool = True) -> DataFrame:
    """Clean landed rows: exact repeats once, contract columns, validation error.

    Output columns: batch key, load gameweek, contract columns in table order,
    competition, season (and gameweek when it comes from the folder) and the
    validation error.
    """
    if eligible_only:
        feed = feed.where(eligible_condition(c.dataset))
    # Exact repeats within a landed file count once; the landing columns are
    # part of the row, so repeats across files are kept.
    rows = distinct_rows(feed)
    if c.renames:
        rows = rows.withColumnsRenamed(c.renames)
    version = _version(F.col("season"))
    later = set(c.later_columns)
    projected = []
    for name in c.columns:
        col = F.col(name)
        if name in later:
            col = F.when(version >= 2, col)
        projected.append(col.alias(name))
    load_gw = folder_gameweek("gw_folder").alias(LOAD_GAMEWEEK)
    extra = [F.col(k) for k in BATCH_KEY] + [load_gw]
    rows = rows.select(*extra, *projected)
    if c.gameweek_from_folder:
        rows = rows.withColumn("gameweek", F.col(LOAD_GAMEWEEK))
    req_v1 = c.required(1)
    req_v2 = c.required(2)
    reason = F.when(version >= 2, validation_reason(req_v2)).otherwise(validation_reason(req_v1))
    return rows.withColumn(ERROR_COLUMN, reason)


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): a row is rejected when a required column present in
    it is null; rejected rows carry ``_validation_error``."""
    present = [c for c in required if c in df.columns]
    tagged = df.withColumn(ERROR_COLUMN, validation_reason(present))
    return (tagged.where(F.col(ERROR_COLUMN).isNull()).drop(ERROR_COLUMN),
            tagged.where(F.col(ERROR_COLUMN).isNotNull()))


def conform_types(df: DataFrame, c: FeedContract) -> DataFrame:
    """Bronze storage types: parsed kickoff time, int folder gameweek."""
    for name in c.timestamp_columns:
        df = df.withColumn(name, parse_utc_timestamp(F.col(name)))
    if c.gameweek_from_folder:
        df = df.withColumn("gameweek", F.col("gameweek").cast("int"))
    return df


def row_rules(c: FeedContract) -> list[tuple[str, Column]]:
    """Row-level conditions that fail a whole batch, in reporting order."""
    rules: list[tuple[str, Column]] = []
    if c.dataset == "players":
        rules.append((RULE_POSITION, ~F.col("position").isin(*PLAYER_POSITIONS)))
    if c.dataset == "playerstats":
        rules.append((RULE_STATUS, ~F.col("status").isin(*PLAYER_STATUSES)))
        rules.append((RULE_THREAT, F.col("threat").isNull()))
    if c.dataset == "teams":
        rules.append((RULE_STRENGTH, ~F.col("strength").isin(*TEAM_STRENGTHS)))
    if "kickoff_time" in c.timestamp_columns:
        rules.append((RULE_KICKOFF,
                      F.col("kickoff_time").isNotNull() & parse_utc_timestamp("kickoff_time").isNull()))
    return rules


def batch_status(rows: DataFrame, c: FeedContract, include_kickoff: bool = True) -> DataFrame:
    """One row per batch: distinct, valid and rejected counts and the first
    rule its valid rows break without looking at other batches (or null).

    Counts and rule flags come out of one aggregation; for datasets with
    unique match ids it runs in two levels — per (batch, id), then per
    batch — so a large batch shuffles only partial aggregates.  A repeated
    match id is checked before the row rules.
    """
    key = list(BATCH_KEY)
    is_valid = F.col(ERROR_COLUMN).isNull()
    rules = [(n, cond) for n, cond in row_rules(c) if include_kickoff or n != RULE_KICKOFF]
    names = [f"_r{i}" for i in range(len(rules))]
    flags = [F.max(F.coalesce(is_valid & cond, F.lit(False)).cast("int")).alias(n)
             for n, (_, cond) in zip(names, rules)]
    counts = [F.count(F.lit(1)).alias("rows_distinct"), F.count_if(is_valid).alias("rows_valid")]
    ordered: list[tuple[str, Column]] = []
    if c.unique_match_id:
        per_id = rows.groupBy(*key, LOAD_GAMEWEEK, "match_id").agg(*counts, *flags)
        agg = per_id.groupBy(*key, LOAD_GAMEWEEK).agg(
            F.sum("rows_distinct").alias("rows_distinct"), F.sum("rows_valid").alias("rows_valid"),
            F.max((F.col("rows_valid") > 1).cast("int")).alias("_dup"),
            *[F.max(n).alias(n) for n in names])
        ordered.append((RULE_DUPLICATE_ID, F.col("_dup") == 1))
    else:
        agg = rows.groupBy(*key, LOAD_GAMEWEEK).agg(*counts, *flags)
    ordered += [(name, F.col(n) == 1) for n, (name, _) in zip(names, rules)]
    rule = F.lit(None).cast("string")
    for name, cond in reversed(ordered):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return agg.select(*key, LOAD_GAMEWEEK, F.col("rows_distinct").cast("bigint").alias("rows_distinct"),
                      F.col("rows_valid").cast("bigint").alias("rows_valid"),
                      (F.col("rows_distinct") - F.col("rows_valid")).cast("bigint").alias("rows_rejected"),
                      rule.alias("rule"))


def local_violations(valid: DataFrame, c: FeedContract, include_kickoff: bool = True) -> DataFrame:
    """Batch key and first broken rule of the batches that break one."""
    status = batch_status(valid, c, include_kickoff)
    return status.select(*BATCH_KEY, "rule").where(F.col("rule").isNotNull())


LANDING_ORDER = ("landed_at", "competition", "season", "gw_folder")
# Order of a backfill: partitions season first, gameweeks ascending, each
# competition's latest batch of a folder in turn.
PARTITION_ORDER = ("season", LOAD_GAMEWEEK, "competition", "gw_folder", "landed_at")


def batch_order(order: Sequence[str] = LANDING_ORDER) -> Column:
    """Total order in which batches apply (landing time first by default)."""
    return F.struct(*[F.col(k) for k in order])


def _covered_by_other_keys(cand: DataFrame, active: DataFrame, rk: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Candidate (batch, id) rows whose id another key holds active at that batch's time.

    A sweep per match id instead of pairing batches: every active batch
    holding the id opens an interval at its own position in the order and
    closes it where the next surviving batch of its key lands.  A running
    sum of +1/-1 events, ordered by position (closings, then the candidate,
    then openings at equal positions), is the number of keys holding the id
    at the candidate's position; the candidate's own key is subtracted with
    a windowed look-back at its last active batch holding the id.
    """
    acts = active.select(*[F.col(k) for k in key], F.col("_seq").alias("_open"), F.col("_next").alias("_close"))
    held = cand.join(acts, list(key), "inner")
    opens = held.select("match_id", F.col("_open").alias("_t"), F.lit(2).alias("_kind"),
                        F.lit(1).alias("_delta"), *[F.lit(None).cast(cand.schema[k].dataType).alias(k) for k in key])
    closes = (held.where(F.col("_close").isNotNull())
              .select("match_id", F.col("_close").alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"),
                      *[F.lit(None).cast(cand.schema[k].dataType).alias(k) for k in key]))
    asks = cand.select("match_id", F.col("_seq").alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_delta"),
                       *[F.col(k) for k in key])
    events = opens.unionByName(closes).unionByName(asks)
    w = (Window.partitionBy("match_id").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    coverage = (events.withColumn("_covering", F.sum("_delta").over(w))
                .where(F.col("_kind") == 1).drop("_kind", "_delta"))
    own = Window.partitionBy("match_id", *rk).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    mine = (cand.join(acts.select(*[F.col(k) for k in key], F.lit(True).alias("_active"), "_close"),
                      list(key), "left")
            .withColumn("_last", F.last(F.when(F.col("_active"), F.struct(F.col("_close").alias("c"))),
                                        ignorenulls=True).over(own))
            .withColumn("_own", F.when(F.col("_last").isNotNull()
                                       & (F.col("_last.c").isNull() | (F.col("_last.c") > F.col("_seq"))), 1)
                        .otherwise(0))
            .select("match_id", *key, "_own"))
    return (coverage.join(mine, ["match_id", *key], "inner")
            .where(F.col("_covering") - F.col("_own") > 0)
            .select(*key).distinct())


def cross_partition_failures(valid: DataFrame, status: DataFrame, c: FeedContract,
                             order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Batches holding a match id that another key had loaded when they landed.

    ``status`` has one row per batch with the batch key, the replace key and
    ``local_failed``.  Returns the batch keys that fail because an earlier,
    still-active batch of another replace key holds one of their ids.
    Failed batches never load, so the answer is a fixed point, reached by
    iterating from "no cross failures"; a batch depends only on batches that
    landed before it, so the rounds end after at most as many steps as the
    longest chain of such dependencies.  Only ids seen under two or more
    replace keys can conflict, so the rounds run over that (normally empty)
    set, and each round is a sort per match id, never a pairing of batches.
    """
    key = list(BATCH_KEY)
    rk = replace_key(c)
    ids = valid.select(*key, *[k for k in rk if k not in key], "match_id").distinct()
    if LOAD_GAMEWEEK not in ids.columns:
        ids = ids.withColumn(LOAD_GAMEWEEK, folder_gameweek("gw_folder"))
    rk_struct = F.struct(*[F.col(k) for k in rk])
    shared = (ids.groupBy("match_id")
              .agg(F.min(rk_struct).alias("_lo"), F.max(rk_struct).alias("_hi"))
              .where(F.col("_lo") != F.col("_hi"))
              .select("match_id"))
    cand = ids.join(shared, "match_id", "left_semi")
    none = status.select(*key).where(F.lit(False))
    if cand.isEmpty():
        return none
    cand = stage(cand.withColumn("_seq", batch_order(order)), "shared-ids")
    failed = none
    previous = None
    while True:
        current = (status.join(failed.withColumn("_x", F.lit(True)), key, "left")
                   .where(~(F.col("local_failed") | F.coalesce("_x", F.lit(False)))))
        active = (current.withColumn("_seq", batch_order(order))
                  .withColumn("_next", F.lead("_seq").over(Window.partitionBy(*rk).orderBy("_seq")))
                  .select(*key, "_seq", "_next"))
        hits = stage(_covered_by_other_keys(cand, active, rk, key), "cross-failures")
        if previous is not None and hits.exceptAll(previous).isEmpty() and previous.exceptAll(hits).isEmpty():
            return hits
        previous = failed = hits


def resolve(feed: DataFrame, c: FeedContract, loaded_at: Column | None = None,
            eligible_only: bool = True, materialize: bool = True,
            order: Sequence[str] = LANDING_ORDER) -> IngestResult:
    """Apply every landed batch of one dataset in landing order (set-based).

    With ``materialize`` the batch statuses are written as a table in the
    shared folder: they are the load log of the pipeline, read by the bronze,
    the quarantine and the checks.  Cleaned rows are written too if their match
    ids must be compared.  Those of other datasets are cleaned again by each
    reader, as writing all their columns takes longer than reading the feed.
    Without ``materialize`` nothing is written, which suits a job that reads
    the bronze table once.
    """
    key = list(BATCH_KEY)
    rk = replace_key(c)
    rows = prepare_rows(feed, c, eligible_only)
    if materialize and c.unique_match_id:
        rows = stage(rows, f"rows-{c.dataset}")
    valid = rows.where(F.col(ERROR_COLUMN).isNull())
    status = batch_status(rows, c).withColumn("local_failed", F.col("rule").isNotNull())
    if c.unique_match_id:
        cross = cross_partition_failures(valid, status, c, order).withColumn("_cross", F.lit(True))
        status = (status.join(cross, key, "left")
                  .withColumn("rule", F.coalesce("rule", F.when(F.col("_cross"), F.lit(RULE_OTHER_PARTITION))))
                  .drop("_cross"))
    status = status.withColumn("failed", F.col("rule").isNotNull()).drop("local_failed")
    last = F.row_number().over(Window.partitionBy(*rk, "failed").orderBy(batch_order(order).desc())) == 1
    named = F.lit(True)
    for k in key:
        named = named & F.col(k).isNotNull()
    batches = status.withColumn("applied", last & ~F.col("failed") & named)
    if materialize:
        batches = stage(batches, f"batches-{c.dataset}")
    # One row per landed file, of which each holds many rows.
    survivors = F.broadcast(batches.where(F.col("applied")).select(*key))
    if loaded_at is None:
        loaded_at = F.current_timestamp()
    kept = rows.join(survivors, key, "left_semi")
    kept = conform_types(kept, c).withColumn("ingested_at", loaded_at)
    storage = [k for k in rk if k not in c.bronze_columns()]
    bronze = kept.where(F.col(ERROR_COLUMN).isNull()).select(*c.bronze_columns(), *storage)
    quarantine = kept.where(F.col(ERROR_COLUMN).isNotNull()).select(*c.bronze_columns(), *storage, ERROR_COLUMN)
    return IngestResult(c, rows, batches, bronze, quarantine)


def ingest_dataset(spark: SparkSession, source_dir: str, dataset: str,
                   loaded_at: Column | None = None, materialize: bool = True,
                   landed: Column | None = None) -> IngestResult:
    """Resolve one dataset's landed feed, or the rows of it that ``landed`` picks, into its bronze state."""
    c = contract(dataset)
    prepare_session(spark)
    feed = read_feed(spark, source_dir, dataset)
    return resolve(feed if landed is None else feed.where(landed), c, loaded_at, materialize=materialize)


def bronze_table(spark: SparkSession, source_dir: str, dataset: str,
                 loaded_at: Column | None = None) -> DataFrame:
    """The final bronze table of one dataset, in contract column order."""
    res = ingest_dataset(spark, source_dir, dataset, loaded_at)
    return res.bronze.select(*res.contract.bronze_columns())


def latest_batches(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Keep only the rows of each partition's latest landed batch.

    ``by`` defaults to (competition, season, gw_folder); a hot partition with
    many landings is reduced by a grouped max first, then a semi join.
    """
    by = by or ["competition", "season", "gw_folder"]
    latest = rows.groupBy(*by).agg(F.max("landed_at").alias("landed_at"))
    return rows.join(F.broadcast(latest), by + ["landed_at"], "left_semi")
