"""Structured Streaming over landed feed files.

Landed feed files are read as a file stream: every new Parquet file in the
feed folder is a micro-batch.  Each sink runs inside ``foreachBatch`` and is
idempotent for its epoch — it rewrites only the partitions the micro-batch
touches, with dynamic partition overwrite — so a micro-batch that is
replayed after a failure, or a query that is stopped and restarted on the
same checkpoint, leaves the same tables behind: every batch loads exactly
once.

* ``ingest_stream``        bronze and quarantine of one dataset
* ``latest_state_stream``  the latest landed version of every match, upserted
                           into a table bucketed by match id
* ``league_table_stream``  the league table, recomputed for the seasons each
                           micro-batch touches
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import folder_gameweek
from touchline.plans.ingest import LOAD_GAMEWEEK, IngestResult, replace_key, resolve
from touchline.plans.load import write_and_check
from touchline.plans.warehouse import Bronze, Warehouse
from touchline.session import ensure_checkpoint_dir, stage
from touchline.sources.contracts import DATASETS, FeedContract, contract
from touchline.sources.feeds import table_path
from touchline.sources.sinks import path_exists, read_bronze, write_partitions
from touchline.streaming.landings import resolve_landed

STATE_BUCKETS = 64


def feed_stream(spark: SparkSession, source_dir: str, dataset_or_table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder as a stream of landed files (one table's files only)."""
    table = contract(dataset_or_table).table if dataset_or_table in DATASETS else dataset_or_table
    folder = table_path(source_dir, table)
    if _is_folder(spark, folder):
        reader = spark.readStream.schema(spark.read.parquet(folder).schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(folder)
    # The table's own file, or later drops named "<table>-<anything>.parquet";
    # a plain prefix would also match other tables ("players" and "playerstats").
    pattern = f"{{{table}.parquet,{table}-*.parquet}}"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Start a query that processes everything available now and then stops."""
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (restartable on ``checkpoint``)."""
    query = start_to_end(stream, handler, checkpoint)
    query.awaitTermination()
    return query


def _landings_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/landings/{dataset}"


def _not_superseded(spark: SparkSession, rows: DataFrame, c: FeedContract, root: str) -> DataFrame:
    """Rows of batches at least as new as what was loaded under their replace key."""
    path = _landings_path(root, c.dataset)
    if not path_exists(spark, path):
        return rows
    rk = replace_key(c)
    loaded = spark.read.parquet(path).groupBy(*rk).agg(F.max("landed_at").alias("_loaded"))
    keyed = rows if LOAD_GAMEWEEK not in rk else rows.withColumn(LOAD_GAMEWEEK, folder_gameweek("gw_folder"))
    newer = F.col("_loaded").isNull() | (F.col("landed_at") >= F.col("_loaded"))
    return keyed.join(loaded, rk, "left").where(newer).select(*rows.columns)


def _load_batch(spark: SparkSession, rows: DataFrame, dataset: str, root: str, epoch: int,
                loaded_at: Column | None) -> IngestResult:
    """Load one micro-batch on top of the bronze under ``root``, as a full ingest of all batches so far would."""
    c = contract(dataset)
    if c.unique_match_id:
        result = resolve_landed(spark, rows, c, root, epoch, loaded_at)
        write_and_check(spark, result, root)
        return result
    # Other feeds' batches stand alone, so only the newest landing of each partition must be known.
    result = resolve(_not_superseded(spark, rows, c, root), c, loaded_at)
    write_and_check(spark, result, root)
    (result.batches.where(F.col("applied")).select(*replace_key(result.contract), "landed_at")
     .write.mode("append").parquet(_landings_path(root, dataset)))
    return result


def ingest_stream(spark: SparkSession, source_dir: str, dataset: str, root: str, checkpoint: str,
                  loaded_at: Column | None = None, wait: bool = True) -> StreamingQuery:
    """Stream one dataset's landed files into bronze under ``root``.

    With ``wait=False`` the query is only started, so several datasets can
    stream at once; await each returned query.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        _load_batch(spark, batch, dataset, root, epoch_id, loaded_at)

    runner = run_to_end if wait else start_to_end
    return runner(feed_stream(spark, source_dir, dataset), handle, checkpoint)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per match id, the row of the greatest landed_at; ties keep the row whose
    columns, in column order, are smallest."""
    rest = [c for c in rows.columns if c not in ("match_id", "landed_at")]
    w = Window.partitionBy("match_id").orderBy(F.col("landed_at").desc(), F.struct(*rest).asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_state_stream(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                        buckets: int = STATE_BUCKETS) -> StreamingQuery:
    """Upsert the latest landed version of every match into a bucketed table.

    Each micro-batch rewrites only the hash buckets of the match ids it
    carries: the bucket's stored rows and the new rows are merged and the
    latest version per id kept.  A later landing without a match leaves the
    stored row alone.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        incoming = batch.withColumn("_bucket", F.pmod(F.xxhash64("match_id"), F.lit(buckets)))
        if path_exists(spark, state_path):
            touched = incoming.select("_bucket").distinct()
            stored = (spark.read.schema(incoming.schema).parquet(state_path)
                      .join(touched, "_bucket", "left_semi"))
            merged = stored.unionByName(incoming)
        else:
            merged = incoming
        # Cut lineage before overwriting the buckets this plan reads.
        merged = stage(latest_versions(merged), "match-state")
        write_partitions(merged, state_path, ["_bucket"])

    return run_to_end(feed_stream(spark, source_dir, "matches"), handle, checkpoint)


def read_state(spark: SparkSession, state_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(state_path).select(*columns)


LEAGUE_TABLE_COLUMNS = [
    "team_code", "competition", "season", "played", "won", "drawn", "lost", "goals_for", "goals_against",
    "goal_difference", "points", "league_position",
]


def league_table_stream(spark: SparkSession, source_dir: str, root: str, teams: DataFrame,
                        table_path_out: str, checkpoint: str, loaded_at: Column | None = None) -> StreamingQuery:
    """Keep the league table current as match results stream in.

    Each micro-batch is loaded into bronze matches (later versions replace
    earlier ones, failed batches change nothing), then the table is
    recomputed for the seasons the micro-batch touched and those season
    partitions are overwritten.  ``teams`` is bronze teams.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        result = _load_batch(spark, batch, "matches", root, epoch_id, loaded_at)
        seasons = result.batches.select("season").distinct()
        matches = read_bronze(spark, root, "matches", result.bronze.schema).join(seasons, "season", "left_semi")
        wh = Warehouse(Bronze.from_tables({"matches": matches, "teams": teams}))
        table = stage(wh.mart_team_season_summary.select(*LEAGUE_TABLE_COLUMNS), "league-table")
        write_partitions(table, table_path_out, ["season"])

    return run_to_end(feed_stream(spark, source_dir, "matches"), handle, checkpoint)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
