"""Streaming jobs over the landed feed files, each run until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.ingest import ingest_dataset
from touchline.session import new_run_folder, prepare_session
from touchline.sources.contracts import DATASETS, contract
from touchline.sources.feeds import read_feed
from touchline.sources.sinks import bronze_exists, quarantine_path, read_bronze
from touchline.streaming import feeds


def stream_ingest_feeds(spark: SparkSession, source_dir: str, root: str | None = None,
                        restarts: int = 1) -> DataFrame:
    """Stream all seven feeds into bronze, stopping and restarting each query.

    After the first run drains the input, each restart resumes from the same
    checkpoint and must find nothing new, so the bronze and quarantine
    counts reported are those of exactly one load of every batch.
    """
    prepare_session(spark)
    root = root or new_run_folder(spark, "stream")
    for _ in range(1 + restarts):
        running = [feeds.ingest_stream(spark, source_dir, dataset, root, f"{root}/_checkpoints/ingest/{dataset}",
                                       wait=False)
                   for dataset in DATASETS]
        for query in running:
            query.awaitTermination()
    parts = []
    for dataset in DATASETS:
        c = contract(dataset)
        if bronze_exists(spark, root, dataset):
            loaded = read_bronze(spark, root, dataset).agg(F.count(F.lit(1)).alias("rows_loaded"))
            quarantined = (spark.read.parquet(quarantine_path(root, dataset)).where(~F.col("_marker"))
                           .agg(F.count(F.lit(1)).alias("rows_quarantined")))
            part = spark.range(1).select(loaded.scalar().alias("rows_loaded"),
                                         quarantined.scalar().alias("rows_quarantined"))
        else:
            part = spark.createDataFrame([(0, 0)], "rows_loaded bigint, rows_quarantined bigint")
        parts.append(part.select(F.lit(c.dataset).alias("dataset"), "rows_loaded", "rows_quarantined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_latest_match_state(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The latest landed version of every match, upserted as the feed streams in."""
    prepare_session(spark)
    root = root or new_run_folder(spark, "stream")
    state = f"{root}/match_state"
    feeds.latest_state_stream(spark, source_dir, state, f"{root}/_checkpoints/match_state")
    columns = read_feed(spark, source_dir, "matches").columns
    return feeds.read_state(spark, state, columns)


def stream_live_league_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The league table kept current while match results stream in."""
    prepare_session(spark)
    root = root or new_run_folder(spark, "stream")
    teams = ingest_dataset(spark, source_dir, "teams").bronze
    table = f"{root}/league_table"
    feeds.league_table_stream(spark, source_dir, root, teams, table, f"{root}/_checkpoints/league_table")
    return spark.read.parquet(table).select(*feeds.LEAGUE_TABLE_COLUMNS)
