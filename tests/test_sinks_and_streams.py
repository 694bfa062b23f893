"""Writes: idempotent bronze loads, cleared stale quarantine, restartable streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from touchline.plans.ingest import ingest_dataset
from touchline.sources.contracts import contract
from touchline.sources.sinks import read_bronze
from touchline.streaming import feeds


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.drop("ingested_at").collect())


def test_stream_restart_loads_every_batch_once(spark, small_dir, scratch_dir):
    """Landed files arrive in two drops; the query stops and restarts between them."""
    incoming = os.path.join(scratch_dir, "incoming")
    feed = spark.read.parquet(os.path.join(small_dir, "teams.parquet"))
    times = sorted(r.landed_at for r in feed.select("landed_at").distinct().collect())
    cut = times[len(times) // 2]
    feed.where(F.col("landed_at") <= cut).coalesce(1).write.parquet(os.path.join(incoming, "drop1"))
    root = os.path.join(scratch_dir, "wh")
    checkpoint = os.path.join(scratch_dir, "cp")
    stream_dir = os.path.join(incoming, "files")
    os.makedirs(stream_dir)
    _move_parts(os.path.join(incoming, "drop1"), stream_dir, "teams-1")
    feeds.ingest_stream(spark, stream_dir, "teams", root, checkpoint)
    feed.where(F.col("landed_at") > cut).coalesce(1).write.parquet(os.path.join(incoming, "drop2"))
    _move_parts(os.path.join(incoming, "drop2"), stream_dir, "teams-2")
    feeds.ingest_stream(spark, stream_dir, "teams", root, checkpoint)
    feeds.ingest_stream(spark, stream_dir, "teams", root, checkpoint)
    streamed = _rows(read_bronze(spark, root, "teams"))
    batch = _rows(ingest_dataset(spark, small_dir, "teams").bronze.select(*contract("teams").bronze_columns()))
    assert streamed == batch


def _move_parts(src: str, dst: str, prefix: str) -> None:
    for i, name in enumerate(sorted(n for n in os.listdir(src) if n.endswith(".parquet"))):
        os.link(os.path.join(src, name), os.path.join(dst, f"{prefix}-{i}.parquet"))


def test_streamed_feeds_equal_batch_ingest_counts(spark, small_dir, scratch_dir):
    from touchline.jobs.streaming import stream_ingest_feeds
    from touchline.sources.contracts import DATASETS

    got = {r.dataset: (r.rows_loaded, r.rows_quarantined)
           for r in stream_ingest_feeds(spark, small_dir, root=scratch_dir).collect()}
    for dataset in DATASETS:
        res = ingest_dataset(spark, small_dir, dataset, materialize=False)
        assert got[dataset] == (res.bronze.count(), res.quarantine.count()), dataset


def test_live_league_table_equals_the_season_mart(spark, small_dir, scratch_dir):
    from touchline.jobs import models
    from touchline.jobs.streaming import stream_live_league_table
    from touchline.streaming.feeds import LEAGUE_TABLE_COLUMNS

    live = stream_live_league_table(spark, small_dir, root=scratch_dir)
    mart = models.mart_team_season_summary(spark, small_dir).select(*LEAGUE_TABLE_COLUMNS)
    assert sorted(map(tuple, live.collect()), key=repr) == sorted(map(tuple, mart.collect()), key=repr)
