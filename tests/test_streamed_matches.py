"""Streamed matches end where a full ingest ends, in whatever order their files come.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from touchline.plans.ingest import ingest_dataset
from touchline.sources.sinks import read_bronze
from touchline.streaming import feeds

#: Files that arrive together: (day of landing, gameweek folder, a match id per letter).
FEEDS = {
    "a newer file drops the match that moved": [[(1, 1, "x")], [(2, 2, "x"), (3, 1, "y")]],
    "a refused file leaves the match where it is": [[(1, 1, "x"), (1, 3, "z")], [(2, 1, "wz"), (3, 2, "x")]],
    "an earlier file comes last": [[(3, 2, "x")], [(4, 3, "x")], [(2, 1, "x")]],
}


def _feed(spark, small_dir, batches):
    """One row per match id of every batch, with the columns of a real row."""
    row = spark.read.parquet(os.path.join(small_dir, "match_results.parquet")).where("season = '2025-2026'").limit(1)
    rows = [(match, f"GW{week}", dt.datetime(2025, 9, day)) for day, week, matches in batches for match in matches]
    keys = spark.createDataFrame(rows, "match_id string, gw_folder string, landed_at timestamp")
    return row.drop(*keys.columns).withColumn("kickoff_time", F.lit("2025-09-01 15:00:00")).join(keys, F.lit(True)).select(row.columns)


def _loaded(df):
    return sorted((r.match_id, str(r.landed)) for r in df.select("match_id", F.col("load_gameweek").alias("landed")).collect())


def _stream(spark, small_dir, folder, drops):
    os.makedirs(f"{folder}/feed")
    for i, batches in enumerate(drops):
        _feed(spark, small_dir, batches).coalesce(1).write.parquet(f"{folder}/drop{i}")
        part = next(n for n in os.listdir(f"{folder}/drop{i}") if n.endswith(".parquet"))
        os.link(f"{folder}/drop{i}/{part}", f"{folder}/feed/match_results-{i}.parquet")
        feeds.ingest_stream(spark, f"{folder}/feed", "matches", f"{folder}/root", f"{folder}/checkpoint")
    _feed(spark, small_dir, [b for batches in drops for b in batches]).write.parquet(f"{folder}/all/match_results.parquet")
    whole = ingest_dataset(spark, f"{folder}/all", "matches").bronze
    stored = spark.read.parquet(f"{folder}/root/bronze/matches")
    assert read_bronze(spark, f"{folder}/root", "matches").count() == stored.count()
    return _loaded(stored), _loaded(whole)


@pytest.mark.parametrize("name", FEEDS)
def test_equals_a_full_ingest(spark, small_dir, scratch_dir, name):
    streamed, whole = _stream(spark, small_dir, scratch_dir, FEEDS[name])
    assert streamed == whole


def test_any_order_of_files_gives_the_same_table(spark, small_dir, scratch_dir):
    rng = random.Random(11)
    batches = [(day, rng.randint(1, 4), "".join(rng.sample("uvwxyz", rng.randint(1, 3)))) for day in range(1, 13)]
    rng.shuffle(batches)
    streamed, whole = _stream(spark, small_dir, scratch_dir, [batches[k:k + 4] for k in range(0, 12, 4)])
    assert streamed == whole and len({m for m, _ in streamed}) == len(streamed)
