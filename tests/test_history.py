"""The bronze history against a loader that replays batches one at a time."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sequential_loader import bronze_frame, load_sequentially

from touchline.plans import history
from touchline.plans.ingest import ingest_dataset, resolve
from touchline.sources.contracts import contract
from touchline.sources.feeds import read_feed


def _rows(df):
    columns = [c for c in df.columns if c not in ("ingested_at", "kickoff_time")]
    return Counter(tuple("" if v is None or v != v else str(float(v)) if isinstance(v, (int, float)) else str(v) for v in r)
                   for r in df[columns].astype(object).itertuples(index=False))


@pytest.mark.parametrize("dataset", ["matches", "teams", "players"])
def test_any_earlier_state_is_one_filter(spark, odd_dir, scratch_dir, dataset):
    feed = read_feed(spark, odd_dir, dataset)
    stored = history.write_history(ingest_dataset(spark, odd_dir, dataset), scratch_dir).cache()
    landed = feed.toPandas()
    changes = {r.changed_at: r for r in history.history_changes(stored, dataset).collect()}
    moments = sorted(landed["landed_at"].unique())
    for moment in moments[::max(1, len(moments) // 6)] + moments[-1:]:
        bronze, _ = load_sequentially(landed[landed["landed_at"] <= moment], contract(dataset))
        then = history.as_of(stored, F.lit(moment.to_pydatetime())).toPandas()
        expected = bronze_frame(bronze, contract(dataset))
        assert _rows(then[expected.columns]) == _rows(expected)
        last = max((at for at in changes if at <= moment.to_pydatetime()), default=None)
        assert (changes[last].rows_valid if last else 0) == len(expected)
    assert all(r.rows_opened or r.rows_closed for r in changes.values())


def test_repeated_rows_close_by_number_and_reloads_change_nothing(spark, small_dir):
    """Made-up landings of one partition: two equal rows, the same again, then one of them, then none of either."""
    base = read_feed(spark, small_dir, "playermatchstats").where("season = '2024-2025' and minutes_played is not null").limit(1)
    base = base.drop("landed_at", "corners")
    # The two rows differ only in a column that this season's bronze does not keep.
    copies = base.crossJoin(spark.createDataFrame(
        [("2024-09-01", 1), ("2024-09-01", 2), ("2024-09-02", 1), ("2024-09-02", 2), ("2024-09-03", 1)], "day string, corners long"))
    feed = copies.withColumn("landed_at", F.to_timestamp("day")).drop("day")
    other = base.withColumns({"landed_at": F.to_timestamp(F.lit("2024-09-04")), "corners": F.lit(1).cast("long"), "touches": F.lit(-5).cast("long")})
    found = history.bronze_history(resolve(feed.unionByName(other), contract("playermatchstats")))
    spans = sorted((str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in found.collect())
    assert spans == [("2024-09-01", "2024-09-03"), ("2024-09-01", "2024-09-04"), ("2024-09-04", "None")]
    report = [tuple(r)[2:] for r in history.history_changes(found, "x").orderBy("changed_at").collect()]
    assert report == [(2, 0, 2), (0, 1, 1), (1, 1, 1)]
