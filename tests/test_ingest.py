"""Bronze resolution: hand-built batches and a sequential loader on real tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.plans import ingest
from touchline.plans.ingest import ingest_dataset, resolve
from touchline.sources.contracts import DATASETS, contract
from touchline.sources.feeds import read_feed

from sequential_loader import bronze_frame, load_sequentially

T0 = dt.datetime(2025, 9, 1, 10, 0, 0)


def _text(v) -> str:
    if v is None:
        return "<null>"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _canon(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted text tuples; integral floats (from nullable ints) print as ints."""
    clean = df.astype(object).where(df.notna(), None)
    return sorted(tuple(_text(v) for v in row) for row in clean.itertuples(index=False))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_set_based_ingest_equals_sequential_loads(spark, request, dataset, folder):
    source = request.getfixturevalue(folder)
    c = contract(dataset)
    result = ingest_dataset(spark, source, dataset)
    cols = [x for x in c.bronze_columns() if x not in ("ingested_at", "kickoff_time")]
    got = result.bronze.select(*cols).toPandas()
    feed = read_feed(spark, source, dataset).toPandas()
    bronze, _ = load_sequentially(feed, c)
    expected = bronze_frame(bronze, c)[cols]
    assert _canon(got) == _canon(expected)


def _teams(rows):
    schema = ("code bigint, id bigint, name string, short_name string, strength string, "
              "strength_overall_home bigint, strength_overall_away bigint, strength_attack_home bigint, "
              "strength_attack_away bigint, strength_defence_home bigint, strength_defence_away bigint, "
              "pulse_id bigint, fotmob_name string, competition string, season string, gw_folder string, "
              "landed_at timestamp")
    return rows, schema


def _team_row(code, strength="3", name="Northfield", folder="GW1", landed=T0, fotmob="North"):
    # Team names and codes here are made up for the test.
    return (code, code + 100, name, "NOR", strength, 1, 1, 1, 1, 1, 1, 7, fotmob, "Test League",
            "2025-2026", folder, landed)


def test_latest_batch_replaces_season_and_failed_batch_changes_nothing(spark):
    rows = [
        _team_row(1, landed=T0), _team_row(2, landed=T0),
        _team_row(1, folder="GW2", landed=T0 + dt.timedelta(days=7)),
        # A later snapshot with a strength outside 1-5 is refused as a whole.
        _team_row(1, strength="9", folder="GW3", landed=T0 + dt.timedelta(days=14)),
        _team_row(3, folder="GW3", landed=T0 + dt.timedelta(days=14)),
    ]
    data, schema = _teams(rows)
    res = resolve(spark.createDataFrame(data, schema), contract("teams"))
    codes = sorted(r.code for r in res.bronze.collect())
    assert codes == [1]
    failed = res.batches.where("failed").select("gw_folder", "rule").collect()
    assert [(r.gw_folder, r.rule) for r in failed] == [("GW3", "strength not allowed")]


def test_null_required_columns_are_quarantined_with_reasons_in_order(spark):
    rows = [_team_row(1, name=None, fotmob=None), _team_row(2), _team_row(2)]
    data, schema = _teams(rows)
    res = resolve(spark.createDataFrame(data, schema), contract("teams"))
    assert res.bronze.count() == 1  # the exact repeat counts once
    reasons = [r._validation_error for r in res.quarantine.collect()]
    assert reasons == ["name is null, fotmob_name is null"]


def test_empty_batch_clears_its_key(spark):
    rows = [_team_row(1, landed=T0), _team_row(1, name=None, folder="GW2", landed=T0 + dt.timedelta(days=1))]
    data, schema = _teams(rows)
    res = resolve(spark.createDataFrame(data, schema), contract("teams"))
    assert res.bronze.count() == 0
    assert res.quarantine.count() == 1


def test_match_id_loaded_under_another_partition_fails_the_later_batch(spark, small_dir):
    feed = read_feed(spark, small_dir, "matches")
    one = feed.where(F.col("gw_folder") == "GW3").limit(1)
    moved = (one.withColumn("gw_folder", F.lit("GW4")).withColumn("gameweek", F.lit(4).cast("bigint"))
             .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 400 DAYS")))
    res = resolve(feed.unionByName(moved), contract("matches"))
    failed = res.batches.where("failed").select("gw_folder", "rule").collect()
    assert ("GW4", "match_id in another partition") in [(r.gw_folder, r.rule) for r in failed]
    mid = one.first().match_id
    assert res.bronze.where(F.col("match_id") == mid).count() == 1


def test_kickoff_time_is_parsed_as_utc(spark, small_dir):
    res = ingest_dataset(spark, small_dir, "matches")
    raw = read_feed(spark, small_dir, "matches").where(F.col("kickoff_time").rlike("^\\d{4}-"))
    sample = raw.select("match_id", "kickoff_time").limit(5).collect()
    got = {r.match_id: r.kickoff_time for r in res.bronze.select("match_id", "kickoff_time").collect()}
    for r in sample:
        if r.match_id in got and got[r.match_id] is not None:
            expect = dt.datetime.fromisoformat(r.kickoff_time.replace("Z", "").replace("T", " "))
            value = got[r.match_id]
            if value.tzinfo is None:
                value = value.replace(tzinfo=None)
            assert value.strftime("%Y-%m-%d %H:%M:%S") == expect.strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shared_match_ids_resolve_like_sequential_loads(spark, small_dir, seed):
    """Made-up landings: a small pool of match ids reused across folders,
    competitions and landings, some batches refused for a bad kickoff time."""
    import random

    rng = random.Random(seed)
    template = read_feed(spark, small_dir, "matches").where(F.col("season") == "2025-2026").first().asDict()
    rows = []
    for b in range(40):
        comp = rng.choice(["League A", "League B"])
        folder = f"GW{rng.randint(1, 4)}"
        landed = T0 + dt.timedelta(hours=rng.randint(0, 30))
        bad = rng.random() < 0.15
        for mid in rng.sample(range(8), rng.randint(1, 3)):
            r = dict(template)
            r.update(match_id=f"m{mid}", competition=comp, gw_folder=folder, landed_at=landed,
                     gameweek=int(folder[2:]), kickoff_time="TBC" if bad else "2025-09-01 15:00:00")
            rows.append(r)
    feed = spark.createDataFrame(pd.DataFrame(rows), schema=read_feed(spark, small_dir, "matches").schema)
    c = contract("matches")
    res = resolve(feed, c)
    cols = [x for x in c.bronze_columns() if x not in ("ingested_at", "kickoff_time")]
    got = res.bronze.select(*cols).toPandas()
    bronze, _ = load_sequentially(feed.toPandas(), c)
    assert _canon(got) == _canon(bronze_frame(bronze, c)[cols])


def test_only_rows_that_may_be_repeats_are_shuffled(spark):
    from touchline.plans.ingest import distinct_rows

    # Made-up rows; nulls in different columns give equal hashes, but the rows differ.
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", "c"), (3, None, None), (3, None, None), (3, None, None)]
    some = distinct_rows(spark.createDataFrame(rows, "id bigint, x string, y string"))
    assert sorted(map(tuple, some.collect()), key=repr) == sorted(set(rows), key=repr)
    none = distinct_rows(spark.range(1000).selectExpr("id", "string(id) as x"))
    assert none.count() == 1000 and "hashpartitioning" not in none._jdf.queryExecution().executedPlan().toString()


def test_cleaned_rows_are_not_written_besides_bronze(spark, monkeypatch):
    written = {}

    def stage(df, name="stage"):
        written[name] = df.count()
        return df

    monkeypatch.setattr(ingest, "stage", stage)
    schema = ("player_code bigint, player_id bigint, first_name string, second_name string, web_name string, "
              "team_code bigint, position string, competition string, season string, gw_folder string, landed_at timestamp")
    rows = [(i, i, "A", "B", "C", 1, "Forward", "Made-up League", "2025-2026", "GW1", T0) for i in range(20)]
    result = resolve(spark.createDataFrame(rows + rows[:2], schema), contract("players"))
    assert result.bronze.count() == 20
    assert result.batches.select("rows_valid", "applied").collect() == [(20, True)]
    assert max(written.values()) == 2
