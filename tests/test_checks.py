"""Load checks and data tests, each seen passing and failing; backfill reports."""

from __future__ import annotations

import datetime as dt

from touchline.operators.quality import ModelTests, run_tests
from touchline.plans import checks
from touchline.plans.ingest import resolve
from touchline.sources.contracts import contract

T0 = dt.datetime(2025, 9, 1, 10, 0, 0)
SCHEMA = ("code bigint, id bigint, name string, short_name string, strength string, "
          "strength_overall_home bigint, strength_overall_away bigint, strength_attack_home bigint, "
          "strength_attack_away bigint, strength_defence_home bigint, strength_defence_away bigint, "
          "pulse_id bigint, fotmob_name string, competition string, season string, gw_folder string, "
          "landed_at timestamp")


def _team(code, folder, landed, name="Northfield", strength="3"):
    # Made-up team rows for the test.
    return (code, code + 100, name, "NOR", strength, 1, 1, 1, 1, 1, 1, 7, "North", "Test League",
            "2025-2026", folder, landed)


def _result(spark, rows):
    return resolve(spark.createDataFrame(rows, SCHEMA), contract("teams"), materialize=False)


def test_quarantine_rate_passes_and_fails(spark):
    good = [_team(i, "GW1", T0) for i in range(20)]
    bad = [_team(i, "GW2", T0 + dt.timedelta(days=7), name=None if i < 3 else "N") for i in range(20)]
    res = _result(spark, good + bad)
    rows = {r.gameweek: r for r in checks.quarantine_rate_check(res).collect()}
    assert rows[1].passed and rows[1].rate == 0.0
    assert not rows[2].passed and abs(rows[2].rate - 0.15) < 1e-9 and rows[2].severity == "warn"


def test_partition_not_empty_and_row_counts(spark):
    first = [_team(1, "GW1", T0), _team(2, "GW1", T0)]
    empty = [_team(1, "GW2", T0 + dt.timedelta(days=7), name=None)]
    refused = [_team(3, "GW3", T0 + dt.timedelta(days=14), strength="7")]
    res = _result(spark, first + empty + refused)
    not_empty = {r.gameweek: r.passed for r in checks.partition_not_empty(res).collect()}
    assert not_empty == {1: True, 2: False, 3: True}
    recon = checks.row_count_reconciliation(res, res.bronze).collect()
    assert len(recon) == 1 and not recon[0].passed and recon[0].severity == "error"
    loaded = {r.gameweek: (r.rows_loaded, r.passed) for r in checks.rows_loaded_check(res, res.bronze).collect()}
    assert loaded == {1: (0, False), 2: (0, False), 3: (0, False)}


def test_data_tests_pass_and_fail(spark):
    # Made-up model rows: one repeated key, one null, one value out of range.
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 50), (2, None, 7)], "k int, v string, n int")
    parent = spark.createDataFrame([(1,)], "k int")
    spec = ModelTests("m", not_null=("k", "v"), unique=("k",), accepted_range={"n": (0, 10)},
                      accepted_values={"v": ("a", "b")}, relationships={"k": ("p", "k")})
    out = {(r.test, r.target): (r.failures, r.passed) for r in run_tests({"m": df, "p": parent}, [spec]).collect()}
    assert out[("not_null", "k")] == (0, True)
    assert out[("not_null", "v")] == (1, False)
    assert out[("unique", "k")] == (1, False)
    assert out[("accepted_range", "n")] == (1, False)
    assert out[("accepted_values", "v")] == (0, True)
    assert out[("relationships", "k")] == (1, False)
