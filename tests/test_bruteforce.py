"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from touchline.jobs import analytics, quality, streaming
from touchline.sources.feeds import read_feed


def _rank_error_ok(values: np.ndarray, got: float, q: float, tol: float = 0.01) -> bool:
    """True when some rank holding ``got`` lies within tol·n of the exact rank."""
    v = np.sort(values)
    n = len(v)
    target = q * n
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    return lo - tol * n - 1 <= target <= hi + tol * n + 1


def test_approx_distinct_players_within_two_percent(spark, mid_dir):
    got = {(r.competition, r.season): r.players
           for r in analytics.approx_distinct_players(spark, mid_dir).collect()}
    pms = read_feed(spark, mid_dir, "playermatchstats").select("competition", "season", "player_id").toPandas()
    exact = pms.dropna().groupby(["competition", "season"])["player_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n


def test_minutes_quantiles_rank_error_within_one_percent(spark, mid_dir):
    out = analytics.approx_minutes_quantiles(spark, mid_dir).collect()
    pms = read_feed(spark, mid_dir, "playermatchstats").select("competition", "season", "minutes_played").toPandas()
    for r in out:
        vals = pms[(pms.competition == r.competition) & (pms.season == r.season)]["minutes_played"].dropna().to_numpy()
        assert r.n == len(vals)
        assert _rank_error_ok(vals, r.p50, 0.5) and _rank_error_ok(vals, r.p90, 0.9)


def test_column_profile_exact_parts_and_quartiles(spark, mid_dir):
    prof = {r.column_name: r for r in quality.column_profile(spark, mid_dir).collect()}
    pms = read_feed(spark, mid_dir, "playermatchstats").toPandas()
    for col in ("goals", "xg", "minutes_played", "top_speed"):
        s = pms[col].astype(float)
        r = prof[col]
        assert r.non_null == s.notna().sum() and r.nulls == s.isna().sum()
        assert np.isclose(r.mean, s.mean()) and np.isclose(r.stddev, s.std(ddof=1))
        assert r.min == s.min() and r.max == s.max()
        vals = s.dropna().to_numpy()
        assert _rank_error_ok(vals, r.p25, 0.25) and _rank_error_ok(vals, r.p75, 0.75)


def test_latest_match_state_equals_pandas(spark, small_dir, scratch_dir):
    got = streaming.stream_latest_match_state(spark, small_dir, root=scratch_dir).toPandas()
    feed = read_feed(spark, small_dir, "matches").toPandas()
    latest = feed[feed.landed_at == feed.groupby("match_id").landed_at.transform("max")]
    per_id = latest.groupby("match_id").size()
    assert len(got) == feed.match_id.nunique()
    single = per_id[per_id == 1].index
    exp = latest[latest.match_id.isin(single)].set_index("match_id").sort_index()
    act = got[got.match_id.isin(single)].set_index("match_id").sort_index()[exp.columns]
    pd.testing.assert_frame_equal(act.astype(str), exp.astype(str))


def _lenient(value, dtype):
    """Plain-Python reading of one CSV value: empty is null, '3.0' is 3 for integers."""
    if value is None:
        return None
    text = value.strip()
    if text == "":
        return None
    try:
        if dtype == "bigint":
            number = float(text)
            return int(number) if number.is_integer() else None
        if dtype == "double":
            return float(text)
        if dtype == "boolean":
            low = text.lower()
            return True if low in ("true", "t", "1", "yes") else False if low in ("false", "f", "0", "no") else None
    except ValueError:
        return None
    return text
