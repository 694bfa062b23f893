"""Warehouse models: history, form, standings, unpivot, keys and SQL cross-checks."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import (
    decode_status,
    lenient_cast,
    parse_utc_timestamp,
    safe_ratio,
    season_label,
    surrogate_key,
    validation_reason,
)
from touchline.plans import analytics, marts
from touchline.plans.intermediate import int_match_team_unpivoted, int_player_team_history
from touchline.plans.warehouse import warehouse_from_feeds


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_from_feeds(spark, small_dir)


def _snapshots(spark, rows):
    # Player ids, teams and names are made up for the test.
    schema = ("player_id bigint, first_name string, second_name string, official_fpl_display_name string, "
              "official_fpl_team_code bigint, official_fpl_position string, season string, gameweek int, "
              "ingested_at timestamp")
    now = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, "Ann", "Lee", "Lee", t, pos, s, g, now) for p, t, pos, s, g in rows], schema)


def test_history_a_to_b_to_a_gives_three_runs_and_bridges_gaps(spark):
    rows = [(1, 10, "Defender", "2025-2026", g) for g in (1, 2, 4)]
    rows += [(1, 20, "Defender", "2025-2026", 5), (1, 10, "Defender", "2025-2026", 9)]
    hist = int_player_team_history(_snapshots(spark, rows)).orderBy("gameweek_effective_from").collect()
    assert [(r.team_code, r.gameweek_effective_from, r.gameweek_effective_to) for r in hist] == \
        [(10, 1, 4), (20, 5, 5), (10, 9, 38)]
    assert [r.is_current for r in hist] == [False, False, True]


def test_history_position_change_and_current_flag_across_seasons(spark):
    rows = [(2, 10, "Defender", "2024-2025", 1), (2, 10, "Midfielder", "2024-2025", 3),
            (2, 30, "Midfielder", "2025-2026", 2)]
    hist = int_player_team_history(_snapshots(spark, rows)).orderBy("season", "gameweek_effective_from").collect()
    assert [(r.season, r.position, r.gameweek_effective_from, r.gameweek_effective_to, r.is_current)
            for r in hist] == [("2024-2025", "Defender", 1, 1, False), ("2024-2025", "Midfielder", 3, 38, False),
                               ("2025-2026", "Midfielder", 2, 38, True)]


def test_rolling_goals_count_rows_not_calendar_gameweeks(spark):
    # Made-up fact rows: goals 1, 2, 0, 4 in gameweeks 1, 2, 7, 8.
    schema = "player_sk string, match_sk string, season string, gameweek bigint, minutes_played bigint, " \
             "goals bigint, assists bigint, xg double, xa double"
    fact = spark.createDataFrame([("p", f"m{g}", "2025-2026", g, 90, goals, 0, 0.5, 0.25)
                                  for g, goals in ((1, 1), (2, 2), (7, 0), (8, 4))], schema)
    dim = spark.createDataFrame([("p", 7, "Lee", "Forward")],
                                "player_sk string, player_id bigint, display_name string, position string")
    form = marts.mart_player_form(fact, dim).orderBy("gameweek").collect()
    assert [r.rolling_3_gw_goals for r in form] == [1, 3, 3, 6]
    assert [r.goal_involvements for r in form] == [1, 2, 0, 4]


def test_unpivot_doubles_rows_and_balances_goals(wh):
    stg = wh.stg_matches
    unp = int_match_team_unpivoted(stg)
    assert unp.count() == 2 * stg.count()
    per = unp.groupBy("season").agg(F.sum("score").alias("f"), F.sum("opponent_score").alias("a")).collect()
    assert all(r.f == r.a for r in per)


def test_head_to_head_pairs_mirror(wh):
    h2h = analytics.head_to_head_records(wh.int_match_team_unpivoted).collect()
    by = {(r.season, r.team_code, r.opponent_code): r for r in h2h}
    for (s, t, o), r in by.items():
        m = by[(s, o, t)]
        assert (r.wins, r.losses, r.draws, r.goals_for) == (m.losses, m.wins, m.draws, m.goals_against)


def test_league_table_matches_sql_over_the_same_bronze(spark, wh):
    """The season table, recomputed in DuckDB from the same bronze rows."""
    got = {(r.team_code, r.season): (r.played, r.won, r.drawn, r.lost, r.goals_for, r.goals_against, r.points,
                                     r.league_position)
           for r in wh.mart_team_season_summary.collect() if r.team_code is not None}
    matches = wh.stg_matches.select("match_id", "season", "home_team", "away_team", "home_score",
                                    "away_score").toPandas()
    teams = wh.stg_teams.select("team_code", "season").toPandas()
    comps = wh.team_competitions.toPandas()
    con = duckdb.connect()
    con.register("m", matches)
    con.register("t", teams)
    con.register("c", comps)
    rows = con.execute("""
        with sides as (
            select season, home_team as team, home_score as s, away_score as a from m
            union all
            select season, away_team, away_score, home_score from m),
        agg as (
            select t.team_code, t.season, count(s.team) as played,
                   count(*) filter (where s.s > s.a) as won,
                   count(*) filter (where s.s = s.a) as drawn,
                   count(*) filter (where s.s < s.a) as lost,
                   sum(s.s) as gf, sum(s.a) as ga,
                   sum(case when s.s > s.a then 3 when s.s = s.a then 1 else 0 end) as pts
            from t join sides s on s.team = t.team_code and s.season = t.season
            group by all)
        select a.team_code, a.season, played, won, drawn, lost, gf, ga, pts,
               rank() over (partition by c.competition, a.season
                            order by pts desc nulls last, gf - ga desc nulls last, gf desc nulls last) as pos
        from agg a join c on c.team_code = a.team_code and c.season = a.season
    """).fetchall()
    expected = {(r[0], r[1]): tuple(int(x) for x in r[2:]) for r in rows}
    assert got == expected


def test_surrogate_keys_are_deterministic_and_never_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 1)], "x string, y int")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and all(k is not None for k in keys)


def test_column_functions(spark):
    df = spark.createDataFrame([("2024-2025", "d", "3.0", "2024-10-20T15:00:00Z", None)],
                               "s string, st string, n string, k string, v string")
    row = df.select(season_label("s").alias("label"), decode_status("st").alias("status"),
                    decode_status(F.lit("x")).alias("other"), lenient_cast("n", "bigint").alias("n"),
                    lenient_cast(F.lit("3.5"), "bigint").alias("bad"),
                    parse_utc_timestamp("k").alias("ts"), parse_utc_timestamp(F.lit("TBC")).alias("tbc"),
                    validation_reason(["s", "v"]).alias("why"),
                    safe_ratio(F.lit(1), F.lit(0), 90.0, 2).alias("zero"),
                    safe_ratio(F.lit(3), F.lit(270), 90.0, 2).alias("rate")).first()
    assert row.label == "2024/2025 Season"
    assert (row.status, row.other) == ("Doubtful", "Unknown")
    assert (row.n, row.bad) == (3, None)
    assert row.ts is not None and row.tbc is None
    assert row.why == "v is null"
    assert row.zero is None and row.rate == 1.0
