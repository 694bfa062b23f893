"""Analyses recomputed in DuckDB from the same bronze rows the Spark jobs read."""

from __future__ import annotations

import math

import duckdb
import pytest

from touchline.plans import analytics
from touchline.plans.warehouse import warehouse_from_feeds


@pytest.fixture(scope="module")
def env(spark, mid_dir):
    wh = warehouse_from_feeds(spark, mid_dir)
    con = duckdb.connect()
    con.register("matches", wh.bronze.table("matches").drop("kickoff_time", "ingested_at").toPandas())
    con.register("fixtures", wh.bronze.table("fixtures").drop("ingested_at").toPandas())
    con.register("teams", wh.stg_teams.drop("ingested_at").toPandas())
    con.register("comps", wh.team_competitions.toPandas())
    con.register("fact", wh.fact_player_match_performance.select("match_id", "season", "player_id", "goals")
                 .toPandas())
    con.execute("""CREATE VIEW sides AS
        SELECT competition, season, gameweek, home_team AS team, away_team AS opp, home_score AS s, away_score AS a,
               home_expected_goals_xg AS xg, away_expected_goals_xg AS xga, true AS is_home FROM matches
        UNION ALL
        SELECT competition, season, gameweek, away_team, home_team, away_score, home_score,
               away_expected_goals_xg, home_expected_goals_xg, false FROM matches""")
    return wh, con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(None if v is None or (isinstance(v, float) and math.isnan(v))
                         else round(float(v), 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def test_league_table_by_gameweek(env):
    wh, con = env
    got = analytics.league_table_by_gameweek(wh.bronze.table("matches"), wh.int_match_team_unpivoted,
                                             wh.stg_teams, wh.team_competitions).collect()
    expected = con.execute("""
        WITH spine AS (
            SELECT DISTINCT c.competition, t.season, g.gameweek, t.team_code
            FROM (SELECT DISTINCT team_code, season FROM teams) t
            JOIN comps c USING (team_code, season)
            JOIN (SELECT DISTINCT competition, season, gameweek FROM matches) g
              ON g.competition = c.competition AND g.season = t.season),
        totals AS (
            SELECT sp.competition, sp.season, sp.gameweek, sp.team_code,
                   count(s.team) AS played,
                   coalesce(sum(CASE WHEN s.s > s.a THEN 3 WHEN s.s = s.a THEN 1 ELSE 0 END), 0) AS points,
                   sum(s.s) AS gf, sum(s.a) AS ga
            FROM spine sp LEFT JOIN sides s
              ON s.team = sp.team_code AND s.season = sp.season AND s.gameweek <= sp.gameweek
            GROUP BY ALL)
        SELECT competition, season, gameweek, team_code, played, points, gf - ga AS gd, gf,
               rank() OVER (PARTITION BY competition, season, gameweek
                            ORDER BY points DESC NULLS LAST, gf - ga DESC NULLS LAST, gf DESC NULLS LAST)
        FROM totals""").fetchall()
    assert _norm(tuple(r) for r in got) == _norm(expected)


def test_head_to_head_and_home_away(env):
    wh, con = env
    h2h = analytics.head_to_head_records(wh.int_match_team_unpivoted).collect()
    exp = con.execute("""
        SELECT season, team, opp, count(*), count(*) FILTER (WHERE s > a), count(*) FILTER (WHERE s = a),
               count(*) FILTER (WHERE s < a), sum(s), sum(a)
        FROM sides WHERE s IS NOT NULL AND a IS NOT NULL GROUP BY ALL""").fetchall()
    assert _norm(tuple(r) for r in h2h) == _norm(exp)
    split = analytics.home_away_split(wh.stg_matches).collect()
    exp = con.execute("""
        SELECT team, season, is_home, count(*),
               sum(CASE WHEN s > a THEN 3 WHEN s = a THEN 1 ELSE 0 END), sum(s), sum(a), sum(xg), sum(xga)
        FROM sides WHERE s IS NOT NULL AND a IS NOT NULL GROUP BY ALL""").fetchall()
    assert _norm(tuple(r) for r in split) == _norm(exp)


def test_top_scorers_keep_ties_at_the_cut(env):
    wh, con = env
    got = analytics.top_scorers(wh.fact_player_match_performance, wh.bronze.table("matches")).collect()
    exp = con.execute("""
        WITH goals AS (
            SELECT m.competition, f.season, f.player_id, sum(f.goals) AS goals
            FROM fact f LEFT JOIN matches m USING (match_id) GROUP BY ALL HAVING sum(f.goals) > 0)
        SELECT * FROM (
            SELECT *, rank() OVER (PARTITION BY competition, season ORDER BY goals DESC) AS rk FROM goals)
        WHERE rk <= 10""").fetchall()
    assert _norm(tuple(r) for r in got) == _norm(exp)


def test_fixture_difficulty_and_double_gameweeks(env):
    wh, con = env
    got = analytics.fixture_difficulty(wh.bronze.table("fixtures"), wh.stg_teams).collect()
    exp = con.execute("""
        WITH strength AS (
            SELECT team_code, min(TRY_CAST(strength AS INTEGER)) AS st FROM teams
            WHERE season = '2025-2026' GROUP BY team_code),
        sides AS (
            SELECT CAST(home_team AS BIGINT) AS team, CAST(away_team AS BIGINT) AS opp FROM fixtures
            WHERE season = '2025-2026' AND finished = false
            UNION ALL
            SELECT CAST(away_team AS BIGINT), CAST(home_team AS BIGINT) FROM fixtures
            WHERE season = '2025-2026' AND finished = false)
        SELECT team, count(*), avg(st) FROM sides LEFT JOIN strength ON strength.team_code = sides.opp
        GROUP BY team""").fetchall()
    assert _norm(tuple(r) for r in got) == _norm(exp)
    dgw = analytics.double_gameweek_teams(wh.bronze.table("matches"), wh.int_match_team_unpivoted,
                                          wh.stg_teams, wh.team_competitions).collect()
    exp = con.execute("""
        WITH spine AS (
            SELECT DISTINCT t.team_code, t.season, g.gameweek
            FROM (SELECT DISTINCT team_code, season FROM teams) t
            JOIN comps c USING (team_code, season)
            JOIN (SELECT DISTINCT competition, season, gameweek FROM matches WHERE gameweek BETWEEN 1 AND 38) g
              ON g.competition = c.competition AND g.season = t.season),
        counts AS (SELECT team AS team_code, season, gameweek, count(*) AS n FROM sides GROUP BY ALL)
        SELECT s.team_code, s.season, s.gameweek, coalesce(n, 0) FROM spine s
        LEFT JOIN counts USING (team_code, season, gameweek) WHERE coalesce(n, 0) <> 1""").fetchall()
    assert _norm(tuple(r) for r in dgw) == _norm(exp)
