"""Runs of single stored facts, and the analyses of form, value, fixtures and goalkeepers, on made-up rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from touchline.plans import analytics
from touchline.plans.warehouse import Bronze, Warehouse, warehouse_from_feeds

FACT = "fact_match_team_performance"


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return warehouse_from_feeds(spark, small_dir).bronze


def _warehouse(feeds, **changed):
    names = ("matches", "teams", "players", "playermatchstats", "playerstats")
    return Warehouse(Bronze.from_tables({n: changed[n] if n in changed else feeds.table(n) for n in names}), materialize=False)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_recent_form_takes_the_last_matches_by_kickoff(spark):
    # Team 1 wins gameweeks 1 and 2, but the match of gameweek 1 is played last; it rests in gameweek 3.
    rows = [("L", "S", 1, "a", "2025-03-01", 1, 2, 3, 0), ("L", "S", 2, "b", "2025-01-08", 1, 3, 1, 0),
            ("L", "S", 3, "c", "2025-01-15", 2, 3, 1, 1), ("L", "S", 4, "d", "2025-01-22", 3, 1, 2, 0),
            ("L", "S", 4, "e", "2025-01-23", 1, 2, None, None)]
    matches = spark.createDataFrame(rows, "competition string, season string, gameweek bigint, match_id string, kickoff_time string, "
                                          "home_team bigint, away_team bigint, home_score bigint, away_score bigint")
    form = {(r.team_code, r.gameweek): (r.matches, r.points, r.goal_difference)
            for r in analytics.team_recent_form(matches, last=2).collect()}
    assert form == {(1, 1): (1, 3, 3), (1, 2): (2, 6, 4), (1, 3): (2, 6, 4), (1, 4): (2, 3, 1),
                    (2, 1): (1, 0, -3), (2, 2): (1, 0, -3), (2, 3): (2, 1, -3), (2, 4): (2, 1, -3),
                    (3, 2): (1, 0, -1), (3, 3): (2, 1, -1), (3, 4): (2, 4, 2)}


HISTORY = "player_id bigint, season string, position string, gameweek_effective_from int, gameweek_effective_to int"


def test_value_ranks_within_positions_and_keeps_players_without_one(spark):
    stats = spark.createDataFrame([(1, "S", 1, 5, 4.0), (1, "S", 2, 20, 5.0), (2, "S", 2, 40, 10.0), (3, "S", 2, 9, 0.0), (4, "S", 2, 1, 1.0)],
                                  "id bigint, season string, gameweek bigint, total_points bigint, now_cost double")
    history = spark.createDataFrame([(1, "S", "Forward", 1, 38), (2, "S", "Forward", 2, 38), (3, "S", "Forward", 1, 38), (4, "S", "Forward", 3, 38)], HISTORY)
    rows = analytics.player_value_per_million(stats, history).orderBy("id").collect()
    assert [(r.gameweek, r.position, r.points_per_million, r.rank_in_position) for r in rows] == \
        [(2, "Forward", 4.0, 1), (2, "Forward", 4.0, 1), (2, "Forward", None, 3), (2, None, 1.0, 1)]


def test_fixtures_and_matches_disagree_only_where_listed(spark):
    schema = "match_id string, season string, gameweek double, home_team double, away_team double, home_score double, away_score double, finished boolean"
    s = "2025-2026"
    fixtures = spark.createDataFrame([("same", s, 1., 1., 2., 0., None, True), ("open", s, 1., 1., 2., None, None, False),
                                      ("gone", s, 1., 1., 2., 1., 1., True), ("moved", s, 2., 1., 2., 1., None, True)], schema)
    matches = spark.createDataFrame([("same", s, 1., 1., 2., 0., None, True), ("new", s, 1., 1., 2., 1., 1., True),
                                     ("moved", s, 3., 1., 2., 1., 0., True), ("old", "2024-2025", 1., 1., 2., 1., 1., True)], schema)
    got = {tuple(r) for r in analytics.fixture_result_reconciliation(fixtures, matches).collect()}
    assert got == {("gone", "missing result", None, None), ("new", "missing fixture", None, None),
                   ("moved", "gameweek", 2.0, 3.0), ("moved", "away_score", None, 0.0)}


def test_goalkeepers_are_summed_from_both_feeds(spark):
    history = spark.createDataFrame([(1, "S", "Goalkeeper", 1, 38), (2, "S", "Defender", 1, 38), (3, "S", "Goalkeeper", 1, 38)], HISTORY)
    stats = spark.createDataFrame([("L", "S", 1, 1, 3, 1), ("L", "S", 1, 2, None, 2), ("L", "S", 2, 1, 9, 9), ("L", "S", 3, 1, 1, 0)],
                                  "competition string, season string, player_id bigint, gameweek int, saves bigint, goals_conceded bigint")
    details = spark.createDataFrame(
        [("L", "S", 1, "GW1", 1, 9.0, 9.0), ("L", "S", 1, "GW1", 2, 1.234, 0.5), ("L", "S", 1, "GW1", 2, 1.234, 0.5), ("L", "S", 1, "GW3", 1, 1.0, None)],
        "competition string, season string, player_id bigint, gw_folder string, landed_at int, xgot_faced double, goals_prevented double")
    rows = analytics.goalkeeper_shot_stopping(stats, details, history).orderBy("player_id").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 2, 3, 3, 2.23, 0.5, 1), (3, 1, 1, 0, None, None, 2)]
