"""Models, data tests and audits on a few rows each, with results worked out by hand."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import functions as F

from touchline.operators.joins import find_orphans
from touchline.operators.quality import ModelTests, run_tests
from touchline.plans import dimensions, facts, intermediate, marts, staging
from touchline.plans.checks import history_fanout_audit, source_freshness
from touchline.sources.contracts import PLAYERMATCHSTATS_COLUMNS

OLD, NEW = "2024-2025", "2025-2026"


def key(*parts) -> str:
    return md5("-".join(map(str, parts)).encode()).hexdigest()


def table(spark, schema: str, rows: list[tuple], columns=(), kind: str = "double"):
    """``rows`` with the remaining ``columns`` null."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({c: F.lit(None).cast(kind) for c in columns if c not in df.columns})


def matches(spark):
    schema = "match_id string, season string, gameweek bigint, home_team bigint, away_team bigint, home_score bigint"
    return table(spark, schema, [("m1", OLD, 38, 1, 2, 3), ("m2", NEW, 1, 1, 9, 0), ("m3", NEW, 2, 2, 1, None)], staging.STG_MATCH_COLUMNS)


def teams(spark):
    """Team 1 is loaded twice this season, and twice at once with different names last season."""
    schema = "code bigint, id bigint, season string, ingested_at string, name string, competition string"
    rows = [(1, 11, NEW, "2025-08-01", "Old name"), (1, 11, NEW, "2025-09-01", "Town"), (2, 12, NEW, "2025-09-01", "City"),
            (1, 21, OLD, "2024-08-01", "B"), (1, 21, OLD, "2024-08-01", "A"), (2, 22, OLD, "2024-08-01", "City")]
    df = spark.createDataFrame([(*r, "L") for r in rows], schema)
    df = df.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    return df.withColumns({c: F.lit(None).cast("string") for c in staging.TEAM_COLUMNS
                           if c not in (*df.columns, "team_code", "team_id")})


def test_spines_and_dimensions(spark):
    played, staged = matches(spark), staging.stg_teams(teams(spark))
    assert {(r.team_id, r.name) for r in staged.collect()} == {(11, "Town"), (12, "City"), (21, "A"), (22, "City")}

    seasons = dimensions.dim_season(intermediate.int_season_spine(played))
    assert {(r.season_sk, r.season_id, r.is_current) for r in seasons.collect()} == {(key(OLD), OLD, False), (key(NEW), NEW, True)}
    gameweeks = dimensions.dim_gameweek(intermediate.int_gameweek_spine(played), seasons)
    assert {(r.gameweek_sk, r.season_sk, r.gameweek_number, r.is_current) for r in gameweeks.collect()} == {
        (key(38, OLD), key(OLD), 38, False), (key(1, NEW), key(NEW), 1, False), (key(2, NEW), key(NEW), 2, True)}
    known = dimensions.dim_team(intermediate.int_team_season_spine(staged), seasons)
    assert {(r.team_sk, r.season_sk, r.team_code, r.is_current) for r in known.collect()} == {
        (key(11, NEW), key(NEW), 1, True), (key(12, NEW), key(NEW), 2, True),
        (key(21, OLD), key(OLD), 1, False), (key(22, OLD), key(OLD), 2, False)}

    out = dimensions.dim_match(played, known, gameweeks, seasons)
    assert {(r.match_sk, r.home_team_sk, r.away_team_sk, r.gameweek_sk, r.season_sk, r.home_score) for r in out.collect()} == {
        (key("m1"), key(21, OLD), key(22, OLD), key(38, OLD), key(OLD), 3),
        (key("m2"), key(11, NEW), None, key(1, NEW), key(NEW), 0),  # team 9 is unknown
        (key("m3"), key(12, NEW), key(11, NEW), key(2, NEW), key(NEW), None)}

    history = table(spark, "player_id bigint, season string, team_code bigint, gameweek_effective_from int, gameweek_effective_to int",
                    [(7, NEW, 1, 1, 2), (7, NEW, 9, 3, 38)], dimensions.DIM_PLAYER_COLUMNS, "string").drop("player_sk", "team_sk", "season_sk")
    players = dimensions.dim_player(history, known)
    assert {(r.player_sk, r.team_sk, r.season_sk) for r in players.collect()} == {
        (key(7, NEW, 1), key(11, NEW), key(NEW)), (key(7, NEW, 3), None, None)}


VERSIONS = "player_sk string, team_sk string, player_id bigint, season string, gameweek_effective_from int, gameweek_effective_to int"


def test_player_facts_take_the_version_of_the_gameweek(spark):
    versions = spark.createDataFrame([("v1", "t1", 7, NEW, 1, 2), ("v2", "t2", 7, NEW, 3, 38)], VERSIONS)
    known = spark.createDataFrame([("a", "ka", NEW, 2), ("b", "kb", NEW, 3)], "match_id string, match_sk string, season string, gameweek int")
    rows = [(7, "a", 1), (7, "a", 1), (7, "b", 2), (8, "b", 3), (7, "unknown", 4)]
    stats = table(spark, "player_id bigint, match_id string, goals bigint", rows, PLAYERMATCHSTATS_COLUMNS)
    out = facts.fact_player_match_performance(staging.stg_playermatchstats(stats), known, versions)
    assert sorted((r.goals, r.match_sk, r.gameweek, r.player_sk, r.team_sk) for r in out.collect()) == [
        (1, "ka", 2, "v1", "t1"), (1, "ka", 2, "v1", "t1"), (2, "kb", 3, "v2", "t2"), (3, "kb", 3, None, None)]

    snapshots = table(spark, "id bigint, season string, gameweek bigint, total_points bigint", [(7, NEW, 2, 5), (7, NEW, 3, 6), (8, NEW, 4, 1)],
                      [c for c in facts.FACT_SNAPSHOT_COLUMNS if c not in ("player_sk", "gameweek_sk")])
    gameweeks = spark.createDataFrame([(NEW, 2, "g2"), (NEW, 3, "g3")], "season string, gameweek_number int, gameweek_sk string")
    out = facts.fact_player_gameweek_snapshot(snapshots, gameweeks, versions)
    assert {(r.total_points, r.gameweek_sk, r.player_sk) for r in out.collect()} == {(5, "g2", "v1"), (6, "g3", "v2"), (1, None, None)}


def test_player_season_summary_adds_up_and_rates(spark):
    rows = [("v1", NEW, 0, 90, 2, 3, 1), ("v1", NEW, 60, 30, 1, None, 0), ("v1", NEW, None, 0, 0, 0, 0), ("v2", NEW, 0, 0, 0, 0, 0)]
    played = table(spark, "player_sk string, season string, start_min bigint, minutes_played bigint, goals bigint, duels_won bigint, duels_lost bigint",
                   rows, marts.SEASON_TOTALS.values())
    players = table(spark, "player_sk string, player_id bigint, team_sk string", [("v1", 7, "t1"), ("v2", 8, None)],
                    ["season_sk", "first_name", "second_name", "display_name", "position"], "string")
    known = spark.createDataFrame([("t1", "Town", "TWN")], "team_sk string, name string, short_name string")
    out = {r.player_id: r for r in marts.mart_player_season_summary(played, players, known).collect()}
    one, two = out[7], out[8]
    assert (one.team_name, one.matches_played, one.starts, one.substitute_appearances) == ("Town", 3, 1, 1)
    assert (one.total_minutes, one.total_goals, one.total_duels_won, one.total_saves) == (120, 3, 3, None)
    assert (one.goals_per_90, one.duel_win_rate_pct) == (2.25, 75.0)
    assert (two.matches_played, two.goals_per_90, two.duel_win_rate_pct, two.team_name) == (1, None, None, None)


def test_data_tests_count_failures(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 2), ("a", 3)], "k string, v int")
    spec = ModelTests("m", accepted_values={"k": ("a",)}, combinations=(("k", "v"),))
    out = {r.test: (r.failures, r.passed) for r in run_tests({"m": rows}, [spec]).collect()}
    assert out == {"accepted_values": (1, False), "unique_combination": (2, False)}


def test_freshness_grades(spark):
    def loaded(hours: int | None):
        return spark.range(1).select(F.expr(f"timestamp'2025-01-05 00:00:00' - interval {hours or 0} hours").alias("ingested_at")).where(F.lit(hours is not None))

    ages = {"fresh": 1, "limit": 30, "late": 31, "old": 49, "empty": None, "teams": 99}
    out = source_freshness({name: loaded(h) for name, h in ages.items()}, F.expr("timestamp'2025-01-05 00:00:00'"))
    assert {r.source: r.status for r in out.collect()} == {"fresh": "pass", "limit": "pass", "late": "warn", "old": "error", "empty": "error"}


def test_orphans_and_overlapping_versions(spark):
    stats = spark.createDataFrame([(1, "a"), (1, "a"), (1, "x"), (2, "x"), (2, "b")], "player_id bigint, match_id string")
    known = spark.createDataFrame([("a", NEW, 2), ("b", NEW, 9)], "match_id string, season string, gameweek int")
    assert [tuple(r) for r in find_orphans(stats, known, "match_id").collect()] == [("x", 2)]
    periods = spark.createDataFrame([(1, NEW, 1, 2), (1, NEW, 2, 5), (2, NEW, 1, 8), (2, NEW, 9, 38)],
                                    "player_id bigint, season string, gameweek_effective_from int, gameweek_effective_to int")
    assert [tuple(r) for r in history_fanout_audit(stats, known, periods).collect()] == [(1, "a", 2)]
