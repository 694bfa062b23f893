"""Jobs for the football analyses, each computed from a folder of landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import analytics, staging
from touchline.plans.forecasts import forecast_fixture_results as forecast
from touchline.plans.squads import best_squad_within_budget as best_squad
from touchline.plans.warehouse import Warehouse, warehouse_from_feeds
from touchline.session import prepare_session
from touchline.sources.feeds import read_feed, read_table


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    prepare_session(spark)
    return warehouse_from_feeds(spark, source_dir)


def league_table_by_gameweek(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.league_table_by_gameweek(wh.bronze.table("matches"), wh.int_match_team_unpivoted,
                                              wh.stg_teams, wh.team_competitions)


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.head_to_head_records(_wh(spark, source_dir).int_match_team_unpivoted)


def home_away_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.home_away_split(_wh(spark, source_dir).stg_matches)


def team_xg_overperformance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.team_xg_overperformance(
        wh.int_match_team_unpivoted, analytics.match_competitions(wh.bronze.table("matches")))


def top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.top_scorers(wh.fact_player_match_performance, wh.bronze.table("matches"))


def player_transfer_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.player_transfer_log(_wh(spark, source_dir).int_player_team_history)


def player_availability_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.player_availability_timeline(_wh(spark, source_dir).stg_playerstats)


def double_gameweek_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.double_gameweek_teams(wh.bronze.table("matches"), wh.int_match_team_unpivoted,
                                           wh.stg_teams, wh.team_competitions)


def price_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_movers(_wh(spark, source_dir).stg_playerstats)


def fixture_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.fixture_difficulty(wh.bronze.table("fixtures"), wh.stg_teams)


def match_result_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare_session(spark)
    return analytics.match_result_corrections(read_feed(spark, source_dir, "matches"))


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_players(read_feed(spark, source_dir, "playermatchstats"))


def approx_minutes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_minutes_quantiles(read_feed(spark, source_dir, "playermatchstats"))


def team_recent_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.team_recent_form(_wh(spark, source_dir).bronze.table("matches"))


def player_value_per_million(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.player_value_per_million(wh.stg_playerstats, wh.int_player_team_history)


def fixture_result_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = _wh(spark, source_dir).bronze
    return analytics.fixture_result_reconciliation(bronze.table("fixtures"), bronze.table("matches"))


def goalkeeper_shot_stopping(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.goalkeeper_shot_stopping(
        wh.bronze.table("playermatchstats"), read_table(spark, source_dir, "playermatchdetails"),
        wh.int_player_team_history)


def forecast_fixture_results(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = _wh(spark, source_dir).bronze
    return forecast(bronze.table("fixtures"), bronze.table("matches"))


def best_squad_within_budget(spark: SparkSession, source_dir: str, budget: float = 100.0) -> DataFrame:
    wh = _wh(spark, source_dir)
    snapshots = staging.distinct_playerstats(wh.bronze.table("playerstats"))
    return best_squad(analytics.latest_values(snapshots, wh.int_player_team_history, "competition"), budget)
