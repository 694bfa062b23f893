"""Jobs that publish one warehouse model, computed from a folder of landed feeds.

Each function takes a session and the folder holding the feed tables and
returns the model as a DataFrame.  Bronze is the state after applying every
landed batch in order (see ``touchline.plans.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import marts
from touchline.plans.warehouse import Warehouse, warehouse_from_feeds
from touchline.session import prepare_session
from touchline.sources.feeds import read_table


def _model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return warehouse_from_feeds(spark, source_dir).model(name)


def stg_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_matches")


def stg_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_players")


def stg_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_teams")


def stg_playermatchstats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_playermatchstats")


def stg_playerstats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_playerstats")


def stg_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_fixtures")


def stg_player_gameweek_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "stg_player_gameweek_stats")


def int_season_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_season_spine")


def int_gameweek_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_gameweek_spine")


def int_team_season_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_team_season_spine")


def int_match_team_unpivoted(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_match_team_unpivoted")


def int_player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "int_player_team_history")


def dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_season")


def dim_gameweek(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_gameweek")


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_team")


def dim_player(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_player")


def dim_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "dim_match")


def fact_match_team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fact_match_team_performance")


def fact_player_match_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fact_player_match_performance")


def fact_player_gameweek_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "fact_player_gameweek_snapshot")


def mart_team_gameweek_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "mart_team_gameweek_summary")


def mart_team_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "mart_team_season_summary")


def mart_player_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "mart_player_form")


def mart_player_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir, "mart_player_season_summary")


def mart_player_season_details(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return marts.mart_player_season_details(read_table(spark, source_dir, "playermatchdetails"), wh.stg_matches, wh.dim_player)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """All models over one shared bronze resolution."""
    prepare_session(spark)
    return warehouse_from_feeds(spark, source_dir)
