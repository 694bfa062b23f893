"""Quality jobs: load checks, feed audits, constraint checks, data tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.plans import checks, lost_matches
from touchline.plans.ingest import IngestResult, ingest_dataset
from touchline.plans.warehouse import Warehouse, warehouse_from_feeds
from touchline.session import prepare_session
from touchline.sources.contracts import DATASETS, contract
from touchline.sources.feeds import read_feed


def _results(spark: SparkSession, source_dir: str, materialize: bool = False) -> dict[str, IngestResult]:
    """Every dataset resolved; ``materialize`` writes the clean rows and batch
    log first, for checks that read them several times."""
    prepare_session(spark)
    return {d: ingest_dataset(spark, source_dir, d, materialize=materialize) for d in DATASETS}


def _feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {contract(d).table: read_feed(spark, source_dir, d) for d in DATASETS}


def quarantine_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.union_all(checks.quarantine_rate_check(r) for r in _results(spark, source_dir).values())


def partition_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.union_all(checks.partition_not_empty(r) for r in _results(spark, source_dir).values())


def rows_loaded_check(spark: SparkSession, source_dir: str) -> DataFrame:
    results = _results(spark, source_dir, materialize=True)
    return checks.union_all(checks.rows_loaded_check(r, r.bronze) for r in results.values())


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.union_all(checks.row_count_reconciliation(r, r.bronze)
                            for r in _results(spark, source_dir, materialize=True).values())


def enforce_bronze_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.union_all(checks.enforce_bronze_constraints(r) for r in _results(spark, source_dir).values())


def source_freshness(spark: SparkSession, source_dir: str, now: Column | None = None) -> DataFrame:
    bronze = {d: r.bronze for d, r in _results(spark, source_dir).items()}
    return checks.source_freshness(bronze, now)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.table_row_counts(_feeds(spark, source_dir))


def duplicate_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_row_audit(_feeds(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.column_profile(read_feed(spark, source_dir, "playermatchstats"))


def _wh(spark: SparkSession, source_dir: str, materialize: bool = False) -> Warehouse:
    prepare_session(spark)
    return warehouse_from_feeds(spark, source_dir, materialize=materialize)


def find_orphan_player_match_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.find_orphan_player_match_rows(wh.stg_playermatchstats, wh.dim_match)


def history_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.history_fanout_audit(wh.stg_playermatchstats, wh.dim_match, wh.int_player_team_history)


def model_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, materialize=True)
    return checks.model_data_tests({name: wh.model(name) for name in wh.MODELS})


def trace_lost_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed matches that bronze lacks, with the reason and the player rows that lose their match."""
    matches = ingest_dataset(spark, source_dir, "matches")
    players = ingest_dataset(spark, source_dir, "playermatchstats", materialize=False)
    return lost_matches.trace_lost_matches(matches, players.bronze)
