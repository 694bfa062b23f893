"""Readers for the landed feed tables.

Each feed is one Parquet table per dataset holding the rows of every landed
CSV file, with the landing columns (competition, season, gw_folder,
landed_at) taken from the file's path.  Readers return lazy DataFrames, so
later projections and filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.contracts import CONTRACTS, contract

FEED_TABLES = {name: c.table for name, c in CONTRACTS.items()}


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(table_path(source_dir, table))


def read_feed(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """The landed rows of one dataset, by dataset name (e.g. 'matches')."""
    return read_table(spark, source_dir, contract(dataset).table)


def read_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed raw files: path, keys, content type, whole body, time."""
    return read_table(spark, source_dir, "landed_files")


def read_csv_bodies(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files on storage as (file_path, body): one row per whole file.

    Files are read in parallel with the text source in whole-file mode, so
    a body can then be parsed like a landed file, each file bound by its own
    header.
    """
    df = spark.read.text(paths, wholetext=True)
    return df.select(df["_metadata.file_path"].alias("file_path"), df["value"].alias("body"))
