"""Landed rows of streamed feeds whose match ids belong to one partition at a time.

Whether a batch may load depends on which partitions hold its match ids when
it lands, and a stream does not bring batches in landing order.  So every
micro-batch is kept as it came, and the partitions that it can affect are
resolved again from all their batches, by the rule of a full ingest.  Which
partitions those are is found from the stored keys and match ids alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import folder_gameweek
from touchline.plans.ingest import LOAD_GAMEWEEK, IngestResult, eligible_condition, replace_key, resolve
from touchline.session import stage
from touchline.sources.contracts import FeedContract
from touchline.sources.sinks import bronze_exists, clear_partitions, read_bronze_with_keys


def landings_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/landed_rows/{dataset}"


def keep_landed(rows: DataFrame, c: FeedContract, root: str, epoch: int) -> DataFrame:
    """Store a micro-batch's landed rows and return all rows landed so far; a replayed epoch replaces itself."""
    path = landings_path(root, c.dataset)
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _keyed(rows: DataFrame, c: FeedContract) -> DataFrame:
    return rows.where(eligible_condition(c.dataset)).withColumn(LOAD_GAMEWEEK, folder_gameweek("gw_folder"))


def affected_partitions(new: DataFrame, landed: DataFrame, c: FeedContract) -> DataFrame:
    """Replace keys of ``new`` rows, and of all landed rows tied to them by shared match ids."""
    rk = replace_key(c)
    held = _keyed(landed, c).select(*rk, "match_id").distinct()
    keys = stage(_keyed(new, c).select(*rk).distinct(), "touched")
    count = keys.count()
    while True:
        ids = held.join(keys, rk, "left_semi").select("match_id").distinct()
        more = stage(held.join(ids, "match_id", "left_semi").select(*rk).union(keys).distinct(), "touched")
        found = more.count()
        if found == count:
            return more
        keys, count = more, found


def _without_loaded_ids(spark: SparkSession, rows: DataFrame, landed: DataFrame, c: FeedContract, root: str) -> DataFrame:
    """Rows of batches free of match ids in partitions that were loaded before the stream began."""
    if not bronze_exists(spark, root, c.dataset):
        return rows
    rk = replace_key(c)
    before = read_bronze_with_keys(spark, root, c.dataset).join(_keyed(landed, c).select(*rk).distinct(), rk, "left_anti")
    batch = ["competition", "season", "gw_folder", "landed_at"]
    refused = rows.join(before.select("match_id").distinct(), "match_id", "left_semi").select(*batch).distinct()
    return rows.join(refused, batch, "left_anti")


def resolve_landed(spark: SparkSession, new: DataFrame, c: FeedContract, root: str, epoch: int,
                   loaded_at: Column | None = None) -> IngestResult:
    """Bronze of every partition that a micro-batch can affect, as a full ingest of all landed batches gives it.

    Stored partitions that lose their only batch are emptied here.
    """
    landed = keep_landed(new, c, root, epoch)
    keys = affected_partitions(new, landed, c)
    rk = replace_key(c)
    rows = _keyed(landed, c).join(keys, rk, "left_semi").select(*new.columns)
    # The result is written over the bronze that this reads.
    rows = stage(_without_loaded_ids(spark, rows, landed, c, root), f"affected-{c.dataset}")
    result = resolve(rows, c, loaded_at)
    clear_partitions(spark, root, c.dataset, keys.join(result.batches.where("applied").select(*rk), rk, "left_anti"))
    return result

