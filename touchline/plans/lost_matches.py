"""Which landed matches never reached bronze, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.ingest import ERROR_COLUMN, LANDING_ORDER, IngestResult

BATCH_FAILED = "batch failed"
ROW_REJECTED = "row rejected"
DROPPED_LATER = "dropped later"


def trace_lost_matches(matches: IngestResult, bronze_playermatchstats: DataFrame) -> DataFrame:
    """One row per landed match id that bronze lacks, judged by the last batch that held it.

    The batch failed as a whole, or all its rows of the match were
    quarantined, or a later file of the same partition came without the
    match.  ``player_rows`` counts the player statistics that lose their match.
    """
    per_batch = matches.rows.groupBy("match_id", *LANDING_ORDER).agg(
        F.min(F.col(ERROR_COLUMN).isNotNull()).alias("rejected"))
    last = per_batch.groupBy("match_id").agg(F.max(F.struct(*LANDING_ORDER, "rejected")).alias("last"))
    lost = last.join(matches.bronze.select("match_id"), "match_id", "left_anti").select("match_id", "last.*")
    status = matches.batches.select(*LANDING_ORDER, "failed")
    players = (bronze_playermatchstats.select("match_id").join(lost.select("match_id"), "match_id", "left_semi")
               .groupBy("match_id").agg(F.count(F.lit(1)).alias("player_rows")))
    reason = F.when(F.col("failed"), BATCH_FAILED).when(F.col("rejected"), ROW_REJECTED).otherwise(DROPPED_LATER)
    return (lost.join(status, list(LANDING_ORDER), "left").join(players, "match_id", "left")
            .select("match_id", "competition", "season", "gw_folder", "landed_at", reason.alias("reason"),
                    F.coalesce("player_rows", F.lit(0)).cast("bigint").alias("player_rows")))
