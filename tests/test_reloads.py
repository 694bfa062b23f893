"""Loading into a warehouse that already holds data."""

from __future__ import annotations

from pyspark.sql import functions as F
from touchline.sources.feeds import read_feed
from touchline.sources.sinks import read_bronze
from touchline.streaming.feeds import ingest_stream


def gameweek_of(spark, source, root, gameweek, **changes):
    """A folder with one match landed in ``gameweek``, and all other feeds of ``source`` as they are."""
    return read_feed(spark, source, "matches").where("season = '2025-2026' and gw_folder = 'GW5'").limit(1).withColumns(
        {"gw_folder": F.lit(f"GW{gameweek}"), "gameweek": F.lit(gameweek).cast("long")} | changes)


def test_streams_read_folders_and_keep_newer_landings(spark, small_dir, scratch_dir):
    feeds, root = f"{scratch_dir}/feeds", f"{scratch_dir}/root"
    newest = gameweek_of(spark, small_dir, root, 5, landed_at=F.lit("2026-02-02").cast("timestamp"), home_score=F.lit(4).cast("long"))
    older = newest.withColumns({"landed_at": F.lit("2026-02-01").cast("timestamp"), "home_score": F.lit(1).cast("long")})
    moved = newest.withColumns({"landed_at": F.lit("2026-02-03").cast("timestamp"), "gw_folder": F.lit("GW6"),
                                "gameweek": F.lit(6).cast("long")})
    for rows in (newest, older, moved):
        rows.coalesce(1).write.mode("append").parquet(f"{feeds}/match_results.parquet")
        ingest_stream(spark, feeds, "matches", root, f"{scratch_dir}/checkpoint")
        stored = read_bronze(spark, root, "matches").select("gameweek", "home_score").collect()
        assert [tuple(r) for r in stored] == [(5, 4)]
