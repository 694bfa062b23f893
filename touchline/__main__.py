"""Command line: ``python -m touchline <command> FEEDS ROOT [options]``.

Commands:
  backfill  load every season and gameweek partition into bronze; exits 1 if
            any partition failed
  refresh   load one season and gameweek, check it and rebuild the models
  build     backfill, then write and test every model
  facts     add the gameweeks that the stored facts lack; with --full-refresh,
            build them anew, late corrections included
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from touchline.jobs.pipelines import run_facts
from touchline.plans import pipelines
from touchline.plans.warehouse import Bronze
from touchline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="touchline")
    parser.add_argument("command", choices=["backfill", "refresh", "build", "facts"])
    parser.add_argument("feeds", help="folder holding the landed feed tables")
    parser.add_argument("root", help="warehouse root on shared storage")
    parser.add_argument("--season", action="append", help="season to load (repeatable)")
    parser.add_argument("--gameweek", type=int, help="gameweek for refresh")
    parser.add_argument("--max-gw", type=int, default=38)
    parser.add_argument("--full-refresh", action="store_true", help="replace all stored rows of the facts")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "backfill":
        report = pipelines.backfill(spark, args.feeds, args.root, args.season, args.max_gw)
        report.status.orderBy("season", "gameweek", "dataset").show(1000, truncate=False)
        return 1 if report.any_failed() else 0
    if args.command == "refresh":
        if not args.season or args.gameweek is None:
            parser.error("refresh needs --season and --gameweek")
        out = pipelines.refresh_partition(spark, args.feeds, args.root, args.season[0], args.gameweek)
        out.show(truncate=False)
        return 1 if out.where(F.col("status") == "failed").count() else 0
    if args.command == "facts":
        run_facts(spark, args.feeds, args.root, args.full_refresh).where("rows_added > 0").show(1000, truncate=False)
        return 0
    report = pipelines.backfill(spark, args.feeds, args.root, args.season, args.max_gw)
    summary = pipelines.build_warehouse(spark, Bronze.from_path(spark, args.root), args.root)
    summary.orderBy("model").show(100, truncate=False)
    return 1 if report.any_failed() or summary.where(F.col("failed_tests") > 0).count() else 0


if __name__ == "__main__":
    sys.exit(main())
