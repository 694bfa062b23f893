"""Join operators: key lookups, point-in-time joins, anti joins, orphans.

No join here forces a broadcast of a table that grows with the data; the
optimizer (with AQE) picks broadcast or sort-merge from runtime sizes.  Only
tables with a proven size bound — one row per season and gameweek — are
hinted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_keys(df: DataFrame, dim: DataFrame, on: Mapping[str, str],
                take: Mapping[str, str]) -> DataFrame:
    """Left equi-join on a business key, taking some dimension columns.

    ``on`` maps a column of ``df`` to a column of ``dim``; ``take`` maps a
    dimension column to its output name.  A miss keeps the row with nulls.
    """
    pairs = list(on.items())
    right = dim.select(*[F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(pairs)],
                       *[F.col(c).alias(alias) for c, alias in take.items()])
    cond = [F.col(left) == F.col(f"_k{i}") for i, (left, _) in enumerate(pairs)]
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(pairs))])


def point_in_time_join(df: DataFrame, history: DataFrame, keys: Mapping[str, str], at: str,
                       valid_from: str, valid_to: str, take: Mapping[str, str]) -> DataFrame:
    """Left join to the history version whose [from, to] encloses ``at``.

    An equi-join on ``keys`` with an inclusive range residual, so it plans
    as a hash or sort-merge join, never a nested loop.  A row with no
    enclosing version keeps nulls.
    """
    pairs = list(keys.items())
    right = history.select(*[F.col(h).alias(f"_k{i}") for i, (_, h) in enumerate(pairs)],
                           F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"),
                           *[F.col(c).alias(alias) for c, alias in take.items()])
    cond = [F.col(left) == F.col(f"_k{i}") for i, (left, _) in enumerate(pairs)]
    cond += [F.col(at) >= F.col("_from"), F.col(at) <= F.col("_to")]
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(pairs))], "_from", "_to")


def new_partitions_only(src: DataFrame, target: DataFrame | None,
                        keys: Sequence[str] = ("season", "gameweek")) -> DataFrame:
    """Rows of ``src`` whose partition keys are absent from ``target``.

    The target's distinct keys are aggregated first (one row per season and
    gameweek), then anti-joined; keys are never null here, so this equals a
    tuple NOT IN without its nested-loop plan.
    """
    if target is None:
        return src
    present = F.broadcast(target.select(*keys).distinct())
    return src.join(present, list(keys), "left_anti")


def find_orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Distinct child keys with no parent row, and how many child rows carry each."""
    parent_keys = parent.select(F.col(parent_on or on).alias(on)).distinct()
    return (child.join(parent_keys, on, "left_anti")
            .groupBy(on).agg(F.count(F.lit(1)).alias("rows")))
