"""Aggregate building blocks: match outcomes, totals, profiles, counts.

Results are scored from one side's point of view: a win is score greater
than the opponent's.  A null score on either side counts as no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1


def result_aggs(score: str = "score", against: str = "opponent_score",
                played: str | None = "matches_played", wins: str | None = "wins",
                draws: str | None = "draws", losses: str | None = "losses",
                points: str | None = "points", goals_for: str | None = "goals_for",
                goals_against: str | None = "goals_against") -> list[Column]:
    """Row count, wins, draws, losses, points (3/1/0) and goal sums.

    Pass None for any output that is not wanted.
    """
    s, a = F.col(score), F.col(against)
    named = [
        (played, F.count(F.lit(1))),
        (wins, F.count_if(s > a)),
        (draws, F.count_if(s == a)),
        (losses, F.count_if(s < a)),
        (points, F.sum(F.when(s > a, WIN_POINTS).when(s == a, DRAW_POINTS).otherwise(0)).cast("bigint")),
        (goals_for, F.sum(s)),
        (goals_against, F.sum(a)),
    ]
    return [expr.alias(name) for name, expr in named if name]


def scalar_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and the non-null count of each column, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count(c).alias(f"{c}_non_null") for c in cols])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [n for n, t in df.dtypes if n not in exclude and (t in numeric or t.startswith("decimal"))]


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None,
                    accuracy: int = 10000) -> DataFrame:
    """describe() of numeric columns as one row per column.

    count, nulls, mean, sample deviation, min and max are exact; quartiles
    come from ``percentile_approx`` whose rank error is 1/accuracy of the row
    count.  Everything is computed in one aggregation pass and then turned
    into rows with ``stack``.
    """
    cols = list(cols or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"nn{i}"),
            F.count_if(x.isNull()).alias(f"nu{i}"),
            F.avg(x).alias(f"me{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"mi{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            F.max(x).alias(f"ma{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").alias("non_null"),
                 F.col(f"nu{i}").alias("nulls"), F.col(f"me{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"mi{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                 F.col(f"q{i}")[2].alias("p75"), F.col(f"ma{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))
