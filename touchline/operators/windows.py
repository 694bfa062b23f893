"""Window operators: per-key dedupe, change detection, runs, ranks, rolling sums.

All windows partition by a business key whose groups stay small (a player's
snapshots in one season, a team's gameweeks), so no window here ever runs
over an unpartitioned table.  The one table-wide value, "the latest season",
is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a QUALIFY row_number = 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_then_smallest(df: DataFrame, keys: Sequence[str], newest: str = "ingested_at") -> DataFrame:
    """Per key, the row with the latest ``newest``; ties keep the row whose
    remaining columns, compared in column order, are smallest."""
    rest = [c for c in df.columns if c not in keys and c != newest]
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    return dedupe_by_key(df, keys, order)


def flag_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 tracked: Sequence[str], out: str = "is_change") -> DataFrame:
    """1 where the first tracked column that differs from the previous row does.

    A row starts a change when tracked[0] differs from its previous value, or
    else tracked[1] does, and so on.  A comparison with null on either side is
    not a change, and the first row of a key is never one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    change = F.lit(False)
    for c in tracked:
        prev = F.lag(c).over(w)
        change = change | F.coalesce(F.col(c) != prev, F.lit(False))
    return df.withColumn(out, change.cast("int"))


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                flag: str = "is_change", out: str = "run_id") -> DataFrame:
    """Running sum of a change flag: run ids from 0; A → B → A is three runs."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(flag).over(w))


def collapse_runs(df: DataFrame, keys: Sequence[str], order_col: str, value: str) -> DataFrame:
    """Spells of an unchanged value per key, ordered by ``order_col``.

    Returns keys, the first and last ``order_col`` of each spell and the
    value.  Gaps in ``order_col`` do not break a spell.  Uses the
    gaps-and-islands trick (difference of two row numbers), which needs one
    sort per key instead of a lag and a running sum.
    """
    w_all = Window.partitionBy(*keys).orderBy(order_col)
    w_val = Window.partitionBy(*keys, value).orderBy(order_col)
    island = F.row_number().over(w_all) - F.row_number().over(w_val)
    return (df.withColumn("_island", island)
            .groupBy(*keys, value, "_island")
            .agg(F.min(order_col).alias("first"), F.max(order_col).alias("last"))
            .drop("_island"))


def extend_last_period(df: DataFrame, keys: Sequence[str], start: str, end: str,
                       horizon: int = 38) -> DataFrame:
    """The latest period of each key ends at ``horizon``; the others keep ``end``."""
    w = Window.partitionBy(*keys).orderBy(F.col(start).desc())
    return df.withColumn(end, F.when(F.row_number().over(w) == 1, F.lit(horizon).cast("int"))
                         .otherwise(F.col(end).cast("int")))


def flag_current_version(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                         out: str = "is_current") -> DataFrame:
    """True on exactly one row per key: the first under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w) == 1)


def flag_latest(df: DataFrame, col: str, out: str = "is_current") -> DataFrame:
    """True where ``col`` equals its table-wide maximum (text comparison).

    The maximum is a scalar subquery, computed once and compared as a
    value: no join and no unpartitioned window.
    """
    top = df.agg(F.max(col)).scalar()
    return df.withColumn(out, F.coalesce(F.col(col) == top, F.lit(False)))


def flag_latest_nested(df: DataFrame, outer: str, inner: str, out: str = "is_current") -> DataFrame:
    """True for the greatest ``inner`` value within the greatest ``outer`` value."""
    top = df.agg(F.max(outer)).scalar()
    inner_top = df.where(F.col(outer) == df.agg(F.max(outer)).scalar()).agg(F.max(inner)).scalar()
    return df.withColumn(out, F.coalesce((F.col(outer) == top) & (F.col(inner) == inner_top), F.lit(False)))


def rolling_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                rows: int = 3, out: str | None = None) -> DataFrame:
    """Sum of ``col`` over this row and the ``rows - 1`` rows before it."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out or f"rolling_{rows}_{col}", F.sum(col).over(w))


def rank_standings(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   out: str = "position") -> DataFrame:
    """Rank within ``keys`` by ``order`` descending, nulls last; ties share a
    rank and leave a gap (1, 1, 3)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn(out, F.rank().over(w))


def rank_by_value(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Rank rows of each ``by`` group by ``value``, highest first and nulls last; ties share a rank.

    Rows are counted per distinct value first, so a task sorts a group's
    distinct values, never its rows.
    """
    keys = [*by, value]
    before = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(name))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(ranks, same, "inner").drop(*(f"_k{i}" for i in range(len(keys))))
