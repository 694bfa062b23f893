"""Data tests as DataFrames: not null, unique, combinations, values, ranges,
relationships.

Each test returns one row ``(model, test, target, failures, passed,
severity)``.  The column tests of one table — not null, accepted values and
ranges — are fused into a single aggregation pass; uniqueness and
relationship tests need their own grouped count or anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "model string, test string, target string, failures bigint, passed boolean, severity string"


@dataclass(frozen=True)
class ModelTests:
    """The declared tests of one model."""

    model: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    combinations: Sequence[Sequence[str]] = ()
    accepted_values: dict[str, Sequence] = field(default_factory=dict)
    accepted_range: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    relationships: dict[str, tuple[str, str]] = field(default_factory=dict)
    severity: str = "error"


def _result(df: DataFrame, model: str, test: str, target: str, failures: Column, severity: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(target).alias("target"),
                     failures.cast("bigint").alias("failures"), (failures == 0).alias("passed"),
                     F.lit(severity).alias("severity"))


def column_tests(df: DataFrame, spec: ModelTests) -> DataFrame | None:
    """Not-null, accepted-value and accepted-range failures, in one pass.

    Null values pass the value and range tests; bounds are inclusive and
    either may be absent.
    """
    named: list[tuple[str, str, Column]] = []
    for c in spec.not_null:
        named.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in spec.accepted_values.items():
        named.append(("accepted_values", c, F.count_if(~F.col(c).isin(*values))))
    for c, (lo, hi) in spec.accepted_range.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < lo)
        if hi is not None:
            cond = cond | (F.col(c) > hi)
        named.append(("accepted_range", c, F.count_if(cond)))
    if not named:
        return None
    wide = df.agg(*[expr.alias(f"f{i}") for i, (_, _, expr) in enumerate(named)])
    rows = [F.struct(F.lit(spec.model).alias("model"), F.lit(test).alias("test"), F.lit(target).alias("target"),
                     F.col(f"f{i}").cast("bigint").alias("failures"), (F.col(f"f{i}") == 0).alias("passed"),
                     F.lit(spec.severity).alias("severity"))
            for i, (test, target, _) in enumerate(named)]
    return wide.select(F.inline(F.array(*rows)))


def unique_test(df: DataFrame, cols: Sequence[str], model: str, severity: str = "error") -> DataFrame:
    """Repeated non-null keys: the number of key values seen more than once."""
    keys = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
    repeated = keys.groupBy(*cols).count().where(F.col("count") > 1)
    test = "unique" if len(cols) == 1 else "unique_combination"
    return _result(repeated.agg(F.count(F.lit(1)).alias("n")), model, test, ",".join(cols), F.col("n"), severity)


def relationship_test(child: DataFrame, col: str, parent: DataFrame, key: str, model: str,
                      severity: str = "error") -> DataFrame:
    """Non-null foreign keys with no parent row."""
    parents = parent.select(F.col(key).alias(col)).distinct()
    orphans = child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")
    return _result(orphans.agg(F.count(F.lit(1)).alias("n")), model, "relationships", col, F.col("n"), severity)


def run_tests(models: dict[str, DataFrame], specs: Sequence[ModelTests]) -> DataFrame:
    """Every declared test of every model, as one result table."""
    parts: list[DataFrame] = []
    for spec in specs:
        df = models[spec.model]
        fused = column_tests(df, spec)
        if fused is not None:
            parts.append(fused)
        for c in spec.unique:
            parts.append(unique_test(df, [c], spec.model, spec.severity))
        for combo in spec.combinations:
            parts.append(unique_test(df, list(combo), spec.model, spec.severity))
        for c, (parent, key) in spec.relationships.items():
            parts.append(relationship_test(df, c, models[parent], key, spec.model, spec.severity))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
