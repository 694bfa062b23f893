"""Reshaping: one wide home/away row into two side-neutral rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, shared: Sequence[str], sided: Mapping[str, tuple[str, str]],
                  mirrored: Mapping[str, str], flag: str = "is_home",
                  order: Sequence[str] | None = None) -> DataFrame:
    """Two rows per input row, one per side, in a single pass.

    ``sided`` maps an output name to its (home column, away column); a
    ``mirrored`` output takes the other side's value of the named sided
    output (the opponent).  ``shared`` columns are copied to both rows.  Built
    as ``inline(array(struct(home), struct(away)))``: a narrow
    transformation with no shuffle.
    """
    def side(home: bool):
        fields = [F.lit(home).alias(flag)]
        for out, (h, a) in sided.items():
            fields.append(F.col(h if home else a).alias(out))
        for out, src in mirrored.items():
            h, a = sided[src]
            fields.append(F.col(a if home else h).alias(out))
        return F.struct(*fields)

    exploded = df.select(*shared, F.inline(F.array(side(True), side(False))))
    if order:
        exploded = exploded.select(*order)
    return exploded


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate same-shaped tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
