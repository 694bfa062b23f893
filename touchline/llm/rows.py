"""Numbers that tell the rows of a table of documents apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from touchline.session import stage

#: The column that ``number_rows`` adds.
ROW = "_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with a number in ``ROW`` that no two rows share.

    Numbers rise with the doc_id, and rows without one come last.  Where every
    row has a doc_id of its own, that is its number.  Else the rows are sorted,
    those with equal ids by their texts, and stored, so that numbers stay.
    """
    key = F.col("doc_id").cast("long")
    unclear = docs.groupBy(key.alias("id")).agg(F.count("*").alias("n")).where("id is null or n > 1")
    if unclear.isEmpty():
        return docs.withColumn(ROW, key)
    # The first number only spreads equal rows over the sort's tasks.
    ordered = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(key.asc_nulls_last(), F.xxhash64("text"), ROW)
    return stage(ordered.withColumn(ROW, F.monotonically_increasing_id()), "rows")
