"""Bronze with a memory: every row that a table ever held, and when.

A load replaces its partition, so bronze alone tells only what holds now.  The
history keeps each row with the landing time of the batch that brought it
(``valid_from``) and of the one that changed or removed it (``valid_to``, null
while the row holds).  Bronze as it stood at any moment is then one filter,
and a warehouse can be rebuilt as of that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.ingest import ERROR_COLUMN, IngestResult, batch_order, conform_types, replace_key
from touchline.sources.contracts import BATCH_KEY

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def history_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/history/{dataset}"


def _held_batches(result: IngestResult) -> DataFrame:
    """Batches that were loaded, with the landing time of the batch that replaced each.

    One that was replaced by another of the same moment never showed.
    """
    in_turn = Window.partitionBy(*replace_key(result.contract)).orderBy(batch_order())
    loaded = result.batches.where(~F.col("failed")).withColumn("_until", F.lead("landed_at").over(in_turn))
    return loaded.where(F.col("_until").isNull() | (F.col("_until") > F.col("landed_at"))).select(*BATCH_KEY, "_until")


def bronze_history(result: IngestResult) -> DataFrame:
    """The bronze columns of every row ever held, with ``valid_from`` and ``valid_to``.

    A loaded batch adds its rows when it lands and takes them away when the
    next one replaces it.  Rows are added up by their values, so one that a
    reload repeats cancels out and stays open; of several equal rows, those
    held longest close first.  ``ingested_at`` is the time of this load.
    """
    c = result.contract
    columns = [name for name in c.bronze_columns() if name != "ingested_at"]
    rows = conform_types(result.rows.where(F.col(ERROR_COLUMN).isNull()).join(_held_batches(result), list(BATCH_KEY)), c)
    moves = rows.select(*columns, F.explode(F.array(
        F.struct(F.col("landed_at").alias("at"), F.lit(1).alias("n")),
        F.struct(F.col("_until").alias("at"), F.lit(-1).alias("n")))).alias("move"))
    moves = moves.where("move.at is not null").groupBy(*columns, F.col("move.at").alias("_at")).agg(F.sum("move.n").alias("_n"))
    changes = moves.where("_n != 0").groupBy(*columns).agg(F.sort_array(F.collect_list(F.struct("_at", "_n"))).alias("_changes"))
    times, spans = "array<timestamp>", f"array<struct<{VALID_FROM}:timestamp,{VALID_TO}:timestamp>>"

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias(VALID_FROM), end.cast("timestamp").alias(VALID_TO))

    def move(state: Column, change: Column) -> Column:
        at, n = change["_at"], change["_n"].cast("int")
        gone = F.slice(state["open"], F.lit(1), F.greatest(-n, F.lit(0)))
        left = F.slice(state["open"], F.greatest(-n, F.lit(0)) + 1, F.size(state["open"]))
        return F.struct(
            F.concat(left, F.array_repeat(at, F.greatest(n, F.lit(0)))).cast(times).alias("open"),
            F.concat(state["spans"], F.transform(gone, lambda start: span(start, at))).cast(spans).alias("spans"))

    start = F.struct(F.array().cast(times).alias("open"), F.array().cast(spans).alias("spans"))
    held = F.aggregate("_changes", start, move, lambda state: F.concat(
        state["spans"], F.transform(state["open"], lambda at: span(at, F.lit(None)))))
    history = changes.select(*columns, F.explode(held).alias("_span"))
    return history.select(*columns, F.current_timestamp().alias("ingested_at"), "_span.*").select(
        *c.bronze_columns(), VALID_FROM, VALID_TO)


def write_history(result: IngestResult, root: str) -> DataFrame:
    """Store a dataset's history under ``root`` by season, and read it back."""
    history, path = bronze_history(result), history_path(root, result.contract.dataset)
    history.write.mode("overwrite").partitionBy("season").parquet(path)
    return read_history(history.sparkSession, root, result.contract.dataset).select(*history.columns)


def read_history(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return spark.read.parquet(history_path(root, dataset))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """Bronze as it stood once every batch landed up to ``moment`` had been loaded."""
    held = (F.col(VALID_FROM) <= moment) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > moment))
    return history.where(held).drop(VALID_FROM, VALID_TO)


def held_now(history: DataFrame) -> DataFrame:
    """Bronze after all batches."""
    return history.where(F.col(VALID_TO).isNull()).drop(VALID_FROM, VALID_TO)


def history_changes(history: DataFrame, dataset: str) -> DataFrame:
    """One row per moment at which bronze changed: rows opened, rows closed, and rows held from then on."""
    moments = history.select(F.explode(F.array(
        F.struct(F.col(VALID_FROM).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col(VALID_TO).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("m"))
    moments = moments.where("m.at is not null").groupBy(F.col("m.at").alias("changed_at")).agg(
        F.sum("m.opened").alias("rows_opened"), F.sum("m.closed").alias("rows_closed"))
    # One row per landing time is left to add up.
    so_far = Window.partitionBy(F.lit(dataset)).orderBy("changed_at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.select(F.lit(dataset).alias("dataset"), "changed_at", "rows_opened", "rows_closed",
                          F.sum(F.col("rows_opened") - F.col("rows_closed")).over(so_far).alias("rows_valid"))
