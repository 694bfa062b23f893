"""Sinks: partitioned bronze and quarantine tables on shared storage.

Bronze tables are Parquet folders by season and gameweek (teams: by season),
written with dynamic partition overwrite.  A load replaces the rows under its
replace keys, competition by competition, and writes the other rows of the
same folders again as they are, so rerunning a load is idempotent.  A folder
per competition would hold a handful of rows: with thousands of competitions,
opening and renaming files would take far longer than writing the rows.

The quarantine table must also forget rejects of a partition whose new
batch has none (a stale quarantine).  Every load therefore writes one
marker row per replace key, so dynamic overwrite touches the folder of each;
readers drop the markers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from touchline.plans.ingest import IngestResult, replace_key
from touchline.sources.contracts import FeedContract, contract

MARKER = "_marker"


def bronze_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/bronze/{dataset}"


def quarantine_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/quarantine/{dataset}"


ROWS_PER_FILE = 250_000


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def storage_folders(c: FeedContract) -> list[str]:
    """The columns by which a dataset's files lie in folders: season, and gameweek if files come per gameweek."""
    return [k for k in replace_key(c) if k != "competition"]


def write_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     sizes: DataFrame | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite only the partitions present in ``df``.

    Rows are clustered by the partition columns so each partition gets few
    files.  When ``sizes`` gives the row count of each partition (a small
    table, one row per partition), a partition is further split into
    ``ceil(rows / rows_per_file)`` salted buckets, so a partition holding a
    large share of the rows is written by many tasks instead of one.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sizes is not None:
        files = sizes.select(*partition_cols,
                             F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_file)))
                             .cast("int").alias("_files"))
        salted = df.join(F.broadcast(files), partition_cols, "left")
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.coalesce("_files", F.lit(1)))
        df = (salted.withColumn("_salt", salt)
              .repartition(tasks, *partition_cols, "_salt")
              .drop("_salt", "_files"))
    else:
        df = df.repartition(tasks, *partition_cols)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def replace_rows(rows: DataFrame, path: str, counts: DataFrame, folders: list[str]) -> None:
    """Replace what the table at ``path`` holds under some keys by ``rows``.

    ``counts`` lists the keys, each with the number of its new ``rows``; a key
    with none is emptied.  Stored rows of other keys in the same folders stay.
    """
    spark, keys = rows.sparkSession, [k for k in counts.columns if k != "rows"]
    sizes, exists = counts.select(*folders, "rows"), path_exists(spark, path)
    if exists:
        stored = _read(spark, path, rows.schema)
        touched = F.broadcast(counts.select(*folders).distinct())
        # New files take the place of the old ones when the write commits, so it can read what it replaces.
        rows = rows.unionByName(stored.join(touched, folders, "left_semi").join(counts.select(*keys), keys, "left_anti"))
        sizes = sizes.unionByName(stored.groupBy(*folders).agg(F.count(F.lit(1)).alias("rows")))
    write_partitions(rows, path, folders, sizes.groupBy(*folders).agg(F.sum("rows").alias("rows")))
    if exists:
        # A folder that is left without any row is not written, and still holds its old ones.
        stale = _read(spark, path, rows.schema).join(counts.where("rows = 0").select(*keys), keys, "left_semi")
        empty_partitions(spark, path, stale.select(*folders))


def write_load(result: IngestResult, root: str) -> None:
    """Write the bronze rows and the quarantine of one resolved load."""
    c = result.contract
    rk = replace_key(c)
    applied = result.batches.where(F.col("applied"))
    # A batch without a valid row replaces its partition by nothing.
    replace_rows(result.bronze, bronze_path(root, c.dataset),
                 applied.groupBy(*rk).agg(F.sum("rows_valid").alias("rows")), storage_folders(c))
    rejected = result.quarantine.withColumn(MARKER, F.lit(False))
    markers = applied.select(*rk).distinct()
    types = dict(rejected.dtypes)
    for name in rejected.columns:
        if name not in rk:
            value = F.lit(True) if name == MARKER else F.lit(None)
            markers = markers.withColumn(name, value.cast(types[name]))
    replace_rows(rejected.unionByName(markers.select(*rejected.columns)), quarantine_path(root, c.dataset),
                 applied.groupBy(*rk).agg((F.sum("rows_rejected") + 1).alias("rows")), storage_folders(c))


def _read(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_bronze_with_keys(spark: SparkSession, root: str, dataset: str,
                          schema: StructType | None = None) -> DataFrame:
    """A bronze table with its storage partition columns."""
    return _read(spark, bronze_path(root, dataset), schema)


def read_bronze(spark: SparkSession, root: str, dataset: str, schema: StructType | None = None) -> DataFrame:
    """A bronze table in contract column order."""
    c = contract(dataset)
    df = read_bronze_with_keys(spark, root, dataset, schema)
    return df.select(*c.bronze_columns())


def read_quarantine(spark: SparkSession, root: str, dataset: str, schema: StructType | None = None) -> DataFrame:
    """Rejected rows with their reason; the partition markers are dropped."""
    if schema is not None:
        schema = StructType(list(schema.fields) + [StructField(MARKER, BooleanType())])
    df = _read(spark, quarantine_path(root, dataset), schema)
    return df.where(~F.col(MARKER)).drop(MARKER)


def bronze_exists(spark: SparkSession, root: str, dataset: str) -> bool:
    return path_exists(spark, bronze_path(root, dataset))


def read_partition(spark: SparkSession, path: str, **keys: object) -> DataFrame:
    """One partition of a partitioned Parquet table (pruned at listing time)."""
    df = spark.read.parquet(path)
    for name, value in keys.items():
        df = df.where(F.col(name) == F.lit(value))
    return df


def register_bronze(spark: SparkSession, root: str, dataset: str, database: str = "bronze",
                    table: str | None = None) -> str:
    """Expose a bronze folder as a named catalog table.

    The table is created if absent; its schema and partition columns are
    taken from the files and their folder layout, so SQL users can read
    ``bronze.<dataset>`` with partition pruning.
    """
    return register_folder(spark, bronze_path(root, dataset), f"{database}.{table or dataset}")


def register_folder(spark: SparkSession, path: str, name: str) -> str:
    """Create the table ``database.name`` over a partitioned Parquet folder, if absent, and find its partitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return name


def insert_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows of an older or newer contract version to a table schema.

    Columns are matched by name; a column the rows lack becomes a typed null,
    and columns the table lacks are dropped.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view, or rebuild it as a table at ``path``."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if path is None:
        raise ValueError("a table needs a path")
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def _sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def empty_partitions(spark: SparkSession, path: str, keys: DataFrame, database: str = "bronze_loads") -> int:
    """Empty the partitions of a Parquet folder that ``keys`` lists, one row per partition.

    Dynamic overwrite cannot write an empty partition.  Each listed one is
    overwritten with no rows through a catalog table over the folder, a static
    ``INSERT OVERWRITE … PARTITION``, which is Spark's own way to replace a
    named partition.  ``keys`` holds the few partitions that one load empties,
    so it is small by construction.  Returns how many there were.
    """
    parts = keys.distinct().collect()
    if not parts:
        return 0
    # A table name of its own per folder, so two folders never share one entry.
    name = register_folder(spark, path, f"{database}.t_{hashlib.md5(path.encode('utf-8')).hexdigest()[:12]}")
    part_cols = list(keys.columns)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in spark.table(name).schema.fields if f.name not in part_cols)
    for row in parts:
        spec = ", ".join(f"{c} = {_sql_literal(row[c])}" for c in part_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    return len(parts)


def clear_partitions(spark: SparkSession, root: str, dataset: str, keys: DataFrame) -> None:
    """Remove the bronze rows under the replace keys that ``keys`` lists."""
    if bronze_exists(spark, root, dataset) and not keys.isEmpty():
        none = read_bronze_with_keys(spark, root, dataset).limit(0)
        replace_rows(none, bronze_path(root, dataset), keys.withColumn("rows", F.lit(0)), storage_folders(contract(dataset)))
