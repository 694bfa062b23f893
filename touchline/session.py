"""Session helpers: building a session and finding shared storage.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; the
helpers here read it from the running session and never invent a
machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Runtime settings every job applies to the session it is given.  Constraint
# inference walks all combinations of aliased columns; on the 30- to
# 40-column feed contracts with a per-key tie-break over every column it
# never finishes, and it adds nothing these plans need.  The JVM never compiles
# a method of more than 8000 bytes, which the code for a row of such a feed has
# if it is generated as one piece; above this limit Spark generates smaller ones.
JOB_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, AQE, dynamic overwrite).

    Master and shuffle partitions stay as ``spark-submit`` set them unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf.update(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    ``spark.checkpoint.dir`` wins; otherwise the context's checkpoint folder,
    otherwise the session's warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/_lineage")
    return spark.sparkContext.getCheckpointDir()


_RUN_ID = uuid.uuid4().hex[:12]


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared root and read it back.

    This is how jobs cut lineage: the plan runs once, the result survives the
    loss of any executor (it lives on shared storage), and readers get column
    pruning and filter pushdown.  Each call writes a new folder owned by this
    process's run.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/_staged/{_RUN_ID}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_together(spark: SparkSession, job: Callable[[Any], Any], items: Sequence[Any]) -> list[Any]:
    """``job`` of every item, at the same time; results in the order of the items.

    Their Spark jobs share the executors, which would else wait for the last
    tasks of each and for the driver to plan the next.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        # Each thread takes its own copy of the caller's job properties.
        running = [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]
        return [r.result() for r in running]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root owned by one job run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
