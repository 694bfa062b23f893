"""Columns of arrays that move values between tasks by hash bucket.

A task sorts what it has found into buckets and sends one row per bucket, with
one array per column, instead of a row per value.  The task that reads a
bucket works on whole numpy arrays again.  There are a few buckets per shuffle
partition, so a bucket's size follows the session's partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket that has values: the bucket, and each column's values of it as an array."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(starts, len(bucket)), pa.int32())
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[starts], pa.int64())} | {
        name: pa.ListArray.from_arrays(offsets, pa.array(values[order])) for name, values in columns.items()})


def unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """All values of the named array columns, end to end."""
    return [np.concatenate([part.flatten().to_numpy() for part in rows.column(name).chunks])
            if rows.num_rows else np.zeros(0, np.int64) for name in names]
