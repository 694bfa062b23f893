"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from touchline.session import stage

#: Edges written by one task, where there are more than one for each core.
TASK_EDGES = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node of ``edges`` (a, b), roots left out.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every node points at its root.  A node's neighbours are only ever reduced
    to a minimum and joined, never gathered.
    """
    def toward_minimum(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(low, "a").withColumn("low", F.least("a", "low"))

    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # Done when no node has two edges to smaller ones, or one to a node that has another itself.
        ends = edges.selectExpr("a as node", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
        count, unsettled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).agg(
            F.sum("up"), F.count_if(F.expr("up + down > 1 and up > 0"))).first()
        if not unsettled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        small = toward_minimum(toward_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, count // TASK_EDGES)
        edges = stage(small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a != b").distinct().coalesce(tasks), "edges")
