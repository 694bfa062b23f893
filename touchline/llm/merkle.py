"""A hash tree over a table's rows: one digest for the whole, and a short proof for every row.

Rows are the leaves of one tree per group, in a given order; the groups' roots
are the leaves of a last tree.  ``ARITY`` neighbours form a run, whose digests
together give their parent's.  A level is built by an equijoin: each run's
first node computes the places of its siblings, looks them up and emits the
parent.  No window or sort ever holds a whole group, so one group may hold
most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from touchline.session import stage

#: Nodes that share a parent.
ARITY = 8
#: Characters of a digest.
DIGEST = 64


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated strings, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """A row's digest; every value is written with its length, so no two rows read alike, and null as ``-``."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, digest and others) with each one's index in its tree by ``order``, and the tree's count.

    Rows are sorted over all tasks and stored; only the number of rows that
    each task holds of each tree is added up.
    """
    rows = stage(rows.orderBy("tree", *order, "digest").withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("count"))
    return rows.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (tree, index, count, digest); ``children`` holds the digests that each was made of."""
    heads = nodes.where(F.col("index") % ARITY == 0).select(
        "tree", "count", F.expr(f"index div {ARITY}").alias("parent"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(ARITY - 1)), lambda slot: F.col("index") + slot)).alias("index"))
    runs = heads.join(nodes.select("tree", "index", "digest"), ["tree", "index"]).groupBy("tree", "parent").agg(
        F.first("count").alias("count"), F.sort_array(F.collect_list(F.struct("index", "digest"))).alias("run"))
    return runs.select("tree", F.col("parent").alias("index"), F.ceil(F.col("count") / ARITY).alias("count"),
                       F.array_join(F.col("run.digest"), "").alias("children")).withColumn("digest", digest(F.col("children")))


def step(children: Column, index: Column) -> Column:
    """What a node needs on its way up: its run's digests before and after its own."""
    slot = (index % ARITY).cast("int")
    return F.array(F.struct(F.substring(children, F.lit(1), slot * DIGEST).alias("left"),
                            F.substring(children, (slot + 1) * DIGEST + 1, F.lit(ARITY * DIGEST)).alias("right")))


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each tree's root (tree, digest), and ``leaves`` (tree, index, count, digest and others) with their ``path`` to it."""
    nodes, levels = leaves.select("tree", "index", "count", "digest"), []
    roots = nodes.where("count = 1").select("tree", "digest")
    tallest = leaves.agg(F.max("count")).first()[0] or 1
    while tallest > 1:
        nodes = stage(parents(nodes.where("count > 1")), "nodes")
        roots = roots.unionByName(nodes.where("count = 1").select("tree", "digest"))
        levels.append(nodes)
        tallest = -(-tallest // ARITY)

    def climb(lower: DataFrame, upper: DataFrame | None) -> DataFrame:
        """``lower`` with the steps from there to the root; a root has none."""
        if upper is None:
            return lower.withColumn("path", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
        upper = upper.select("tree", F.col("index").alias("parent"), F.col("children").alias("run"), F.col("path").alias("rest"))
        joined = lower.withColumn("parent", F.expr(f"index div {ARITY}")).join(
            upper, ["tree", "parent"], "left")
        path = F.when(F.col("run").isNull(), F.expr("cast(array() as array<struct<left: string, right: string>>)"))
        return joined.withColumn("path", path.otherwise(F.concat(step(F.col("run"), F.col("index")), F.col("rest")))).drop(
            "parent", "run", "rest")

    above = None
    for level in reversed(levels):
        above = climb(level, above)
    return roots, climb(leaves, above)


def prove(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` (digest and others) with ``subroot``, ``root`` and the ``path`` that leads from each digest to the root.

    Leaves stand by ``order`` in the tree of their ``group``, and groups by
    their UTF-8 bytes; nulls come first in both.  Rows with equal places stand
    by their digests.  An empty table gives no rows.
    """
    # A null group must still equal itself in joins.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = number_leaves(rows.select(key.alias("tree"), F.col("digest"), F.col(order).alias("order"),
                                       F.struct("*").alias("row")), ["order"])
    subroots, leaves = grow(leaves)
    tops = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    roots, tops = grow(number_leaves(tops, ["group"]))
    tops = tops.withColumnRenamed("digest", "subroot").join(roots.withColumnRenamed("digest", "root"), "tree")
    tops = stage(tops.select(F.col("group").alias("tree"), "subroot", "root", F.col("path").alias("rest")), "subroots")
    return leaves.join(tops, "tree").select("row.*", "subroot", "root", F.concat("path", "rest").alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest of all sibling digests on a path, from the leaf up, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))
