"""Benchmark decontamination by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with
fewer words is one window.  Both sides keep the smallest ``GRAM``-word hash of
every window (winnowing), so a document and an item that share a window share
a fingerprint.  A joined fingerprint is extended to whole windows, compared word
for word.

Words are runs of ASCII letters and digits and of all other characters outside
ASCII, with A-Z in lower case.  Null and empty texts have no words and items
without words no windows.  Items without an id still mark words but are not
listed.  Every row is a document of its own, whether it has a doc_id or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.rows import ROW, number_rows
from touchline.session import stage

WINDOW = 10
GRAM = 4
SPAN = WINDOW - GRAM + 1  # grams in a window
#: Up to so many distinct fingerprints or windows of the benchmark are broadcast (some 100 MB); more are shuffled.
BROADCAST_ROWS = 500_000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), GAP), "")


def positions(n: Column, size: int) -> Column:
    """0, 1, ... for every run of ``size`` of ``n`` elements."""
    return F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))


def fingerprints(texts: DataFrame) -> DataFrame:
    """Add ``prints`` to ``texts`` (words): the smallest gram hash of every window, each once."""
    texts = texts.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    texts = texts.withColumn("low", F.transform(
        positions(F.size("h"), GRAM), lambda i: F.xxhash64(*(F.get("h", i + k) for k in range(GRAM)))))
    reach = 1
    while reach < SPAN:  # minima over ``reach`` grams give those over up to twice as many
        step = min(reach, SPAN - reach)
        texts = texts.withColumn("low", F.transform(
            positions(F.size("low"), step + 1), lambda i: F.least(F.get("low", i), F.get("low", i + step))))
        reach += step
    return texts.withColumn("prints", F.array_distinct("low")).drop("h", "low")


def windows(texts: DataFrame, size: int) -> DataFrame:
    """All runs of ``size`` words of ``texts`` (id, words) as joined text, with their positions.

    The outer explosion keeps Spark from testing the array in a filter of its
    own, where each run would split the whole text again.
    """
    runs = F.transform(positions(F.size("words"), size), lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice("words", i + 1, size), " ").alias("window")))
    return texts.select("id", F.explode_outer(runs).alias("w")).select("id", "w.*")


def bounded(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is small enough, else as it is."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def tokenized(rows: DataFrame, key: str, kind: str) -> DataFrame:
    return rows.select(F.col(key).cast(kind).alias("id"), words(F.col("text")).alias("words"))


def find_hits(docs: DataFrame, benchmark: DataFrame, prints: DataFrame) -> DataFrame:
    """Where windows of ``benchmark`` (item_id, text) stand in ``docs`` (numbered, text): id, start, size, items.

    ``prints`` holds the fingerprints of every document (id, prints).  An id is a row's number.
    """
    items = tokenized(benchmark, "item_id", "string")
    length = F.size("words")
    short = [n for n, in items.where((length > 0) & (length < WINDOW)).select(length).distinct().collect()]

    def known(size: int) -> DataFrame:
        own = items.where(length >= WINDOW if size == WINDOW else length == size)
        return bounded(windows(own, size).groupBy("window").agg(F.collect_set("id").alias("items")))

    wanted = bounded(fingerprints(items).select(F.explode_outer("prints").alias("print")).distinct())
    shared = stage(prints.select("id", F.explode_outer("prints").alias("print")).join(wanted, "print")
                   .select("id").distinct(), "shared-prints")
    near = docs.join(bounded(shared), F.col(ROW) == F.col("id"), "left_semi")
    found = windows(tokenized(near, ROW, "long"), WINDOW).join(known(WINDOW), "window").withColumn("size", F.lit(WINDOW))
    for size in short:
        every = windows(tokenized(docs, ROW, "long"), size)
        found = found.unionByName(every.join(known(size), "window").withColumn("size", F.lit(size)))
    return found.select("id", "start", "size", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside benchmark windows), the items found, and contaminated."""
    docs = number_rows(docs).select(ROW, F.col("doc_id").cast("long"), "text")
    prints = stage(fingerprints(docs.select(F.col(ROW).alias("id"), "doc_id", words(F.col("text")).alias("words")))
                   .select("id", "doc_id", F.size("words").cast("long").alias("n_words"), "prints"), "prints")
    spans = F.array_sort(F.collect_set(F.struct("start", "size")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done.end, s.start + s.size).alias("end"), (
            done.n + F.greatest(s.start + s.size - F.greatest(done.end, s.start), F.lit(0))).alias("n")),
        lambda done: done.n)
    hits = find_hits(docs, benchmark, prints).groupBy("id").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return prints.alias("p").join(hits.alias("h"), F.col("p.id") == F.col("h.id"), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items"), (n_hit > 0).alias("contaminated"))
