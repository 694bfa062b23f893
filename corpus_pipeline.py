"""Cleaning a text corpus: rejected texts, near duplicates, repeated passages and benchmark leaks go.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables.  ``run`` writes every stage's result to the cluster's
shared folder and reads it again as the input of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from touchline.llm import decontamination, pieces, quality, repeats, similar_sets
from touchline.llm.queries import VOCABULARY, read
from touchline.llm.rows import ROW, number_rows
from touchline.session import stage


def plain(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns but doc_id and text renamed, so that none clashes with those of an operator."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"extra_{i}" for i, name in enumerate(docs.columns)))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit_quality(docs, read(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each component of near duplicates, that with the smallest id; repeated rows without words go too."""
    rows = number_rows(plain(docs))
    linked = similar_sets.link_similar(rows.select(F.col(ROW).alias("doc_id"), "text"))
    others = linked.where("component_id != doc_id").select(F.col("doc_id").alias("other"))
    # Texts without words are in no component; of equal rows the first stays.
    wordless = rows.where(F.coalesce(F.col("text"), F.lit("")).rlike(r"^[ \t\n\x0B\f\r]*$"))
    first = wordless.groupBy("doc_id", "text").agg(F.min(ROW).alias("first"))
    repeated = wordless.join(first, F.col(ROW) == F.col("first"), "left_anti").select(F.col(ROW).alias("other"))
    return rows.join(others.unionByName(repeated), F.col(ROW) == F.col("other"), "left_anti").drop(ROW).toDF(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier documents hold; those left without a word go."""
    kept = repeats.remove_repeats(plain(docs)).where("n_words = 0 or n_removed < n_words")
    kept = kept.drop("n_words", "n_removed").toDF(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = number_rows(plain(docs))
    found = decontamination.decontaminate(rows.select(F.col(ROW).alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("leak"))
    return rows.join(leaks, F.col(ROW) == F.col("leak"), "left_anti").drop(ROW).toDF(*docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids and the ids of their texts' pieces."""
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.encode_documents(docs, vocabulary)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
