"""Whole-table jobs over documents, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from touchline.llm import (
    chat, class_lm, decontamination, language, licenses, merkle, packing, phrases, pieces, quality,
    repeats, similar_sets, token_counts,
)

VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """The document's fold, from its id alone; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; profiles are learned outside the held-out third."""
    docs = read(spark, folder, "documents")
    profiles = language.fit_languages(docs.where(fold(3) != 1))
    return language.identify_languages(docs, profiles).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_count(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words, tokens and log-probability of every document under a public vocabulary."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts.count_tokens(read(spark, folder, "documents"), token_counts.unigram_scores(vocabulary))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices inside it."""
    return licenses.scan_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class model and unigram log-probabilities of every document; a fifth is held out of learning."""
    docs = read(spark, folder, "documents").withColumn("learn", F.coalesce(fold(5) != 1, F.lit(False)))
    model = class_lm.fit_classes(docs.where("learn"))
    return class_lm.score_texts(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read(spark, folder, "documents")
    model = quality.fit_quality(docs, read(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading the formatted text gives back."""
    return chat.read_back(chat.format_conversations(turns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that stand in benchmark windows, and the benchmark items found."""
    found = decontamination.decontaminate(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and its component of near duplicates."""
    return similar_sets.link_similar(read(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The piece ids of every document under a public vocabulary, and whether they decode to its text."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pieces.encode_documents(read(spark, folder, "documents"), pieces.Vocabulary.load(vocabulary))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that documents before it hold, as a digest of the words kept."""
    kept = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree per language, and whether its digest still leads to the root.

    To show that the manifest notices changes, the capitals of every third
    text are made small before its digest is folded up again.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_digest(*rest, F.col("text"))
    rows = docs.select("doc_id", "lang", leaf.alias("digest"),
                       F.when(fold(3) == 0, merkle.row_digest(*rest, small)).otherwise(leaf).alias("now"))
    proven = merkle.prove(rows, "lang", "doc_id").withColumn("folded_root", merkle.fold(F.col("now"), F.col("path")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         merkle.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096 tokens, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    cut = packing.cut_pieces(read(spark, folder, "documents"), vocabulary)
    return packing.pack_best_fit(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of every language in the documents."""
    return phrases.mine_phrases(read(spark, folder, "documents"))
