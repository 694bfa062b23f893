"""Language identification by rank-order profiles.

A language's profile is its ``PROFILE_SIZE`` most frequent byte n-grams (one
to three bytes) in all learning texts, most frequent first.  A text's own
n-grams are ranked the same way; the language whose ranks are least out of
place is predicted.  Case, digits and ASCII punctuation are ignored.

A text that is null or has no letter is ``und`` with score 0; so is every text
when nothing could be learned.  Ties go to the language with more n-grams in
the learning texts, then to the smaller name.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from touchline.llm.words import LOWER, chunks, text_bytes

PROFILE_SIZE = 300
UNKNOWN = "und"

# ASCII letters in lower case; every other ASCII byte is a word edge.
FOLDED = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


def ngram_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts and the text of each; n-grams hold no inner word edge."""
    data, at = text_bytes(column)
    data = FOLDED[data]
    # Capital letters of the Latin-1 block (C3 80 to C3 9E, but for the multiplication sign).
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data[capital] += 32
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    edge = data == 32
    codes, texts = [data[~edge].astype(np.int64)], [text[~edge]]
    if len(data) > 1:
        two = data[:-1].astype(np.int64) << 8 | data[1:]
        good = np.flatnonzero((text[1:] == text[:-1]) & ~(edge[1:] & edge[:-1]))
        codes.append(two[good])
        texts.append(text[good])
        three = two[:-1] << 8 | data[2:]
        good = np.flatnonzero((text[2:] == text[:-2]) & ~edge[1:-1])
        codes.append(three[good])
        texts.append(text[good])
    return np.concatenate(codes), np.concatenate(texts)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


def fit_languages(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, from all rows with text and lang."""

    def count(batches):
        found = defaultdict(lambda: (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for batch in chunks(batches):
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            codes, text = ngram_codes(batch.column("text"))
            keys, counts = np.unique(langs.indices.to_numpy()[text].astype(np.int64) << 24 | codes, return_counts=True)
            for i, name in enumerate(names):
                own = keys >> 24 == i
                old = found[name]
                found[name] = add_up(np.append(old[0], keys[own] & 0xFFFFFF), np.append(old[1], counts[own]))
        for name, (codes, counts) in found.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(codes), pa.string()),
                                              "ngram": codes, "n": counts})

    counted = (docs.where("text is not null and lang is not null").select("text", "lang")
               .mapInArrow(count, "lang string, ngram long, n long")
               .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = counted.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= size).collect()
    total = defaultdict(int)
    for row in rows:
        total[row.lang] += row.n
    return {lang: [r.ngram for r in sorted((r for r in rows if r.lang == lang), key=lambda r: r.place)]
            for lang in sorted(total, key=lambda x: (-total[x], x))}


def predict(column: pa.Array, profiles: dict[str, list[int]]) -> tuple[list[str], np.ndarray]:
    """The nearest language of each text, and 1 less its distance as a share of the largest possible."""
    n, size = len(column), max(map(len, profiles.values()), default=0)
    known = np.unique([code for profile in profiles.values() for code in profile]).astype(np.int64)
    if not len(known):
        return [UNKNOWN] * n, np.zeros(n)
    column_of = np.full(1 << 24, -1, np.int32)
    column_of[known] = np.arange(len(known))
    codes, text = ngram_codes(column)
    cell = column_of[codes]
    counts = np.bincount(text[cell >= 0] * len(known) + cell[cell >= 0], minlength=n * len(known))
    counts = counts.reshape(n, len(known))
    order = np.argsort(-counts, axis=1, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(known))[None, :], 1)
    top = (counts > 0) & (place < size)
    distance = np.empty((len(profiles), n))
    for i, profile in enumerate(profiles.values()):
        own = np.full(len(known), -1)
        own[column_of[profile]] = np.arange(len(profile))
        out = np.where(own >= 0, np.minimum(np.abs(place - own), size), size)
        distance[i] = (out * top).sum(1)
    best = distance.argmin(0)
    score = 1 - distance.min(0) / np.maximum(top.sum(1) * size, 1)
    score[top.sum(1) == 0] = 0
    names = list(profiles)
    data, at = text_bytes(column)
    ascii_letters = np.concatenate([[0], np.cumsum((FOLDED[data] >= 97) & (data < 128))])
    lettered = ascii_letters[at[1:]] > ascii_letters[at[:-1]]
    for i in np.flatnonzero(~lettered):
        lettered[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
    return [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0)


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text)."""

    def score(batches):
        for batch in chunks(batches):
            names, scores = predict(batch.column("text"), profiles)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "lang_pred": pa.array(names, pa.string()), "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
