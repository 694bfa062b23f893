"""Quality rules: counted text measures and a hashed n-gram classifier.

``fit_quality`` trains a logistic regression on labelled documents.  Its
features are the shares of hashed words, word pairs and four-byte runs in a
text; a sigmoid fitted on every fifth labelled row calibrates its
probabilities.  ``score_quality`` measures and scores Arrow batches, and
``keep_good`` drops the rows that fail.

The classifier sees at most ``SAMPLE_ROWS`` labelled rows, those with the
smallest hash of their id, so that its matrix fits in one task at any corpus
size.  With no label of one kind it gives every text the share of good labels
(1 without labels).  Null and empty texts have no words and are rejected;
labels without a document, null labels and repeated rows change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.words import IS_SPACE, Words, byte_table, chunks, mix, per_text, span_hashes, words_of

SAMPLE_ROWS = 4000
BUCKETS = 2048
STEPS = 250
KEEP_AT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

IS_SYMBOL = byte_table(b"#*$%&|<>")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Feature weights (three groups of ``BUCKETS``), intercept, and the calibrating slope and shift."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0


def repeated_lines(w: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    n = len(w.first) - 1
    breaks = np.flatnonzero(w.data == 10)
    start = np.sort(np.concatenate([w.at[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, w.at[1:]]))
    text = np.repeat(np.arange(n), 1 + np.diff(np.searchsorted(breaks, w.at)))
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    text = text[full]
    keys = span_hashes(w.data, start[full], end[full]) ^ mix(text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def repeated_words(w: Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that the text holds twice or more."""
    keys, where = w.ngrams(size)
    keys ^= mix(w.text[where].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(w.start) + 1, np.int64)
    change[where[again]] += 1
    change[where[again] + size] -= 1
    return per_text(np.cumsum(change[:-1]) > 0, w.first)


def measure(w: Words) -> dict[str, np.ndarray]:
    new_char = (w.data & 0xC0) != 0x80
    return dict(zip(MEASURES, (w.counts, per_text(new_char & ~IS_SPACE[w.data], w.at),
                               per_text(IS_SYMBOL[w.data], w.at), repeated_lines(w), repeated_words(w))))


def features(w: Words):
    """Yield (bucket, text, share) arrays for words, word pairs and four-byte runs."""
    word_text = w.text
    pairs, where = w.ngrams(2)
    size = max(0, len(w.data) - 3)
    code = np.zeros(size, np.uint32)
    for k in range(4):
        code = code << np.uint32(8) | w.data[k:k + size]
    byte_text = np.repeat(np.arange(len(w.at) - 1), np.diff(w.at))
    inside = np.flatnonzero(byte_text[:size] == byte_text[3:])
    code = (code[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16)
    for group, (keys, text) in enumerate(((w.hashes, word_text), (pairs, word_text[where]),
                                          (code, byte_text[inside]))):
        total = np.bincount(text, minlength=len(w.at) - 1)
        yield (keys % keys.dtype.type(BUCKETS)).astype(np.int64) + group * BUCKETS, text, total


def logits(w: Words, model: QualityModel) -> np.ndarray:
    out = np.full(len(w.at) - 1, model.intercept)
    for bucket, text, total in features(w):
        out += np.bincount(text, model.weights[bucket], len(out)) / np.maximum(total, 1)
    return out


def probability(z: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * z + model.shift, -30, 30)))


def _descend(x: np.ndarray, y: np.ndarray, ridge: float, steps: int, rate: float) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on all rows at once."""
    params = np.zeros(x.shape[1] + 1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ params[:-1].astype(x.dtype) + params[-1], -30, 30))) - y
        slope = np.append(x.T @ error.astype(x.dtype) / len(y) + ridge * params[:-1], error.mean())
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return params[:-1], float(params[-1])


def train(rows: pa.Table) -> QualityModel:
    """Fit on the columns text and label (0 or 1)."""
    rows = rows.sort_by([("label", "ascending"), ("text", "ascending")])
    y = rows.column("label").to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 1 - 1e-3
        return QualityModel(np.zeros(3 * BUCKETS), float(np.log(share / (1 - share))))
    blocks = []
    for batch in chunks(rows.to_batches()):
        w = words_of(batch.column("text"))
        x = np.zeros((batch.num_rows, 3 * BUCKETS), np.float32)
        for bucket, text, total in features(w):
            np.add.at(x, (text, bucket), 1 / np.maximum(total, 1)[text])
        blocks.append(x)
    x = np.concatenate(blocks)
    scale = np.sqrt((x.astype(np.float64) ** 2).mean(0)) + 1e-4
    x /= scale.astype(np.float32)
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held])) < 2:
        held[:] = False
    weights, intercept = _descend(x[~held], y[~held], 1e-3, STEPS, 0.01)
    model = QualityModel(weights / scale, intercept)
    if held.any():
        z = x[held] @ weights + intercept
        (slope,), shift = _descend(z[:, None], y[held], 1e-3, STEPS, 0.05)
        model = QualityModel(weights / scale, intercept, max(float(slope), 1e-3), shift)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on documents (doc_id, text) that ``labels`` (doc_id, quality) calls good (1) or bad (0)."""
    sample = (labels.where("quality in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(sample), "doc_id").select("text", "label"))

    def fit(batches):
        parts = [b for b in batches if b.num_rows]
        schema = pa.schema([("text", pa.string()), ("label", pa.int32())])
        m = train(pa.Table.from_batches(parts).cast(schema) if parts else schema.empty_table())
        yield pa.RecordBatch.from_pydict({"weights": [m.weights], "rest": [[m.intercept, m.slope, m.shift]]})

    # An empty partition gives no task output, so one row with the defaults may come back or none.
    fitted = texts.repartition(1).mapInArrow(fit, "weights array<double>, rest array<double>").collect()
    if not fitted:
        return train(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
    return QualityModel(np.array(fitted[0].weights), *fitted[0].rest)


def judge(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """Measures, base_failed, probability of good quality, and kept for every text."""
    w = words_of(column)
    out = measure(w)
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]))
    out["p_good"] = probability(logits(w, model), model)
    out["kept"] = ~out["base_failed"] & (out["p_good"] >= KEEP_AT)
    return out


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, p_good and kept."""

    def score(batches):
        for batch in chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **judge(batch.column("text"), model)})

    measures = ", ".join(f"{name} long" for name in MEASURES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, f"doc_id long, {measures}, base_failed boolean, p_good double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text passes, with all their columns."""

    def keep(batches):
        for batch in chunks(batches):
            yield batch.filter(pa.array(judge(batch.column("text"), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
