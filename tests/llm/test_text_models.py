"""Quality rules, languages, token counts and language model scores against plain Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm import class_lm, language, quality, token_counts

ODD_TEXTS = [None, "", " \n\t ", "a", "one two one two one two", "x | y\nx | y\n\nx | y", "É é ß 日本 " * 30,
             "end\n", "\nstart", "word " * 5000, "a\x0bb\x0cc\rd", "nbsp\u00a0joins\u2003words"]
DOCS = "doc_id long, text string, lang string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_measures(text):
    w, text = words(text), text or ""
    runs = defaultdict(list)
    for i in range(len(w) - 2):
        runs[tuple(w[i:i + 3])].append(i)
    lines = [x for x in text.split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}))


def test_measures_match_a_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = plain_measures(text)
        assert tuple(rows[i][m] for m in quality.MEASURES) == expected, text
        assert rows[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert rows[i].kept == (not rows[i].base_failed)


def prose(rng, shout=False):
    text = " ".join(rng.choice(["river", "stone", "bright", "morning", "walks", "over", "the", "old", "bridge"]) +
                    str(rng.integers(99)) for _ in range(80))
    return text.upper().replace(" ", "!! ") if shout else text


def test_classifier_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, prose(rng, i % 2 == 1), None, i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept long")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(0, 1), (None, 1), (3, None), (999, 0)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(0, 200, 2))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).count() == 0
    assert language.identify_languages(docs, language.fit_languages(docs)).count() == 0
    assert token_counts.count_tokens(docs, {"a": -1.0}).count() == 0
    marked = docs.selectExpr("doc_id", "text", "true as learn")
    assert class_lm.score_texts(marked, class_lm.fit_classes(docs)).count() == 0


def test_languages(spark):
    samples = {"en": "the quick brown fox jumps over the lazy dog and then runs through the forest",
               "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(samples.items())]
    profiles = language.fit_languages(spark.createDataFrame(rows + [(7, None, "en"), (8, "text", None)], DOCS))
    assert set(profiles) == {"en", "de"}
    tests = ["THE DOG AND THE FOREST", "DER HUND UND DER WALD, ÜBER DEN", None, "", "123 !? 456", "💡", "日本"]
    out = {r.doc_id: r for r in language.identify_languages(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(tests)], DOCS), profiles).collect()}
    assert [out[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "und"]
    assert out[6].lang_pred in profiles
    assert all(0 <= r.score <= 1 for r in out.values())


def best_split(word, scores, floor):
    """All segmentations, tried one by one: (log-probability, tokens)."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    options = [(floor * size, size, word[1:])]
    options += [(scores[word[:k]], 1, word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores]
    return max((p + best_split(rest, scores, floor)[0], n + best_split(rest, scores, floor)[1])
               for p, n, rest in options)


def test_token_counts_match_all_segmentations(spark):
    scores = {"▁": -3.0, "a": -4.1, "b": -4.2, "ab": -5.3, "▁ab": -6.7, "bab": -7.9, "▁a": -4.6, "é": -5.5}
    texts = ["ab abab babab", None, "", "aé日 ab", "ab", "bbbb abba  ab\n"]
    out = {r.doc_id: r for r in token_counts.count_tokens(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scores).collect()}
    floor = min(scores.values()) - 10
    for i, text in enumerate(texts):
        parts = [best_split("▁" + w, scores, floor) for w in words(text)]
        assert (out[i].n_words, out[i].n_tokens) == (len(parts), sum(n for _, n in parts))
        assert out[i].log_prob == pytest.approx(sum(p for p, _ in parts))


def test_language_model_counts_and_held_out_gain(spark):
    rng = np.random.default_rng(2)
    names, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]

    def sentence():
        return " ".join(str(rng.choice(names if k % 2 else verbs)) for k in range(40)) + f" rare{rng.integers(40)}"

    rows = [(i, sentence(), i % 4 > 0) for i in range(120)] + [(500, None, False), (501, "", True), (502, "A a\nNew", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    model = class_lm.fit_classes(docs.where("learn"), core_words=61, classes=8)
    out = {r.doc_id: r for r in class_lm.score_texts(docs, model).collect()}

    def tokens(text):
        return [w.lower() for w in words(text)] + ["</s>"]

    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens(text))
        assert out[i].base_score == pytest.approx(expected)
        assert out[i].n_known == sum(counts[t] > 0 for t in tokens(text))
        assert (out[i].n_tokens, out[i].train_tokens) == (len(tokens(text)), total)
    held = [i for i, _, learn in rows if not learn and i < 500]
    # Names and verbs alternate, which only the classes can tell.
    assert sum(out[i].score for i in held) > sum(out[i].base_score for i in held) + 5 * len(held)


def test_words_outside_the_core_have_classes(spark):
    rng = np.random.default_rng(3)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in "nv"]
    rows = [(i if i % 4 else None, " ".join(str(rng.choice(kinds[k % 2])) for k in range(40)), i % 4 > 0) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    results = []
    for table_words in (1000, 20):
        model = class_lm.fit_classes(docs.where("learn"), core_words=10, classes=8, table_words=table_words)
        out = class_lm.score_texts(docs, model).collect()
        assert len(out) == len(rows)  # rows without an id are documents of their own
        held = [r for r in out if r.doc_id is None]
        assert sum(r.score - r.base_score for r in held) > 8 * len(held)
        results.append(sorted((r.doc_id or 0, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in out))
    assert results[0] == results[1]


def test_classes_do_not_depend_on_the_partitioning(spark):
    # Each text has ten words of its own that are more frequent there than "often", which is more frequent over all.
    rows = [(i, " ".join(["often x"] * 4 + [f"own{i}k{k} y" for k in range(10) for _ in range(5)]), True) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scores = []
    for tasks in (1, 8):
        dealt = docs.repartitionByRange(tasks, "doc_id")
        out = class_lm.score_texts(dealt, class_lm.fit_classes(dealt, core_words=2, classes=4)).collect()
        scores.append(sorted((r.doc_id, round(r.score, 6)) for r in out))
    assert scores[0] == scores[1]


def test_made_up_words_score_below_real_text(spark):
    rng = np.random.default_rng(8)
    kinds = [[f"{kind}{i}" for i in range(80)] for kind in "nv"]
    real = [" ".join(str(rng.choice(kinds[k % 2])) for k in range(30)) for _ in range(120)]
    made_up = [" ".join(f"zz{rng.integers(10**9)}" for _ in range(30)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(real + made_up)), "doc_id long, text string")
    model = class_lm.fit_classes(docs.where("doc_id < 100"), core_words=40, classes=8)
    score = {r.doc_id: r.score / r.n_tokens for r in class_lm.score_texts(docs, model).collect()}
    assert max(score[i] for i in range(120, 140)) < min(score[i] for i in range(120))


def test_fitting_classes_holds_few_bytes_for_each_word(spark):
    count = 400_000
    texts = spark.range(400).selectExpr("concat_ws(' ', transform(sequence(0, 999), i -> concat('w', 1000 * id + i, ' c', i % 40))) AS text")
    tracemalloc.start()
    try:
        model = class_lm.fit_classes(texts, core_words=20, classes=4)
        kept, peak = (size / count for size in tracemalloc.get_traced_memory())
    finally:
        tracemalloc.stop()
    assert len(model.table.own) == count + 41
    assert kept < 8 and peak < 30
