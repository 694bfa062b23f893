"""Winnowed decontamination against a plain search for every window.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

from touchline.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        size = min(10, len(b))
        runs = {tuple(b[i:i + size]) for i in range(len(b) - size + 1)} if b else set()
        for i in range(len(w) - size + 1 if b else 0):
            if tuple(w[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.update([str(item)] if item is not None else [])
    return len(w), len(hit), sorted(found)


def test_matches_a_plain_search(spark):
    rng = random.Random(3)

    def text(n, vocabulary=6):
        return " ".join(f"W{rng.randrange(vocabulary)}" for _ in range(n))

    items = [(1, text(30)), (2, text(10)), (10, text(12)), (3, "Tiny É item!"), (4, None), (5, "..."), (None, text(15)), (2, text(11)),
             (6, "ÉX " * 12)]
    docs = [text(n) for n in (0, 5, 9, 10, 11, 40, 400, 3000)]
    docs += [f"{text(5)}, {body.lower() if body else ''}. {text(9)}" for _, body in items]
    docs += [None, "x tiny É-item y", "tiny é item", items[0][1][:25], "éx " * 12] + [items[1][1]] * 3
    rows = spark.createDataFrame([(i, t, "-") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: r for r in decontamination.decontaminate(rows, bench).collect()}
    assert len(out) == len(docs)
    for i, t in enumerate(docs):
        expected = plain(t, items)
        assert (out[i].n_words, out[i].n_hit, list(out[i]["items"])) == expected, t
        assert out[i].contaminated == (expected[1] > 0)
    assert decontamination.decontaminate(rows.limit(0), bench).count() == 0
    assert not decontamination.decontaminate(rows, bench.limit(0)).where("contaminated").count()


def test_rows_without_an_id_have_their_own_hits(spark):
    item = " ".join(f"q{i}" for i in range(12))
    rows = [(None, f"see {item}"), (None, "nothing here"), (3, "nothing here"), (3, item), (None, None)]
    out = decontamination.decontaminate(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in out.collect()) == [(0, 0, 0), (0, 2, 0), (0, 13, 12), (3, 2, 0), (3, 12, 12)]
