"""Repeated passages against a plain search, on texts made up for the test."""

from __future__ import annotations

import random
import re

from touchline.llm import repeats


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(texts):
    first = {}
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    out = []
    for i, text in enumerate(texts):
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        out.append((len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return out


def test_matches_a_plain_search(spark):
    rng = random.Random(6)

    def text(n, kinds=300):
        return " ".join(f"é{rng.randrange(kinds)}" for _ in range(n))

    passages = [text(n) for n in (12, 13, 14, 20, 60, 300)]
    texts = [None, "", "\n", text(12), text(13), text(40, 2), text(600, 2), "a " * 100, "a " * 50]
    texts += [f"{text(rng.randrange(9))} {rng.choice(passages)}\n{text(rng.randrange(30))} {rng.choice(passages)}" for _ in range(60)]
    texts += [passages[4]] * 12 + [" ".join(words(passages[5])[50:90])]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, id long, n_word string")
    for frequent in (20_000, 3):
        out = {r.doc_id: r for r in repeats.remove_repeats(docs, frequent).collect()}
        assert len(out) == len(texts)
        for i, (n, gone, kept) in enumerate(plain(texts)):
            assert (out[i].n_words, out[i].n_removed, words(out[i].text)) == (n, gone, kept), (i, texts[i])
            assert gone == 0 or out[i].text == " ".join(kept)
            assert gone or out[i].text == texts[i]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_documents_of_their_own(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    long, short = " ".join(f"a{i}" for i in range(60)), "only four clean words"
    rows = [(1, passage), (None, f"{long} {passage}"), (None, short), (None, None), (2, f"{long[:80]} {passage}"), (2, short),
            (None, f"other words {passage} end"), (None, long[:80] + " z"), (None, long[:80] + " z")]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert len(out) == len(rows)
    texts = [r.text for r in out]
    assert texts.count(short) == 2 and texts.count("other words end") == 1 and texts.count(passage) == 1
    assert sorted(r.doc_id for r in out if r.doc_id) == [1, 2, 2]
    # Each passage stays in one row only.
    everything = "\n".join(t or "" for t in texts)
    assert everything.count("p0 p1 p2") == 1 and everything.count("a0 a1 a2") == 1
