"""Near-duplicate components against comparing all pairs.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

from touchline.llm import similar_sets


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def all_pairs(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_components_match_all_pairs(spark):
    rng = random.Random(4)

    def text(n):
        return [f"w{rng.randrange(500)}" for _ in range(n)]

    def changed(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = "new"
        return words

    quoted, texts = text(12), [None, "", " \n", "One", "one", "one two three", "a b c d e", "A b c d e f", "long " * 3000]
    bases = [text(n) for n in (8, 30, 60, 200, 200, 500)]
    texts += [" ".join(changed(b, k)) for b in bases for k in (0, 0, 1, 2, 4, 8, 12)]
    texts += [" ".join(changed(bases[3], rng.randrange(4))) for _ in range(40)]
    texts += [" ".join(text(rng.randrange(20)) + quoted + text(rng.randrange(20))) for _ in range(40)]
    drift = text(60)
    for _ in range(12):  # a chain whose ends are not similar
        drift = drift[2:] + text(2)
        texts.append(" ".join(drift))
    long = text(2300)
    texts += [" ".join(changed(long[:n], k)) for n, k in ((2300, 0), (2300, 20), (2040, 0), (2056, 70), (1900, 3))]
    texts += [" ".join(text(n)) for n in (1020, 2050, 2300)]
    expected = all_pairs(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.link_similar(docs).collect()}
    assert [out[i] for i in range(len(texts))] == expected
    assert similar_sets.link_similar(docs.limit(0)).count() == 0
