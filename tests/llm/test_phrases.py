"""Collocations against plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm import phrases, queries

SCHEMA = "doc_id long, text string, lang string, words string, n long, a long, bucket string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, least=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[k:k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p for longer, n in frequent.items() if len(longer) == 3 for p in (longer[:2], longer[1:])
                   if p in frequent and 100 * n >= 50 * frequent[p]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, _, l, r = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def mine(spark, rows, **options):
    docs = spark.createDataFrame([(k, text, lang, "x", 1, 1, "x") for k, (text, lang) in enumerate(rows)], SCHEMA)
    return sorted(tuple(r) for r in phrases.mine_phrases(docs, **options).collect())


def made_up_rows(seed, count=400):
    rng = random.Random(seed)
    names = ["New York", "straße né", "À  la\tcarte", "in spite of", "a", "the", "a a", "x-1", "Ça", "end.", "no;", "\n", "\x0b", "\xa0", "b"]
    rows = [(" ".join(rng.choices(names, k=rng.randint(0, 60))), rng.choice(["en", "en", "fr", None])) for _ in range(count)]
    return rows + [(None, "en"), ("", "de"), ("  . ,", None), rows[0], rows[0]]


@pytest.mark.parametrize("seed", range(2))
def test_equals_plain_counts(spark, seed):
    rows = made_up_rows(seed)
    found = mine(spark, rows)
    assert found == expected(rows) and len({lang for lang, *_ in found}) == 3


def test_cut_off_ranks_ties_by_their_texts(spark):
    rows = [(f"q{k} z{k} . z{k % 7} q{k}", "en") for k in range(60)] * 12
    assert mine(spark, rows, top=25) == expected(rows, top=25)


def test_many_buckets_and_rows_agree_with_one(spark, monkeypatch):
    rows = made_up_rows(7)
    for name, value in {"SORT_BYTES": 3_000, "SEND_BYTES": 9_000, "BUCKET_BYTES": 5_000}.items():
        monkeypatch.setattr(phrases, name, value)
    monkeypatch.setattr("touchline.llm.words.CHUNK_BYTES", 1_000)
    sent = phrases.send_suffixes(9)
    import pyarrow as pa
    batches = list(sent(iter([pa.RecordBatch.from_pydict({"lang": [l or "und" for _, l in rows], "text": [t for t, _ in rows]})])))
    assert len(batches) > 1 and {b for batch in batches for b in batch.column("bucket").to_pylist()} == set(range(9))
    assert mine(spark, rows) == expected(rows)


def test_a_very_long_text(spark):
    rows = [("one two three four. " * 100_000, "en")]
    assert mine(spark, rows) == expected(rows)


def test_scores_of_counts_beyond_64_bits(spark):
    a, l, r = 3_000_000_017, 5_000_000_029, 4_000_000_007
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").selectExpr(
        "cast(a as decimal(16,0)) a", "cast(l as decimal(16,0)) l", "cast(r as decimal(16,0)) r")
    assert row.selectExpr("a * a * 1000000 div (l * r)").first()[0] == 1_000_000 * a * a // (l * r)


def test_equal_parts_are_counts_at_every_depth():
    rng = np.random.default_rng(3)
    keys = [rng.integers(0, 6, 3000).astype(np.uint64) for _ in range(3)]
    weight = rng.integers(1, 4, 3000)
    for least in (1, 25):
        for depth, (at, total) in enumerate(phrases.equal_parts(keys, weight, least), 1):
            plain = Counter()
            for k in range(3000):
                plain[tuple(int(key[k]) for key in keys[:depth])] += int(weight[k])
            assert {tuple(int(key[p]) for key in keys[:depth]): int(n) for p, n in zip(at, total)} == {
                k: n for k, n in plain.items() if n >= least}


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.collocations(spark, scratch_dir).collect() == []
