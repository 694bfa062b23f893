"""Packed sequences: ids as the tokenizer's own, places without gaps, and as few sequences as a lower bound allows."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import packing, queries

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, sequence_id string, key string, length string, ids string"
ODD = ["", None, " ", "Don't we'll 'tis it's,'s O'Neil''s", "a<|endoftext|>b <|ENDOFTEXT|> <| endoftext |>", "x2y 3.14 1,000 A-B_c",
       "été ́a ñ̃ ≮ ≠", "ÉCOLE İstanbul ΣΑΣ ǅ K", "tab\tline\nfeed\r\n\x0b\x0c\x85  end",
       "中文字 русский العربية 🙂🙂 1️⃣", "\x00\x01'\x02", "it'S IT'S 'RE", "word " * 30_000, "x" * 3_000, "''''s---'t--'ll"]


def test_ids_are_those_of_the_whole_text(spark):
    rng = random.Random(5)
    marks = list("aBz' .,<|>\n9é́-\"st") + ["'s", "ll", "<|endoftext|>"]
    letters = ["a" + chr(code) + "Bc " + chr(code) for code in range(1, 0x400)]
    texts = ODD + letters + ["".join(rng.choices(marks, k=40)) for _ in range(500)]
    whole = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate(texts)], SCHEMA)
    found = {}
    for r in packing.cut_pieces(docs, VOCABULARY).orderBy("doc_id", "piece").collect():
        before = found.setdefault(r.doc_id, [])
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(before), len(ids)) and r.piece == len(before) // 4096
        before += ids
    assert found == {k: whole.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def check_places(rows, capacity):
    """Every sequence's pieces follow each other from 0; the sequences' free room."""
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return sorted(capacity - sum(n for _, n in places) for places in by.values())


@pytest.mark.parametrize("seed", range(30))
def test_one_group_is_packed_by_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, int(rng.integers(2, 101)), int(rng.integers(1, 300)))
    sequence, offset = packing.best_fit(lengths, 100)
    rows = [{"sequence_id": s, "offset": o, "length": n} for s, o, n in zip(sequence, offset, lengths)]
    assert check_places(rows, 100) == plain_best_fit(lengths.tolist(), 100)


def test_no_function_lets_a_full_sequence_weigh_more_than_a_whole():
    rng = random.Random(1)
    for weights in packing.dual_feasible(60):
        for _ in range(40):
            left, total = 60, 0
            while left:
                length = rng.randint(1, left)
                left, total = left - length, total + int(weights.of[length])
            assert total <= weights.whole


@pytest.mark.parametrize("name, lengths, fewest", [
    ("small pieces fill every gap", [k % 40 + 1 for k in range(3000)], None),
    ("one piece each", [60] * 500 + [51] * 500, 1000),
    ("thirds", [34] * 301, 151),
    ("full ones", [100] * 200, 200),
])
def test_groups_together_need_no_more_than_the_bound(spark, name, lengths, fewest):
    pieces = spark.createDataFrame([(k, n, "x", k) for k, n in enumerate(lengths)], "doc_id long, length long, key string, offset long")
    packed = packing.pack_best_fit(pieces, capacity=100, group_pieces=100).collect()
    assert sorted(r.doc_id for r in packed) == list(range(len(lengths)))
    assert len(check_places(packed, 100)) == (fewest or -(-sum(lengths) // 100))


def test_lengths_that_fit_nowhere_are_refused(spark):
    for length in (0, 101, None):
        with pytest.raises(ValueError):
            packing.pack_best_fit(spark.createDataFrame([(length,)], "length long"), capacity=100)


def test_whole_table_with_nulls_and_repeated_rows(spark, scratch_dir):
    rows = [(k, t, "", "", "", "") for k, t in enumerate(ODD)] + [(3, "again", "", "", "", ""), (3, "again", "", "", "", ""), (None, "no id", "", "", "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.packed_sequences(spark, scratch_dir)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    found = found.collect()
    whole = Tokenizer.from_file(VOCABULARY)
    wanted = []
    for doc_id, text, *_ in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        wanted += [(doc_id, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(wanted, key=str)
    assert len(check_places(found, 4096)) == -(-sum(w[3] for w in wanted) // 4096)


def test_sequences_hold_their_pieces_in_order(spark):
    docs = spark.createDataFrame([(k, "one two three " * k) for k in range(40)], "doc_id long, text string")
    packed = packing.pack_best_fit(packing.cut_pieces(docs, VOCABULARY, capacity=50), capacity=50)
    parts = {}
    for r in packed.collect():
        parts.setdefault(r.sequence_id, {})[r.offset] = r.ids
    assert {r.sequence_id: bytes(r.ids) for r in packing.build_sequences(packed).collect()} == {
        s: b"".join(bytes(ids) for _, ids in sorted(p.items())) for s, p in parts.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_best_fit(packing.cut_pieces(docs, VOCABULARY)).collect() == []
