"""Packing tokenised documents into as few training sequences as possible.

``cut_pieces`` turns texts into pieces of token ids; ``pack_best_fit`` places
pieces of any kind.  Packing is spread over groups of pieces, each packed by
best-fit decreasing.  A dual feasible function gives every length a weight so
that no sequence can hold more than one whole; the weights of all pieces are
thus a lower bound for the number of sequences.  A sequence that holds a whole
is certified and stays.  The pieces of the others change groups and are packed
again, until one group holds all that is left or exchanging no longer helps.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.words import SPACES, chunks, text_bytes
from touchline.session import stage

#: Tokens of a full sequence.
CAPACITY = 4096
#: The id that ends every document.
END_ID = 1
#: Pieces packed together by one task.
GROUP_PIECES = 20_000
#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000

# Byte classes between which a text may be cut without changing its tokens:
# white space (which stays with the word after it), ASCII letters, digits,
# plain punctuation.  Apostrophes and ``<|>`` stay with their neighbours, as
# they begin contractions and special tokens; bytes of other characters are
# only cut off at white space.
_SPACE, _LETTER, _DIGIT, _POINT, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[list(SPACES)] = _SPACE
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[list(b".,;:!?()\"-[]{}/*+=_#$%&@^~`\\")] = _POINT
_CUT = np.zeros((8, 8), bool)
_CUT[1:5, _SPACE] = True
_CUT[1:4, 1:4] = True
_CUT[[_LETTER, _POINT], [_LETTER, _POINT]] = False
_CUT = _CUT.ravel()
#: Letters before this one have no parts that could combine.
_LATIN = "\u0250"


class WordTokenizer:
    """Token ids of texts, found once per distinct word.

    For vocabularies of the word-end kind: lower case, and never a token
    across white space, letters, digits and punctuation.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: as_bytes.pre_tokenize_str(chr(code).lower())[0][0]
                        for code in range(ord(_LATIN)) if chr(code).isalpha()}
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.first = array("I"), array("q", [0])

    def learn(self, words: list[bytes]) -> None:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.forget()
            new = words
        texts = [word.decode().strip(" \t\n\v\f\r") for word in new]
        # A run of Latin letters is one word of the model already; the whole chain is slower and would only lower its case.
        plain = [text.isalpha() and max(text) < _LATIN and "\u0130" not in text for text in texts]
        others = iter(self.whole.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        tokenize = self.whole.model.tokenize
        for word, text, is_plain in zip(new, texts, plain):
            self.known[word] = len(self.known)
            self.ids.extend([t.id for t in tokenize(text.translate(self.letters))] if is_plain else next(others).ids)
            self.first.append(len(self.ids))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text starts (one entry more than texts); null is empty."""
        data, at = text_bytes(column)
        starts = np.zeros(len(data) + 1, bool)
        starts[at] = True
        if len(data):
            kind = _CLASS[data]
            starts[1:-1] |= _CUT[(kind[:-1] << 3) | kind[1:]]
        starts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        first = np.frombuffer(self.first, np.int64)
        codes = words.indices.to_numpy()
        counts = (first[word + 1] - first[word])[codes]
        ends = np.cumsum(counts)
        places = np.repeat(first[word][codes] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
        ids = np.frombuffer(self.ids, np.uint32)[places] if len(places) else np.zeros(0, np.uint32)
        return ids, np.append(0, ends)[np.searchsorted(starts, at)]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that tasks go on with the words learned before."""
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids for every piece of ``docs`` (doc_id, text).

    A document is its text's ids and ``end_id``; a null text has no ids.  Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.
    ``ids`` are packed as little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, at = tokenizer(vocabulary).encode(batch.column("text"))
            lengths = np.diff(at) + 1
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, lengths[doc] - start)
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            # Pieces follow each other as their documents do.
            ends = np.append(0, np.cumsum(length)) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(length), "ids": packed.cast(pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


@dataclass(frozen=True)
class Weights:
    """A dual feasible function: lengths that fit one sequence never weigh more than ``whole`` together."""

    of: np.ndarray
    whole: int

    def bound(self, counts: np.ndarray) -> int:
        """The fewest sequences that can hold ``counts[length]`` pieces of every length."""
        return -(-sum(int(n) * int(w) for n, w in zip(counts, self.of) if n) // self.whole)


def dual_feasible(capacity: int) -> Iterator[Weights]:
    """The length itself; lengths without the small and the nearly full; lengths rounded down to fractions."""
    length = np.arange(capacity + 1)
    yield Weights(length, capacity)
    for small in range(1, capacity // 2 + 1):
        yield Weights(np.where(length > capacity - small, capacity, np.where(length < small, 0, length)), capacity)
    for k in range(1, 20):
        exact = (k + 1) * length % capacity == 0
        yield Weights(np.where(exact, k * length, (k + 1) * length // capacity * capacity), k * capacity)


def best_weights(counts: np.ndarray) -> Weights:
    """The function with the greatest lower bound; the first of equal ones."""
    return max(dual_feasible(len(counts) - 1), key=lambda weights: weights.bound(counts))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and offset by best-fit decreasing, for lengths from 1 to ``capacity``.

    Pieces of one length are placed together: a sequence with the least room
    that suffices takes as many as fit before the next one is used.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: dict[int, np.ndarray] = {}
    has = np.zeros(capacity + 1, bool)
    has[capacity] = True  # new sequences
    made = at = 0

    def put_back(left: int, sequences: np.ndarray) -> None:
        if left and len(sequences):
            room[left] = np.concatenate([room[left], sequences]) if has[left] else sequences
            has[left] = True

    ends = np.flatnonzero(np.diff(lengths[order], append=-1)) + 1
    for end in ends:
        size = int(lengths[order[at]])
        while at < end:
            free = size + int(np.argmax(has[size:]))
            each = free // size
            wanted = -(-(int(end) - at) // each)
            if free == capacity:
                used = np.arange(made, made + wanted)
                made += wanted
            else:
                used, rest = room[free][:wanted], room[free][wanted:]
                has[free] = False
                put_back(free, rest)
            taken = min(len(used) * each, int(end) - at)
            pieces, k = order[at:at + taken], np.arange(taken)
            sequence[pieces], offset[pieces] = used[k // each], capacity - free + k % each * size
            last = taken - (len(used) - 1) * each
            put_back(free - each * size, used[:-1])
            put_back(free - last * size, used[-1:])
            at += taken
    return sequence, offset


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (length and others) with the ``sequence_id`` that each one goes to and its ``offset`` there.

    Lengths are whole numbers from 1 to ``capacity``; another one raises an
    error.  Pieces of a sequence follow each other without gaps from 0.
    """
    pieces = stage(pieces.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("piece")), "pieces")
    left = pieces.select("key", F.col("piece.length").cast("long").alias("length"))
    # At most one row per possible length.
    found = left.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")).alias("length")).count().collect()
    if any(row["length"] is None for row in found):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in found:
        counts[length] = count
    weights = best_weights(counts)

    def pack(turn: int):
        def one_group(group: pa.Table) -> pa.Table:
            lengths = group.column("length").to_numpy()
            sequence, offset = best_fit(lengths, capacity)
            held = np.zeros(int(sequence.max()) + 1, np.int64)
            np.add.at(held, sequence, weights.of[lengths])
            # The turn and the group make the numbers of different tasks differ.
            base = (turn << 56) + (group.column("group")[0].as_py() << 24)
            return pa.table({"key": group.column("key"), "length": group.column("length"), "sequence_id": base + sequence,
                             "offset": offset, "certified": held[sequence] >= weights.whole})
        return one_group

    turn, count, placed = 0, int(counts.sum()), None
    while True:
        groups = max(1, math.ceil(count / group_pieces))
        salted = left.withColumn("group", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(groups)))
        done = stage(salted.groupBy("group").applyInArrow(
            pack(turn), "key long, length long, sequence_id long, offset long, certified boolean"), "packed")
        open_pieces = done.where("not certified").count()
        last = groups == 1 or open_pieces > 0.9 * count
        settled = (done if last else done.where("certified")).select("key", "sequence_id", "offset")
        placed = settled if placed is None else placed.unionByName(settled)
        if last or not open_pieces:
            break
        left, count, turn = done.where("not certified").select("key", "length"), open_pieces, turn + 1
    kept = [F.col("piece")[name].alias(name) for name in pieces.schema["piece"].dataType.names
            if name not in ("sequence_id", "offset")]
    return pieces.join(placed, "key").select(*kept, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, length and ids of every sequence, from the pieces (ids and others) placed in it."""
    joined = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return joined.select("sequence_id", "length", F.aggregate(
        "parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
