"""SentencePiece encoding and decoding by suffix-array matching.

Texts are cut where no piece reaches across: before runs of spaces and around
control characters.  The distinct cuts of a batch are put end to end and their
suffixes sorted; two binary searches for each vocabulary piece give the range
of suffixes that begin with it, so all places where pieces fit.  These edges,
ordered by position, are then relaxed: neighbouring pieces join along the edge
of the best score, the leftmost first, until none is left.  That is how a
merge-based model encodes.

Null and empty texts have no pieces.  Characters outside the vocabulary become
their UTF-8 bytes.  Decoding gives the text back exactly, but for the
character U+2581, which stands for a space.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.words import chunks, mix, span_hashes, text_bytes

SPACE = "▁"
LONG = 64  # characters of a cut that is relaxed on its own
REMEMBERED = 20_000_000  # piece ids kept for cuts seen before


@dataclass(frozen=True)
class Vocabulary:
    texts: list[str]  # of all ids; empty for control pieces
    scores: np.ndarray
    bytes: np.ndarray  # the ids of the 256 byte pieces

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        return cls([model.id_to_piece(i) if plain[i] else "" for i in ids],
                   np.array([model.get_score(i) for i in ids]),
                   np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32))


def sorted_suffixes(chars: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``chars`` in the order of the ``depth`` characters that begin there, by doubling ranks."""
    rank = np.unique(chars, return_inverse=True)[1]
    reach = 1
    while True:
        after = np.append(rank[reach:], np.zeros(min(reach, len(rank)), rank.dtype)) if reach < depth else 0
        key = rank * (len(chars) + 1) + after
        order = np.argsort(key, kind="stable")
        if reach >= depth:
            return order
        key = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        reach *= 2


class Encoder:
    """Encodes texts, remembering the cuts seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = np.array([i for i, text in enumerate(vocabulary.texts) if text], np.int64)
        self.size = np.array([len(vocabulary.texts[i]) for i in ids])
        self.depth = int(self.size.max(initial=1))
        self.piece = np.zeros((len(ids), self.depth), np.uint32)
        for row, i in enumerate(ids):
            self.piece[row, :self.size[row]] = np.frombuffer(vocabulary.texts[i].encode("utf-32-le"), np.uint32)
        self.ids = ids
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.counts, self.known = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int32))

    def edges(self, chars: np.ndarray) -> np.ndarray:
        """The piece id that covers ``length`` characters from each position, or -1: a row per position."""
        n = len(chars)
        padded = np.append(chars, np.zeros(self.depth, np.uint32))
        suffixes = sorted_suffixes(chars, self.depth)
        columns = np.arange(self.depth)
        inside = columns < self.size[:, None]
        bounds = []
        for after_equal in (False, True):
            low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), n)
            while (low < high).any():
                middle = np.minimum((low + high) // 2, n - 1)
                there = padded[suffixes[middle][:, None] + columns]
                differs = (there != self.piece) & inside
                place = differs.argmax(1)
                rows = np.arange(len(place))
                same = ~differs[rows, place]
                before = np.where(same, after_equal, there[rows, place] < self.piece[rows, place]) & (low < high)
                low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
            bounds.append(low)
        count = bounds[1] - bounds[0]
        which = np.repeat(np.arange(len(count)), count)
        start = suffixes[np.arange(count.sum()) + np.repeat(bounds[0] - np.append(0, np.cumsum(count)[:-1]), count)]
        table = np.full((n, self.depth + 1), -1, np.int32)
        table[start, self.size[which]] = self.ids[which]
        return table

    def relax(self, table: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Marks the characters where pieces start after all joins, for cuts from ``begin`` to ``end``."""
        starts = np.ones(len(table), bool)
        scores = np.append(self.vocabulary.scores, -np.inf)  # the last is that of id -1
        long = end - begin > LONG
        for b, e in zip(begin[long], end[long]):
            self._relax_long(table, starts, scores, int(b), int(e))
        size = (end - begin)[~long]
        left = np.repeat(begin[~long] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
        stop = np.repeat(end[~long], size)
        while len(left):
            last = np.append(stop[1:] != stop[:-1], True)
            right = np.where(last, stop, np.append(left[1:], 0))  # where each piece ends
            beyond = np.where(last, right, np.append(right[1:], 0))
            length = np.where(last, 0, beyond - left)
            score = scores[np.where(length <= self.depth, table[left, np.minimum(length, self.depth)], -1)]
            score[last] = -np.inf
            group = np.append(0, np.flatnonzero(last)[:-1] + 1)
            count = np.diff(np.append(group, len(left)))
            best = np.repeat(np.maximum.reduceat(score, group), count)
            at = np.flatnonzero((score == best) & (best > -np.inf))
            at = at[np.append(True, stop[at[1:]] != stop[at[:-1]])[:len(at)]]  # the leftmost of each cut
            starts[left[at + 1]] = False
            keep = best > -np.inf
            keep[at + 1] = False
            left, stop = left[keep], stop[keep]
        return starts

    def _relax_long(self, table, starts, scores, begin, end) -> None:
        after = {i: i + 1 for i in range(begin, end)}
        before = {i + 1: i for i in range(begin, end)}

        def offer(a):
            b = after.get(a)
            if b is not None and b in after and after[b] - a <= self.depth:
                score = scores[table[a, after[b] - a]]
                if score > -np.inf:
                    heapq.heappush(waiting, (-score, a, b, after[b]))

        waiting: list = []
        for i in range(begin, end):
            offer(i)
        while waiting:
            _, a, b, c = heapq.heappop(waiting)
            if after.get(a) != b or after.get(b) != c:
                continue
            starts[b] = False
            after[a], before[c] = c, a
            del after[b]
            offer(a)
            if a > begin:
                offer(before[a])

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode new cuts and remember their ids."""
        joined = "\0".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        size = np.array([len(t) for t in texts])
        begin = np.append(0, np.cumsum(size + 1)[:-1])
        table = self.edges(chars)
        starts = self.relax(table, begin, begin + size)
        starts[(begin + size)[:-1]] = False  # the separators
        at = np.flatnonzero(starts)
        cut = np.searchsorted(begin, at, "right") - 1
        length = np.minimum(np.append(at[1:], len(chars)), (begin + size)[cut]) - at
        ids = table[at, length]
        strange = np.flatnonzero(ids < 0)
        as_bytes = [joined[at[i]].encode() for i in strange]
        width = np.ones(len(ids), np.int64)
        width[strange] = [len(b) for b in as_bytes]
        out = np.repeat(ids, width)
        place = np.cumsum(width) - width
        for i, b in zip(strange, as_bytes):
            out[place[i]:place[i] + len(b)] = self.vocabulary.bytes[list(b)]
        counts = np.bincount(cut, width, len(texts)).astype(np.int64)
        first = len(self.known) + np.cumsum(counts) - counts
        order = np.argsort(merged := np.append(self.keys, keys))
        self.keys = merged[order]
        self.first, self.counts = np.append(self.first, first)[order], np.append(self.counts, counts)[order]
        self.known = np.append(self.known, out)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, end to end, and where each text's ids begin."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        space, control = data == 32, data < 32
        cut = np.ones(len(data), bool)
        cut[1:] = (space[1:] & ~space[:-1]) | control[1:] | control[:-1]
        opening = at[:-1][np.diff(at) > 0]  # these cuts have the space that begins every text
        cut[opening] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        leads = np.zeros(len(start), np.uint64)
        leads[np.searchsorted(start, opening)] = 1
        keys = mix(span_hashes(data, start, end) + leads)
        if len(self.known) > REMEMBERED:
            self.forget()
        distinct, example = np.unique(keys, return_index=True)
        found = np.append(self.keys, np.uint64(0))[np.searchsorted(self.keys, distinct)] == distinct
        new = example[~found]
        if len(new):
            self.learn(keys[new], [(" " * int(leads[i]) + bytes(data[start[i]:end[i]]).decode()).replace(" ", SPACE) for i in new])
        where = np.searchsorted(self.keys, keys)
        counts = self.counts[where]
        total = np.append(0, np.cumsum(counts))
        ids = self.known[np.arange(total[-1]) + np.repeat(self.first[where] - total[:-1], counts)]
        return ids, total[np.searchsorted(start, at)]


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        parts = [text.replace(SPACE, " ").encode() for text in vocabulary.texts]
        for value, i in enumerate(vocabulary.bytes):
            parts[i] = bytes([value])
        self.size = np.array([len(p) for p in parts])
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, end to end, and where each text begins."""
        size = self.size[ids]
        total = np.append(0, np.cumsum(size))
        data = self.data[np.arange(total[-1]) + np.repeat(self.first[ids] - total[:-1], size)]
        at = total[first]
        full = np.diff(at) > 0
        keep = np.ones(len(data), bool)
        keep[at[:-1][full]] = False  # the space that begins every text
        return data[keep], at - np.append(0, np.cumsum(full))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, the ids of the text's pieces, and whether decoding them gives the text back."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in chunks(batches):
            ids, first = encoder.encode(batch.column("text"))
            data, at = text_bytes(batch.column("text"))
            back, back_at = decoder.decode(ids, first)
            if len(back) == len(data):
                wrong = np.append(0, np.cumsum(back != data))
                exact = (np.diff(at) == np.diff(back_at)) & (wrong[at[1:]] == wrong[at[:-1]])
            else:
                exact = np.array([np.array_equal(data[a:b], back[c:d])
                                  for a, b, c, d in zip(at[:-1], at[1:], back_at[:-1], back_at[1:])], bool)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "piece_ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                "exact": exact})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece_ids array<int>, exact boolean")
