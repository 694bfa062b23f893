"""Removal of passages that earlier documents already hold.

A window is ``WINDOW`` consecutive words.  Every word inside a window that
also stands in a document with a smaller id is removed.

No automaton can hold a whole corpus, and streaming every document past every
shard of it would be quadratic.  So each window is sent to the shard named by
its anchor, the ``GRAM``-word run of smallest hash inside it: equal windows
have equal anchors and meet.  Anchors that one document alone has are left out
first.  In a shard, a suffix automaton of the distinct passages knows for each
of its states the smallest document that holds it; passages stream through it
for their matching statistics, and a match of ``WINDOW`` words whose state has
a smaller document is a repeat.

The ``FREQUENT`` most frequent windows, which could fill a shard with copies,
are broadcast with their smallest documents and decided where they stand.

Words are runs of characters other than white space.  Null and empty texts have
none.  Every row is a document of its own.  Rows without a doc_id come after all
others, and rows that share one come in the order of ``number_rows``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from touchline.llm.buckets import bucket_count, pack, unpack
from touchline.llm.rows import ROW, number_rows
from touchline.llm.words import Words, chunks, mix, words_of
from touchline.session import stage

WINDOW = 13
GRAM = 8
SPAN = WINDOW - GRAM + 1
FREQUENT = 20_000
#: Words in one automaton, give or take the passages of one anchor.
SHARD_WORDS = 50_000
#: Up to so many documents with findings are joined by broadcasting them.
BROADCAST_ROWS = 200_000
LAST = (1 << 63) - 1


class Automaton:
    """A suffix automaton of word sequences; each state has the smallest document that holds its words."""

    def __init__(self):
        self.next, self.link, self.length, self.document = [{}], [-1], [0], [LAST]

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.document.append(LAST)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the words that reach ``target`` from ``state`` a state of their own length."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], document: int) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
            else:
                state, before = self._state({}, 0, self.length[last] + 1), last
                while before >= 0 and word not in self.next[before]:
                    self.next[before][word] = state
                    before = self.link[before]
                if before >= 0:
                    target = self.next[before][word]
                    long = self.length[target] > self.length[before] + 1
                    self.link[state] = self._split(before, word, target) if long else target
                last = state
            self.document[last] = min(self.document[last], document)

    def finish(self) -> None:
        """Pass documents on to the states of shorter endings."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.document[link] = min(self.document[link], self.document[state])

    def holders(self, words: list[int], size: int) -> list[int]:
        """For every run of ``size`` words, the smallest document that holds it."""
        state, matched, out = 0, 0, []
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if i + 1 >= size:
                out.append(self.document[state] if matched >= size else LAST)
        return out


def anchors(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: the index of its first word, and its anchor's hash and first word."""
    grams, at = w.ngrams(GRAM)
    text = w.text[at]
    count = len(grams) - SPAN + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),)
    low, place = grams[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, SPAN):
        less = grams[k:k + count] < low
        low[less] = grams[k:k + count][less]
        place[less] = k
    inside = np.flatnonzero(text[:count] == text[SPAN - 1:])
    return at[inside], low[inside].view(np.int64), at[inside] + place[inside]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("id").to_numpy()


def frequent_windows(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent windows, sorted, and the smallest document of each."""
    def count(batches):
        found = [np.zeros(0, np.uint64)]
        for batch in chunks(batches):
            found.append(words_of(batch.column("text")).ngrams(WINDOW)[0])
        windows, counts = np.unique(np.concatenate(found), return_counts=True)
        top = np.argsort(-counts, kind="stable")[:most]
        top = top[counts[top] > 8]
        yield pa.RecordBatch.from_pydict({"window": windows[top].view(np.int64), "n": counts[top]})

    top = (texts.select("text").mapInArrow(count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "window").limit(most).toArrow().column("window").to_numpy())
    top = np.sort(top.astype(np.int64).view(np.uint64))

    def own(batches):
        first = np.full(len(top), LAST)
        for batch in chunks(batches):
            w = words_of(batch.column("text"))
            windows, at = w.ngrams(WINDOW)
            at = at[np.isin(windows, top)]
            windows = windows[np.isin(windows, top)]
            np.minimum.at(first, np.searchsorted(top, windows), _ids(batch)[w.text[at]])
        yield pa.RecordBatch.from_pydict({"window": np.arange(len(top)), "first": first})

    first = np.full(len(top), LAST)
    if len(top):
        rows = texts.mapInArrow(own, "window long, first long").groupBy("window").agg(F.min("first").alias("first")).toArrow()
        first[rows.column("window").to_numpy()] = rows.column("first").to_numpy()
    return top, first


def shared_anchors(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """id and the first words (places) of its anchors that other documents have too, frequent windows aside."""
    buckets = bucket_count(texts.sparkSession)

    def send(batches):
        for batch in chunks(batches):
            w = words_of(batch.column("text"))
            start, anchor, at = anchors(w)
            rare = ~np.isin(w.ngrams(WINDOW)[0], frequent)
            at, which = np.unique(at[rare], return_index=True)
            anchor = anchor[rare][which]
            text = w.text[at]
            yield pack((anchor.view(np.uint64) % np.uint64(buckets)).astype(np.int64), {
                "anchor": anchor, "id": _ids(batch)[text], "place": (at - w.first[text]).astype(np.int32)})

    def meet(rows: pa.Table) -> pa.Table:
        anchor, ids, place = unpack(rows, "anchor", "id", "place")
        order = np.argsort(anchor, kind="stable")
        anchor, ids, place = anchor[order], ids[order], place[order]
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
        several = np.minimum.reduceat(ids, start) < np.maximum.reduceat(ids, start)
        keep = np.repeat(several, np.diff(np.append(start, len(anchor))))
        found = pack(ids[keep], {"place": place[keep]})
        return pa.Table.from_batches([found]).rename_columns(["id", "places"])

    return (texts.mapInArrow(send, "bucket long, anchor array<long>, id array<long>, place array<int>")
            .groupBy("bucket").applyInArrow(meet, "id long, places array<int>"))


def with_places(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` with all ``places`` found for each id; null where there are none."""
    places = stage(found.groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places")), "places")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    return texts.join(places, "id", "left")


def find_repeats(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """id and the first words (places) of windows that documents with a smaller id hold, frequent windows aside."""
    buckets = bucket_count(texts.sparkSession)

    def send(batches):
        for batch in chunks(batches):
            w = words_of(batch.column("text"))
            start, anchor, at = anchors(w)
            places = batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().fill_null(0).to_numpy())
            shared = w.first[owner] + places.flatten().to_numpy()
            use = np.isin(at, shared) & ~np.isin(w.ngrams(WINDOW)[0], frequent)
            start, anchor, at = start[use], anchor[use], at[use]
            # Windows next to each other with one anchor travel as one passage.
            head = np.append(True, (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1))[:len(at)]
            first = start[head]
            size = np.diff(np.append(np.flatnonzero(head), len(at))) + WINDOW - 1
            yield pa.RecordBatch.from_pydict(_passages(w, _ids(batch), first, size, anchor[head], buckets))

    def match(rows: pa.Table) -> pa.Table:
        anchor, ids, place, size, words = unpack(rows, "anchor", "id", "place", "size", "words")
        begin = np.cumsum(size) - size
        whole = np.append(np.uint64(0), np.cumsum(mix(words.view(np.uint64) + mix(np.arange(len(words)).astype(np.uint64)
                                                      - np.repeat(begin, size).astype(np.uint64)))))
        text = mix(whole[begin + size] - whole[begin])
        order = np.lexsort((ids, text, anchor))  # equal passages together, the smallest document first
        new = np.append(True, text[order[1:]] != text[order[:-1]])[:len(order)]
        distinct = order[new]
        out_id, out_place = [], []
        copies = np.split(order, np.flatnonzero(new)[1:]) if len(order) else []
        block: list[int] = []

        def flush():
            if len(block) == 0:
                return
            automaton = Automaton()
            passages = [words[begin[distinct[i]]:begin[distinct[i]] + size[distinct[i]]].tolist() for i in block]
            for i, passage in zip(block, passages):
                automaton.add(passage, int(ids[distinct[i]]))
            automaton.finish()
            for i, passage in zip(block, passages):
                holder = np.array(automaton.holders(passage, WINDOW))
                own = copies[i]
                row, window = np.nonzero(holder[None, :] < ids[own][:, None])
                out_id.append(ids[own][row])
                out_place.append(place[own][row] + window)
            block.clear()

        group = anchor[distinct]
        edge = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)) if len(group) else []
        low, held = 0, 0
        for high in edge:
            members = copies[low:high]
            if high - low > 1 or (ids[members[0]] != ids[members[0][0]]).any():
                block += range(low, high)
                held += int(size[distinct[low:high]].sum())
                if held > SHARD_WORDS:
                    flush()
                    held = 0
            low = high
        flush()
        out_id, out_place = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (out_id, out_place))
        return pa.Table.from_batches([pack(out_id, {"place": out_place.astype(np.int32)})]).rename_columns(["id", "places"])

    return (with_places(texts, shared_anchors(texts, frequent)).where("places is not null").mapInArrow(
        send, "bucket long, anchor array<long>, id array<long>, place array<int>, size array<int>, words array<long>")
            .groupBy("bucket").applyInArrow(match, "id long, places array<int>"))


def _passages(w: Words, ids: np.ndarray, first: np.ndarray, size: np.ndarray, anchor: np.ndarray, buckets: int) -> dict:
    """Passages by the shards of their anchors, the words of a shard's passages end to end."""
    home = (anchor.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    home, first, size, anchor = home[order], first[order], size[order], anchor[order]
    text = w.text[first]
    columns = pack(home, {"anchor": anchor, "id": ids[text], "place": (first - w.first[text]).astype(np.int32),
                          "size": size.astype(np.int32)})
    total = np.cumsum(size) - size
    words = w.hashes[np.repeat(first - total, size) + np.arange(size.sum())].view(np.int64)
    return dict(zip(columns.schema.names, columns.columns)) | {
        "words": pack(np.repeat(home, size), {"words": words}).column("words")}


def join_words(w: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    size = (w.end - w.start + 1)[kept]
    total = np.append(0, np.cumsum(size))
    source = np.repeat(w.start[kept] - total[:-1], size) + np.arange(total[-1])
    data = np.append(w.data, np.uint8(32))[np.minimum(source, len(w.data))]
    data[total[1:] - 1] = 32
    at = total[np.searchsorted(np.flatnonzero(kept), w.first)]
    full = np.diff(at) > 0
    inner = np.ones(len(data), bool)
    inner[at[1:][full] - 1] = False  # the space after a text's last word
    return pa.LargeStringArray.from_buffers(
        len(at) - 1, pa.py_buffer(at - np.append(0, np.cumsum(full))), pa.py_buffer(data[inner])).cast(pa.string())


def remove_repeats(docs: DataFrame, most_frequent: int = FREQUENT) -> DataFrame:
    """``docs`` (doc_id, text and others) without repeated passages, and with n_words and n_removed.

    A text that loses no word stays as it is.
    """
    numbered = number_rows(docs)
    texts = numbered.select(F.col(ROW).alias("id"), "text")
    frequent, first = frequent_windows(texts, most_frequent)
    columns = [F.col(name).alias(f"in_{i}") for i, name in enumerate(docs.columns)]
    rows = numbered.select(F.col(ROW).alias("id"), "text", *columns)
    found = with_places(rows, find_repeats(texts, frequent))
    width, text_at = len(columns), docs.columns.index("text")
    names = [*(f"in_{i}" for i in range(width)), "n_words", "n_removed"]

    def remove(batches):
        for batch in chunks(batches):
            w = words_of(batch.column("text"))
            places = batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().fill_null(0).to_numpy())
            start = w.first[owner] + places.flatten().to_numpy()
            if len(frequent):
                windows, at = w.ngrams(WINDOW)
                where = np.minimum(np.searchsorted(frequent, windows), len(frequent) - 1)
                start = np.append(start, at[(frequent[where] == windows) & (first[where] < _ids(batch)[w.text[at]])])
            change = np.zeros(len(w.start) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            n_removed = np.bincount(w.text[gone], minlength=batch.num_rows)
            old = batch.column("text")
            new = pa.compute.if_else(pa.array(n_removed > 0), join_words(w, ~gone), old.cast(pa.string()))
            values = [batch.column(f"in_{i}") for i in range(width)]
            values[text_at] = new
            yield pa.RecordBatch.from_arrays([*values, pa.array(w.counts), pa.array(n_removed)], names=names)

    schema = rows.select(*names[:-2]).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    out = found.mapInArrow(remove, schema)
    return out.select(*(F.col(f"in_{i}").alias(name) for i, name in enumerate(docs.columns)), "n_words", "n_removed")
