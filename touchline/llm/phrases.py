"""Phrase collocations: word runs that occur far more often than chance would join their parts.

Every word of a text begins a suffix, known by the hashes of its first few
words.  Multikey three-way quicksort puts equal suffixes together one word at
a time, and the sizes of its equal partitions are the phrases' counts.  Tasks
first sort the suffixes of the texts they read, so that repeated ones travel
once, and send them where all suffixes with the same two leading words meet.
There they are sorted again, and partitions that hold too few are abandoned
early.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from touchline.llm.words import byte_table, chunks, mix, words_of
from touchline.session import stage

#: Words of the longest phrase.
LONGEST = 3
#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases reported for each language.
TOP = 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
COVERED_PCT = 50

STOPS = b".,;:!?\n\x0b\x0c\r"
IS_STOP = byte_table(STOPS)
IS_OUTSIDE = byte_table(STOPS + b" \t")
#: Text sorted at once by a task, text whose suffixes it sends together, and text whose suffixes meet in one bucket.
SORT_BYTES = 3_000_000
SEND_BYTES = 6_000_000
BUCKET_BYTES = 20_000_000
#: In place of a word: the phrase's piece has ended, or the word before is counted alone.  Words have greater numbers.
END, ALONE = 0, 1


def number_words(parts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct hashes of all ``parts``, and each part as numbers of them; two more than their places."""
    words, numbers = np.unique(np.concatenate(parts), return_inverse=True)
    return words, np.split(numbers.astype(np.uint32) + np.uint32(2), np.cumsum([len(part) for part in parts])[:-1])


def renumber(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``keys`` with the marks as they are and every other number replaced by that in ``numbers``."""
    return np.concatenate([np.arange(2, dtype=np.uint32), numbers])[keys]


def equal_parts(keys: list[np.ndarray], weight: np.ndarray, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, a pointer to one suffix of every partition of equal ones, and the partition's weight.

    ``keys[d]`` holds every suffix's word at depth ``d``.  All partitions of a
    depth are split side by side, each at its own pivot; those that weigh less
    than ``least`` are abandoned.
    """
    order, sizes = np.arange(len(weight)), np.array([len(weight)] if len(weight) else [], np.int64)
    for column in keys:
        moving = [column[order], order] + [weight[order]] * (least > 1)
        done = []
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            if least > 1:
                enough = np.add.reduceat(moving[2], starts) >= least
                keep = np.repeat(enough, sizes)
                moving, sizes = [values[keep] for values in moving], sizes[enough]
                if not len(sizes):
                    break
                starts = np.cumsum(sizes) - sizes
            key = moving[0]
            first, middle, last = key[starts], key[starts + sizes // 2], key[starts + sizes - 1]
            pivot = np.repeat(np.maximum(np.minimum(first, middle), np.minimum(np.maximum(first, middle), last)), sizes)
            same, less = key == pivot, key < pivot
            equal = np.add.reduceat(same, starts, dtype=np.int64)
            done.append((moving[1][same], equal))
            # What is left of every partition, the smaller before the greater.
            rest = np.flatnonzero(~same)
            sizes = sizes - equal
            sizes = sizes[sizes > 0]
            if not len(sizes):
                break
            less = less[rest]
            starts = np.cumsum(sizes) - sizes
            smaller = np.add.reduceat(less, starts, dtype=np.int64)
            rank, before = np.cumsum(less), np.cumsum(smaller)
            place = np.where(less, rank - 1 + np.repeat(starts - before + smaller, sizes),
                             np.arange(len(rest)) - rank + np.repeat(before, sizes))
            source = np.empty_like(rest)
            source[place] = rest
            moving = [values[source] for values in moving]
            sizes = np.stack([smaller, sizes - smaller], 1).ravel()
            sizes = sizes[sizes > 0]
        order, sizes = (np.concatenate(parts) for parts in zip(*done)) if done else (order[:0], sizes[:0])
        starts = np.cumsum(sizes) - sizes
        total = np.add.reduceat(weight[order], starts) if len(sizes) else weight[:0]
        if least > 1:
            enough = total >= least
            order, sizes, total = order[np.repeat(enough, sizes)], sizes[enough], total[enough]
            starts = np.cumsum(sizes) - sizes
        yield order[starts], total


@dataclass
class Read:
    """The words of some texts (lang, text), each the start of a suffix; ``follows``: the next word is in the same piece."""

    lang: np.ndarray
    hashes: np.ndarray
    follows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: bytes


@dataclass
class Counted:
    """Distinct suffixes: their language, words by number (a row for each depth) and count; the words' hashes and texts."""

    lang: np.ndarray
    keys: np.ndarray
    count: np.ndarray
    words: np.ndarray
    texts: np.ndarray


def read_suffixes(batch: pa.RecordBatch, languages: dict[str, int]) -> Read:
    """The suffixes of one batch; ``languages`` numbers the languages met so far."""
    words = words_of(batch.column("text"), lower=True, outside=IS_OUTSIDE)
    coded = batch.column("lang").dictionary_encode()
    codes = np.array([languages.setdefault(lang, len(languages)) for lang in coded.dictionary.to_pylist()], np.uint32)
    text = words.text
    piece = np.cumsum(np.append(False, IS_STOP[words.data]), dtype=np.int32)[words.start]
    follows = np.zeros(len(text), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return Read(codes[coded.indices.to_numpy()[text]], words.hashes, follows, words.start, words.end, words.data.tobytes())


def count_suffixes(held: list[Read]) -> Counted:
    """Sort the suffixes of a few batches and count equal ones.

    Each language also has a suffix ``ALONE`` that counts all its words, and
    each word one that is followed by ``ALONE``.
    """
    lang, follows = np.concatenate([part.lang for part in held]), np.concatenate([part.follows for part in held])
    words, numbers = number_words([part.hashes for part in held])
    keys = [lang, np.concatenate(numbers)]
    for _ in range(1, LONGEST):
        following = np.full(len(lang), END, np.uint32)
        following[:-1] = np.where(follows[:-1], keys[-1][1:], END)
        keys.append(following)
    parts = list(equal_parts(keys, np.ones(len(lang), np.uint32)))
    (group, in_group), (alone, times), (longest, runs) = parts[0], parts[1], parts[-1]
    whole = keys[2][longest] != END
    longest, runs = longest[whole], runs[whole]
    added = np.full((LONGEST, len(group) + len(alone)), END, np.uint32)
    added[0, :len(group)], added[0, len(group):] = ALONE, keys[1][alone]
    added[1, len(group):] = ALONE
    # One occurrence of each word gives its text.
    at = np.empty(len(words), np.int64)
    at[keys[1] - np.uint32(2)] = np.arange(len(lang))
    texts, first = np.empty(len(words), object), 0
    for part in held:
        own = np.flatnonzero((at >= first) & (at < first + len(part.start)))
        places = at[own] - first
        texts[own] = [part.data[a:b] for a, b in zip(part.start[places].tolist(), part.end[places].tolist())]
        first += len(part.start)
    return Counted(np.concatenate([lang[group], lang[alone], lang[longest]]),
                   np.concatenate([added, np.stack([key[longest] for key in keys[1:]])], 1),
                   np.concatenate([in_group, times, runs]).astype(np.uint32), words, texts)


def code_type(words: np.ndarray) -> type:
    """The smallest type for the numbers of a row's words."""
    return np.uint16 if len(words) + 2 <= 65_536 else np.uint32


def send_suffixes(buckets: int):
    """A task's distinct suffixes, one row for each language and bucket of leading words.

    A row numbers its own words, so that a suffix takes few bytes.
    """
    def rows(names: list[str], found: list[Counted]) -> pa.RecordBatch:
        words, numbers = number_words([part.words for part in found])
        texts = np.full(len(words) + 2, b"", object)
        for part, own in zip(found, numbers):
            texts[own] = part.texts
        keys = np.concatenate([renumber(part.keys, own) for part, own in zip(found, numbers)], 1)
        lang, count = (np.concatenate([getattr(part, name) for part in found]) for name in ("lang", "count"))
        found.clear()
        leading = np.append(np.arange(2, dtype=np.uint64), words)
        place = lang * np.uint64(buckets) + mix(leading[keys[0]] + mix(leading)[keys[1]]) % np.uint64(buckets)
        place = place.astype(np.uint16 if len(names) * buckets <= 65_536 else np.uint64)  # Few places sort faster.
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order])) + 1
        out = {"lang": [], "bucket": [], "words": [], "codes": [], "counts": [], "texts": []}
        is_used, number = np.zeros(len(leading), bool), np.arange(len(leading), dtype=np.uint32)
        for own in np.split(order, starts) if len(order) else []:
            at, mine = int(place[own[0]]), keys[:, own]
            is_used[mine] = True
            used = np.flatnonzero(is_used[2:]) + 2
            is_used[mine] = False
            number[used] = np.arange(2, len(used) + 2)
            out["lang"].append(names[at // buckets])
            out["bucket"].append(at % buckets)
            out["words"].append(leading[used].tobytes())
            out["codes"].append(number[mine].astype(code_type(used)).tobytes())
            out["counts"].append(count[own].tobytes())
            out["texts"].append(b" ".join(texts[mine[0, mine[1] == ALONE]]))
        return pa.RecordBatch.from_pydict(out, pa.schema([
            ("lang", pa.string()), ("bucket", pa.int32()), *((name, pa.binary()) for name in list(out)[2:])]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, held, found = {}, [], []
        read = sent = 0
        for batch in chunks(batches):
            held.append(read_suffixes(batch, languages))
            read += len(held[-1].data)
            if read >= SORT_BYTES:
                found.append(count_suffixes(held))
                held, sent, read = [], sent + read, 0
            if sent >= SEND_BYTES:
                yield rows(list(languages), found)
                sent = 0
                pa.default_memory_pool().release_unused()
        if held:
            found.append(count_suffixes(held))
        if found:
            yield rows(list(languages), found)

    return send


def count_bucket(least: int):
    """The phrases of one bucket that occur ``least`` times, with the texts of single words."""
    def count(key: tuple, rows: pa.Table) -> pa.Table:
        sent = rows.select(["words", "codes", "counts", "texts"]).to_pylist()
        words, numbers = number_words([np.frombuffer(row["words"], np.uint64) for row in sent])
        keys = np.concatenate([renumber(np.frombuffer(row["codes"], code_type(own)).reshape(LONGEST, -1), own)
                               for row, own in zip(sent, numbers)], 1)
        counts = np.concatenate([np.frombuffer(row["counts"], np.uint32) for row in sent]).astype(np.int64)
        texts = [text for row in sent if row["texts"] for text in row["texts"].split(b" ")]
        hashes = np.append(np.arange(2, dtype=np.uint64), words).view(np.int64)
        is_alone = keys[1] == ALONE
        which = np.cumsum(is_alone) - 1
        found = []

        def add(at: np.ndarray, total: np.ndarray, size: int, named: bool = False) -> None:
            flat = hashes[keys[:size, at].T.ravel()]
            found.append(pa.table({
                "words": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(flat)), "n": total,
                "text": pa.array([texts[k].decode() for k in which[at]] if named else [None] * len(at), pa.string())}))

        for depth, (at, total) in enumerate(equal_parts(list(keys), counts, least), 1):
            if depth == 1:  # Other suffixes with this first word may be in other buckets.
                every = keys[0][at] == ALONE
                add(at[every], total[every], 0)
                continue
            if depth == 2:
                add(at[is_alone[at]], total[is_alone[at]], 1, named=True)
            run = (keys[depth - 1][at] != END) & ~is_alone[at]
            add(at[run], total[run], depth)
        found = pa.concat_tables(found)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    return count


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, words (their hashes), n and text of every run of up to ``LONGEST`` words that occurs ``least`` times.

    ``docs`` has text and lang; a null text is empty and a null lang is
    ``und``.  A run without words counts all words of its language.  Only
    single words have a text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    sent = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(
        send_suffixes(buckets), "lang string, bucket int, words binary, codes binary, counts binary, texts binary")
    return sent.groupBy("lang", "bucket").applyInArrow(
        count_bucket(least), "lang string, words array<long>, n long, text string")


def mine_phrases(docs: DataFrame, least: int = LEAST, covered_pct: int = COVERED_PCT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (text, lang): lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs ``a`` times is cut where its parts (``l`` and ``r``
    occurrences) make the lowest score, ``a * a / (l * r)`` in millionths.
    Texts are lower-cased (A-Z) and phrases never cross a stop or line end.
    Phrases inside a longer one with ``covered_pct`` percent of their
    occurrences are dropped.
    """
    counts = stage(count_phrases(docs, least), "phrases")
    phrases = counts.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size))))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a")
    longer = longer.groupBy("lang", "words").agg(F.max("a").alias("around"))
    phrases = phrases.join(longer, ["lang", "words"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_pct * F.col("a")))

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("words").alias(name), F.col("n").alias(count))

    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn(
        "rest", F.slice("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    # Decimals hold products of counts that pass 64 bits.
    wide = {name: F.col(name).cast("decimal(16,0)") for name in "alr"}
    cuts = cuts.withColumn("square", wide["a"] * wide["a"] * 1_000_000).withColumn("product", wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")

    # First within slices of a language, so that no task sorts all its phrases; ties stay until their texts decide.
    best = [F.col("score").desc(), F.col("a").desc()]
    for slices in (64, 1):
        group = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(slices))).orderBy(*best)
        scored = scored.withColumn("place", F.rank().over(group)).where(F.col("place") <= top).drop("place")
    scored = stage(scored, "best-phrases")
    texts = scored.select("lang", "words", F.posexplode("words").alias("at", "word")).join(
        counts.where(F.size("words") == 1).select("lang", F.col("words")[0].alias("word"), "text"), ["lang", "word"])
    texts = texts.groupBy("lang", "words").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "text")))["text"], " ").alias("phrase"))
    total = counts.where(F.size("words") == 0).select("lang", "n")
    ranked = scored.join(texts, ["lang", "words"]).join(total, "lang").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
