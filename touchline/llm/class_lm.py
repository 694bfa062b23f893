"""Class-based language model scores.

The probability of a word after another is the probability of its class after
the other's class, times the word's own share of its class (Brown et al.,
1992).  Every word of the learning texts has a class.  Exchange clustering of
the ``CORE_WORDS`` most frequent words, with all others as one entry, gives the
classes to begin with.  Then, in each of up to ``ROUNDS`` rounds, every word's
neighbours are counted by their classes, and the word takes the class whose
neighbours are most like its own, as long as the likelihood of the corpus rises.

Tasks hold the classes of up to ``TABLE_WORDS`` of the most frequent words, and
texts are stored as places in that table, so every round reads numbers.
Neighbours of which one is a rarer word find their classes by joins, so no task
holds the vocabulary.  Absolute discounting inside each class leaves room for unseen words.

Words are lower-cased (A-Z) runs of characters other than white space, and
every text closes with an end token; a null text has that token alone.  Rows
that share a doc_id are parts of one document, and a row without one is a
document of its own.  Without learning texts all words are unseen.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from touchline.llm.buckets import bucket_count, pack, unpack
from touchline.llm.language import add_up
from touchline.llm.words import chunks, mix, per_text, words_of
from touchline.session import stage

CORE_WORDS = 1000
TABLE_WORDS = 4_000_000  # up to 70 MB
BLOCK = 2_000_000  # words whose neighbours are counted at once
GROUP = 8192  # words whose classes are chosen at once
CLASSES = 64
SWEEPS = 5
ROUNDS = 3
SAME = 255  # marks words that keep their class
DISCOUNT = 0.75
SMOOTHING = 10.0
END = 0  # the end token as a word
#: A word is its hash without the lowest bits, which have room for a neighbour's side and class.
SLOTS = 2 * CLASSES


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each text closed by END, the word before each, and where each text begins."""
    w = words_of(column, lower=True)
    first = w.first + np.arange(len(w.first))
    words = np.full(first[-1], END)
    words[np.arange(len(w.hashes)) + w.text] = (w.hashes & ~np.uint64(SLOTS - 1)).view(np.int64)
    return words, np.append(END, words[:-1]), first


def cluster(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of the entries, by exchange clustering on their matrix of neighbour counts."""
    def f(x):
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    classes = min(classes, n)
    by_count = np.argsort(-pairs.sum(1), kind="stable")
    own = np.empty(n, int)
    own[by_count] = np.arange(n) % classes
    member = np.eye(classes)[own]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in by_count:
            old = own[word]
            after, before = np.bincount(own, pairs[word], classes), np.bincount(own, pairs[:, word], classes)
            self_pairs = pairs[word, word]
            after[old] -= self_pairs
            before[old] -= self_pairs
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= self_pairs
            base, rows, columns = f(joint), joint.sum(1) + before, joint.sum(0) + after
            diagonal = np.arange(classes)
            right, left = f(joint + after) - base, f(joint + before[:, None]) - base
            gain = (right.sum(1) - right[diagonal, diagonal] + left.sum(0) - left[diagonal, diagonal]
                    + f(joint[diagonal, diagonal] + after + before + self_pairs) - base[diagonal, diagonal]
                    - f(rows + after.sum() + self_pairs) + f(rows) - f(columns + before.sum() + self_pairs) + f(columns))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += self_pairs
            own[word] = new
            moved += new != old
        if moved * 100 < n:
            break
    return own


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix((keys & -SLOTS).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """word and n: how often each word is in ``texts``, added up within each task first."""
    buckets = bucket_count(texts.sparkSession)

    def count(batches):
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chunks(batches):
            found, n = np.unique(tokens_of(batch.column("text"))[0], return_counts=True)
            keys, counts = add_up(np.append(keys, found), np.append(counts, n))
        yield pack(_bucket(keys, buckets), {"key": keys, "n": counts})

    def total(rows: pa.Table) -> pa.Table:
        words, n = add_up(*unpack(rows, "key", "n"))
        return pa.table({"word": words, "n": n})

    return texts.mapInArrow(count, "bucket long, key array<long>, n array<long>").groupBy("bucket").applyInArrow(
        total, "word long, n long")


def places_in(held: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where ``words`` are in ``held``, which is in order; -1 for those that are not."""
    if not len(held):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(held, words), len(held) - 1)
    return np.where(held[at] == words, at, -1)


@dataclass(frozen=True)
class Table:
    """Words in order, with their counts and classes."""

    words: Broadcast  # sent to every executor once, for all stages
    counts: np.ndarray
    own: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where ``words`` are in the table; -1 for those that are not here."""
        return places_in(self.words.value, words)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes and counts of ``words``; -1 and 0 for those that are not here."""
        at = self.places(words)
        if not len(self.counts):
            return at, np.zeros(len(words), np.int64)
        return np.where(at >= 0, self.own[at].astype(np.int64), -1), np.where(at >= 0, self.counts[at].astype(np.int64), 0)


@dataclass(frozen=True)
class ClassModel:
    """Classes of all words, how often class follows class, and how many words each class has."""

    table: Table
    others: DataFrame | None  # word, n and class of the words outside the table
    joint: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.joint.sum())


def neighbours(batches, end: int):
    """Places of words and of the words before them, from rows of texts as places; ``end`` is that of END."""
    for batch in batches:
        places = batch.column("places").flatten().to_numpy()
        for low in range(0, len(places), BLOCK):
            yield places[low:low + BLOCK], np.append(places[low - 1] if low else end, places[low:low + BLOCK - 1])[:len(places) - low]


def with_classes(pairs: DataFrame, table: Table, others: DataFrame) -> DataFrame:
    """``pairs`` (a, b and others) with classes and counts of both words; class -1 for unseen ones."""
    def look_up(batches):
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for end in ("a", "b"):
                words = batch.column(end).to_numpy()
                own, n = table.find(words)
                # Words of the table get odd keys, which match nothing and spread over all tasks.
                key = np.where(own >= 0, mix(np.arange(len(words)).astype(np.uint64)).view(np.int64) | 1, words)
                columns |= {f"key_{end}": pa.array(key), f"class_{end}": pa.array(own), f"n_{end}": pa.array(n)}
            yield pa.RecordBatch.from_pydict(columns)

    names = [f"{name}_{end}" for end in ("a", "b") for name in ("key", "class", "n")]
    out = pairs.mapInArrow(look_up, pairs.select("*", *(F.lit(0).cast("long").alias(c) for c in names)).schema)
    for end in ("a", "b"):
        found = others.select(F.col("word").alias(f"key_{end}"), F.col("class").alias("own"), F.col("n").alias("uses"))
        out = out.join(found, f"key_{end}", "left").withColumns({
            f"class_{end}": F.coalesce("own", f"class_{end}"), f"n_{end}": F.coalesce("uses", f"n_{end}")}).drop("own", "uses")
    return out


def fit_classes(docs: DataFrame, core_words: int = CORE_WORDS, classes: int = CLASSES,
                table_words: int = TABLE_WORDS) -> ClassModel:
    """Learn from all rows of ``docs`` (text)."""
    texts, context = docs.select("text"), docs.sparkSession.sparkContext
    counted = stage(count_words(texts), "words")
    # Different counts are few: their sum is at most that of the tokens.
    by_count = counted.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    up_to = np.cumsum(by_count.column("words").to_numpy())
    some_rarer = len(up_to) > 0 and int(up_to[-1]) > table_words
    fitting = int(np.searchsorted(up_to, table_words, "right"))
    least = int(by_count.column("n")[fitting].as_py()) + 1 if some_rarer else 0
    rarer = F.expr(f"n < {least} and word != {END}")

    words, n = _in_order(counted.where(~rarer))
    sent_words = context.broadcast(words)
    end = int(np.searchsorted(words, END))
    # Entries are END, all words outside the core, and the core.  Enough words for it have these counts.
    counts = by_count.column("n")
    some = n >= (counts[min(int(np.searchsorted(up_to, core_words + 1)), len(counts) - 1)].as_py() if len(counts) else 0)
    frequent = np.flatnonzero(some & (words != END))
    core = np.sort(frequent[np.lexsort((words[frequent], -n[frequent].astype(np.int64)))][:core_words])
    entries = np.ones(len(words) + 1, np.int16)
    entries[core] = np.arange(len(core)) + 2
    entries[end] = 0 if len(words) else 1
    # From here on only tasks need the words themselves.
    del words, some, frequent

    def place(batches):
        for batch in chunks(batches):
            found, _, first = tokens_of(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"places": pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.array(places_in(sent_words.value, found).astype(np.int32)))})

    placed = stage(texts.mapInArrow(place, "places array<int>"), "places")

    def matrix(of: np.ndarray, size: int) -> np.ndarray:
        """Counts of neighbours by what ``of`` holds for their places, below ``size``.

        Its last entry is for words outside the table; pairs with ``size`` itself are left out.
        """
        sent = context.broadcast(of)

        def count(batches):
            sums, of = np.zeros(size * size, np.int64), sent.value
            for after, before in neighbours(batches, end):
                first, second = of[before].astype(np.int64), of[after].astype(np.int64)
                both = (first < size) & (second < size)
                sums += np.bincount(first[both] * size + second[both], minlength=size * size)
            pair = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": sums[pair]})

        # At most size squared rows come back, whatever the corpus holds.
        found = placed.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        sent.destroy()
        out = np.zeros(size * size)
        out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
        return out.reshape(size, size)

    pairs = matrix(entries, len(core) + 2)
    own = cluster(pairs, min(classes, CLASSES))
    member = np.eye(classes)[own]
    joint = member.T @ pairs @ member
    table = Table(sent_words, n, own.astype(np.uint8)[entries[:-1]])
    others = linked = None
    if some_rarer:
        others = counted.where(rarer).withColumn("class", F.lit(int(own[1])).cast("long"))

        def with_rarer(batches):
            for batch in chunks(batches):
                found, before, _ = tokens_of(batch.column("text"))
                rare = table.places(found) < 0
                use = rare | np.append(False, rare[:-1])
                yield pa.RecordBatch.from_pydict({"a": before[use], "b": found[use]})

        open_pairs = stage(texts.mapInArrow(with_rarer, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("n")), "rare-pairs")

        def link(table: Table, others: DataFrame) -> DataFrame:
            found = with_classes(open_pairs.withColumnRenamed("n", "uses_here"), table, others)
            return stage(found.select("a", "b", "class_a", "class_b", "uses_here"), "linked-pairs")

        linked = link(table, others)

    for _ in range(ROUNDS):
        fit = _likeness(joint)
        new_table = replace(table, own=_choose(placed, table, linked, fit, end))
        new_others = stage(_choose_others(linked, table, fit), "classes") if some_rarer else None
        new = matrix(np.append(new_table.own, np.uint8(classes)), classes)
        if some_rarer:
            linked = link(new_table, new_others)
            for a, b, uses in linked.groupBy("class_a", "class_b").agg(F.sum("uses_here")).collect():
                new[a, b] += uses
        if _likelihood(new) <= _likelihood(joint):
            break
        table, others, joint = new_table, new_others, new
    sizes = np.bincount(table.own, minlength=classes)
    if some_rarer:
        for own_class, count in others.groupBy("class").count().collect():
            sizes[own_class] += count
    return ClassModel(table, others, joint, sizes)


def _in_order(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words in order, and their counts as the smallest type that holds them."""
    held = counted.toArrow()
    words, n = (held.column(i).to_numpy() for i in range(2))
    del held
    n = n.astype(np.min_scalar_type(n.max(initial=0)))
    order = np.argsort(words)
    return words[order], n[order]


def _likelihood(joint: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for sign, x in ((1, joint), (-1, joint.sum(0)), (-1, joint.sum(1))))


def _likeness(joint: np.ndarray) -> np.ndarray:
    """For every side and class of a neighbour, how much it speaks for each class of the word itself."""
    classes = len(joint)
    expected = np.outer(joint.sum(1), joint.sum(0)) / max(joint.sum(), 1)
    likeness = np.log((joint + 0.1 * expected + 1e-9) / (1.1 * expected + 1e-9))
    fit = np.zeros((SLOTS, classes))
    fit[:classes], fit[CLASSES:CLASSES + classes] = likeness, likeness.T
    return fit


def _choose(placed: DataFrame, table: Table, linked: DataFrame | None, fit: np.ndarray, end: int) -> np.ndarray:
    """For every word of the table, the class whose neighbours are most like the word's own.

    ``linked`` has the neighbours of which one is outside the table, with their classes.
    """
    sent = placed.sparkSession.sparkContext.broadcast(table.own)

    def counts(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pack(keys // (SLOTS * GROUP), {"key": keys.astype(np.int32), "n": n.astype(np.int32)})

    def count(batches):
        own = sent.value
        for after, before in neighbours(batches, end):
            both = (after >= 0) & (before >= 0)
            after, before = after[both], before[both]
            keys = np.append(after * SLOTS + own[before], before * SLOTS + (own[after] + CLASSES))
            yield counts(*np.unique(keys, return_counts=True))

    def count_linked(batches):
        for batch in batches:
            a, b, own_a, own_b, n = (batch.column(c).to_numpy() for c in ("a", "b", "class_a", "class_b", "uses_here"))
            keys = np.append(table.places(b) * SLOTS + own_a, table.places(a) * SLOTS + CLASSES + own_b)
            yield counts(*add_up(keys[keys >= 0], np.append(n, n)[keys >= 0]))

    def best(rows: pa.Table) -> pa.Table:
        keys, n = unpack(rows, "key", "n")
        low = int(keys[0]) // (SLOTS * GROUP) * GROUP
        by_slot = np.bincount(keys - low * SLOTS, n, GROUP * SLOTS).reshape(GROUP, SLOTS)
        here, own = np.flatnonzero(by_slot.any(1)), np.full(GROUP, SAME, np.uint8)
        own[here] = (by_slot[here] @ fit).argmax(1)
        return pa.table({"low": [low], "own": [own.tobytes()]})

    rows = placed.mapInArrow(count, "bucket long, key array<int>, n array<int>")
    if linked is not None:
        rows = rows.unionByName(linked.mapInArrow(count_linked, rows.schema))
    # One byte per word comes back.
    chosen = rows.groupBy("bucket").applyInArrow(best, "low long, own binary").toArrow()
    sent.destroy()
    own = table.own.copy()
    for low, group in zip(chosen.column("low").to_pylist(), chosen.column("own").to_pylist()):
        part = own[low:low + GROUP]
        new = np.frombuffer(group, np.uint8)[:len(part)]
        np.copyto(part, new, where=new != SAME)
    return own


def _choose_others(linked: DataFrame, table: Table, fit: np.ndarray) -> DataFrame:
    """word, n and class, chosen in the same way, for every word outside the table."""
    buckets = bucket_count(linked.sparkSession)

    def send(batches):
        for batch in batches:
            a, b, own_a, own_b, n = (batch.column(c).to_numpy() for c in ("a", "b", "class_a", "class_b", "uses_here"))
            rare = np.append(table.places(b), table.places(a)) < 0
            keys, n = add_up(np.append(b | own_a, a | (CLASSES + own_b))[rare], np.append(n, n)[rare])
            yield pack(_bucket(keys, buckets), {"key": keys, "n": n})

    def best(rows: pa.Table) -> pa.Table:
        keys, n = add_up(*unpack(rows, "key", "n"))
        words, which = np.unique(keys & -SLOTS, return_inverse=True)
        slot, own, counts = keys & (SLOTS - 1), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for low in range(0, len(words), 4096):
            high = min(low + 4096, len(words))
            part = slice(*np.searchsorted(which, (low, high)))
            by_slot = np.bincount((which[part] - low) * SLOTS + slot[part], n[part], (high - low) * SLOTS).reshape(-1, SLOTS)
            own[low:high] = (by_slot @ fit).argmax(1)
            counts[low:high] = by_slot[:, :CLASSES].sum(1)  # every word has one word before it
        return pa.table({"word": words, "n": counts, "class": own})

    return linked.mapInArrow(send, "bucket long, key array<long>, n array<long>").groupBy("bucket").applyInArrow(
        best, "word long, n long, class long")


SUMS = "n_tokens long, n_known long, log_counts double, score double"


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): token counts, and base-10 log-probabilities.

    ``base_score`` is the text's probability under add-half unigram counts,
    ``score`` under the class model.
    """
    joint, table, some_rarer = model.joint, model.table, model.others is not None
    in_class = joint.sum(0)
    overall = (in_class + 0.5) / (in_class + 0.5).sum()
    # The last row is for what follows an unseen word, the last column for unseen words.
    joint = np.vstack([joint, np.zeros(len(joint))])
    following = (joint + SMOOTHING * overall) / (joint.sum(1, keepdims=True) + SMOOTHING)
    # What is left for unseen words is shared by as many as there are known ones.
    unseen = following @ (DISCOUNT * model.sizes / np.maximum(in_class, 1)) / max(model.sizes.sum(), 1)
    log_next = np.log10(np.column_stack([following / np.maximum(in_class, 1), np.where(unseen > 0, unseen, 1)]))

    def log_probability(own_before, own, n):
        return log_next[own_before, own] + np.where(n > 0, np.log10(np.maximum(n - DISCOUNT, 0.1)), 0)

    def score(batches):
        for batch in chunks(batches):
            words, before, first = tokens_of(batch.column("text"))
            own, n = table.find(words)
            own_before = np.append(table.find(np.array([END]))[0], own[:-1])
            # Without rarer words, those outside the table are unseen.
            done = (own >= 0) & (own_before >= 0) | (not some_rarer)
            left = np.append(0, np.cumsum(~done))[first].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": np.diff(first),
                "n_known": per_text(done & (n > 0), first), "log_counts": per_text(np.where(done, np.log10(n + 0.5), 0.0), first),
                "score": per_text(np.where(done, log_probability(own_before, own, n), 0.0), first),
                "a": pa.ListArray.from_arrays(pa.array(left), pa.array(before[~done])),
                "b": pa.ListArray.from_arrays(pa.array(left), pa.array(words[~done]))})

    sums = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        score, f"row long, doc_id long, {SUMS}, a array<long>, b array<long>")
    if some_rarer:
        def score_pairs(batches):
            for batch in batches:
                own_before, own, n = (batch.column(c).to_numpy() for c in ("class_a", "class_b", "n_b"))
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": np.zeros(len(n), np.int64),
                    "n_known": (n > 0).astype(np.int64), "log_counts": np.log10(n + 0.5), "score": log_probability(own_before, own, n)})

        sums = stage(sums, "lm-sums")  # row numbers stay as they are
        pairs = sums.select("row", "doc_id", F.explode(F.arrays_zip("a", "b")).alias("pair")).select("row", "doc_id", "pair.a", "pair.b")
        sums = sums.drop("a", "b").unionByName(
            with_classes(pairs, table, model.others).mapInArrow(score_pairs, f"row long, doc_id long, {SUMS}"))
    part = F.when(F.col("doc_id").isNull(), F.col("row")).alias("part")
    sums = sums.groupBy("doc_id", part).agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "score")))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.sizes.sum() + 1)))).alias("base_score"),
        "score")
