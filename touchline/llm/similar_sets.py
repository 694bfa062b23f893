"""Near-duplicate documents by a prefix-tree join of word n-gram sets.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Sets are put in one global order, so linked sets
share a shingle early on: within the first fifth of each (prefix filtering).
Sets that meet there are stored in a trie, and a set that walks the trie
compares the parts they have in common once; subtrees too short to reach the
similarity are not entered.

Skew: equal sets are one node from the start.  The most frequent shingles come
last in the order, so passages that many documents quote do not bring them
together.  Where more than ``CROWD`` sets meet at a shingle, each is compared
with one of them first; later only sets that are still in different components
are compared with each other.

Before any set is sent anywhere, sketches rule pairs out: each shingle flips one
bit, so sets differ by at least as many shingles as their sketches by bits.  A
sketch has about as many bits as its set has shingles, as one much shorter
tells nothing about a long text, and ``SKETCH`` bits at least.

Texts without words have no set and no links; a text of one to four words has
its whole word sequence as only shingle.  Rows that share a doc_id are each
linked by their own text.  Words are split at white space, with A-Z in lower
case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from touchline.llm.buckets import bucket_count, pack, unpack
from touchline.llm.components import components
from touchline.llm.words import chunks, mix, words_of
from touchline.session import stage

SIZE = 5
SKETCH = 1024
CROWD = 8
#: So many members of a crowd are compared with all others before those still apart are compared pairwise.
CENTERS = 2
#: So many of the most frequent shingles are put last in the order.
FREQUENT = 50_000
#: Sets in one trie.
BLOCK = 256
#: Up to so many documents are picked by broadcasting their ids.
BROADCAST_ROWS = 500_000
NONE = np.uint64(0)


class Sets:
    """The shingle sets of a batch, each sorted; ``first`` has the index of each set's first shingle."""

    def __init__(self, column: pa.Array, frequent: np.ndarray | None = None):
        w = words_of(column, lower=True)
        gram, where = w.ngrams(SIZE)
        text = w.text[where]
        for size in range(1, SIZE):
            short = np.flatnonzero(w.counts == size)
            whole = mix(short.astype(np.uint64) * NONE + np.uint64(size))
            for k in range(size):
                whole = mix(whole + w.hashes[w.first[short] + k])
            gram, text = np.append(gram, whole), np.append(text, short)
        order = np.argsort(gram)
        gram, text = gram[order], text[order]
        late = np.isin(gram, frequent) if frequent is not None else np.zeros(len(gram), bool)
        # A stable sort by text, then lateness; it is fast for narrow integers.
        order = np.argsort((2 * text + late).astype(np.uint16 if len(column) < 1 << 15 else np.int64), kind="stable")
        gram, text, late = gram[order], text[order], late[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1]))[:len(gram)]
        self.gram, self.text, self.late = gram[new], text[new], late[new]
        self.sizes = np.bincount(self.text, minlength=len(column))
        self.first = np.append(0, np.cumsum(self.sizes))
        total = np.append(NONE, np.cumsum(mix(self.gram)))
        self.digest = mix(total[self.first[1:]] - total[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

        self.place = np.arange(len(self.gram)) - self.first[self.text]

    def early(self) -> np.ndarray:
        """The shingles that can be the first one shared with a similar set."""
        size = self.sizes[self.text]
        return np.flatnonzero(10 * (size - self.place) >= 8 * size)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, and size, digest and sketch of every document's set; the digest is null for an empty set."""
    def measure(batches):
        for batch in chunks(batches):
            sets = Sets(batch.column("text"))
            bits = 1 << np.ceil(np.log2(np.maximum(sets.sizes, SKETCH))).astype(np.int64)
            start = np.append(0, np.cumsum(bits // 64))
            sketch = np.zeros(start[-1], np.uint64)
            bit = sets.gram % bits[sets.text].astype(np.uint64)
            np.bitwise_xor.at(sketch, start[sets.text] + (bit >> np.uint64(6)).astype(np.int64),
                              np.uint64(1) << (bit & np.uint64(63)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "size": sets.sizes, "digest": pa.array(sets.digest, mask=sets.sizes == 0),
                "sketch": pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(sketch.view(np.int64)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, size long, digest long, sketch array<long>")


def may_be_similar(x: str, y: str) -> Column:
    """Whether sizes and sketches of the rows ``x`` and ``y`` allow a similarity of 0.8."""
    length = F.least(F.size(f"{x}.sketch"), F.size(f"{y}.sketch"))

    def folded(sketch: str) -> Column:
        """The sketch at the other one's length; similar sets have sketches of equal or double length."""
        halves = F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length)
        return F.when(F.size(sketch) == length, F.col(sketch)).otherwise(F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q)))

    differing = F.aggregate(F.zip_with(folded(f"{x}.sketch"), folded(f"{y}.sketch"), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                            F.lit(0), lambda total, n: total + n)
    one, other = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (5 * F.least(one, other) >= 4 * F.greatest(one, other)) & (9 * differing <= one + other)


def plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow a similarity of 0.8."""
    x, y = (nodes.select(F.col("digest").alias(end), F.struct("size", "sketch").alias(f"at_{end}")) for end in ("a", "b"))
    return pairs.join(x, "a").join(y, "b").where(may_be_similar("at_a", "at_b")).select(*pairs.columns)


def frequent_shingles(docs: DataFrame, most: int = FREQUENT) -> dict[int, int]:
    """The shingles most often in the first fifth of a set, and for each one set that holds it.

    Counts are made per input partition, whose size Spark bounds.
    """
    def count(batches):
        found = []
        for batch in chunks(batches):
            sets = Sets(batch.column("text"))
            use = sets.early()
            found.append((sets.gram[use], sets.digest[sets.text[use]]))
        grams, holders = (np.concatenate(part) for part in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *found))
        order = np.argsort(grams, kind="stable")
        grams, holders = grams[order], holders[order]
        start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        grams, counts, holders = grams[start], np.diff(np.append(start, len(grams))), holders[start]
        top = np.argsort(-counts, kind="stable")[:most]
        top = top[counts[top] > 1]
        yield pa.RecordBatch.from_pydict({"gram": grams[top].view(np.int64), "n": counts[top], "holder": holders[top]})

    top = (docs.select("text").mapInArrow(count, "gram long, n long, holder long").groupBy("gram")
           .agg(F.sum("n").alias("n"), F.min("holder").alias("holder")).orderBy(F.desc("n"), "gram").limit(most)).toArrow()
    return dict(zip(top.column("gram").to_pylist(), top.column("holder").to_pylist()))


def meetings(docs: DataFrame, frequent: dict[int, int]) -> DataFrame:
    """Sets that share a shingle of their prefixes: pairs (a, b), and members (a) of crowds with shingle, place and size."""
    buckets = bucket_count(docs.sparkSession)
    common = np.array(sorted(frequent), np.int64)
    holder = np.array([frequent[g] for g in sorted(frequent)], np.int64)
    common = common.view(np.uint64)
    order = np.argsort(common)
    common, holder = common[order], holder[order]

    def send(batches):
        seen = np.zeros(0, np.int64)
        for batch in chunks(batches):
            sets = Sets(batch.column("text"), common)
            fresh = np.zeros(batch.num_rows, bool)
            fresh[np.unique(sets.digest, return_index=True)[1]] = True
            fresh &= ~np.isin(sets.digest, seen)
            seen = np.append(seen, sets.digest[fresh])
            use = sets.early()
            use = use[fresh[sets.text[use]]]
            gram, node, late = sets.gram[use], sets.digest[sets.text[use]], sets.late[use]
            center = np.zeros(len(use), np.int64)
            center[late] = holder[np.searchsorted(common, gram[late])]
            # Sets with a frequent shingle need not meet in one place: its holder is known.
            home = np.where(late, mix(node.view(np.uint64)), gram) % np.uint64(buckets)
            yield pack(home.astype(np.int64), {"gram": gram.view(np.int64), "node": node, "place": sets.place[use].astype(np.int32),
                                               "size": sets.sizes[sets.text[use]].astype(np.int32), "late": late.astype(np.int32), "center": center})

    def meet(rows: pa.Table) -> pa.Table:
        columns = unpack(rows, "gram", "node", "place", "size", "late", "center")
        order = np.lexsort((columns[1], columns[0]))
        gram, node, place, size, late, center = (c[order] for c in columns)
        new = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))[:len(gram)]
        gram, node, place, size, late, center = (c[new] for c in (gram, node, place, size, late, center))
        start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
        count = np.diff(np.append(start, len(gram)))
        center = np.where(late > 0, center, np.repeat(node[start], count))
        crowded = (late > 0) | (np.repeat(count, count) > CROWD)
        pairs = [np.stack([center, node], 1)[crowded]]
        for step in range(1, CROWD):  # sets ``step`` places apart in groups that are no crowd
            i = np.flatnonzero((gram[step:] == gram[:-step]) & ~crowded[step:])
            left = np.minimum(size[i] - place[i], size[i + step] - place[i + step])
            i = i[9 * left >= 4 * (size[i] + size[i + step])]
            pairs.append(np.stack([node[i], node[i + step]], 1))
        pairs = np.concatenate(pairs)
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1), axis=0)
        crowd = np.flatnonzero(crowded)
        none, zero = np.full(len(pairs), True), np.zeros(len(pairs), np.int64)
        return pa.table({
            "a": np.append(pairs[:, 0], node[crowd]),
            "b": pa.array(np.append(pairs[:, 1], node[crowd]), mask=np.append(~none, np.full(len(crowd), True))),
            "gram": pa.array(np.append(zero, gram[crowd]), mask=np.append(none, np.full(len(crowd), False))),
            "left": np.append(zero, (size - place)[crowd]), "size": np.append(zero, size[crowd])})

    sent = docs.select("text").mapInArrow(send, "bucket long, gram array<long>, node array<long>, place array<int>, "
                                                "size array<int>, late array<int>, center array<long>")
    return sent.groupBy("bucket").applyInArrow(meet, "a long, b long, gram long, left long, size long")


def shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two sorted sets have in common."""
    if not len(x) or not len(y):
        return 0
    at = np.searchsorted(y, x)
    return int((y[np.minimum(at, len(y) - 1)] == x).sum())


def trie_matches(probe: np.ndarray, sets: dict[int, np.ndarray]) -> list[int]:
    """The keys of ``sets`` at least 0.8 similar to ``probe``; all are sorted.

    In lexicographic order the sets are the leaves of their trie, and every
    subtree is a range of them: those that agree up to some depth.
    """
    keys = sorted(sets, key=lambda key: sets[key].astype(">u8").tobytes())
    leaves, sizes = [sets[key] for key in keys], np.array([len(sets[key]) for key in keys])
    found, size = [], len(probe)
    waiting = [(0, len(keys), 0, 0, 0)]  # a range of leaves, its depth, the place reached in the probe, shared so far
    while waiting:
        low, high, depth, at, common = waiting.pop()
        if low == high or 9 * (common + min(size - at, sizes[low:high].max() - depth)) < 4 * (size + sizes[low:high].min()):
            continue
        first, last = leaves[low], leaves[high - 1]
        end = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:end] != last[depth:end])
        end = depth + int(differs[0]) if len(differs) else end
        if end > depth:
            common += shared(first[depth:end], probe[at:])
            at = int(np.searchsorted(probe, first[end - 1], "right"))
        while low < high and sizes[low] == end:
            if 9 * common >= 4 * (size + end):
                found.append(keys[low])
            low += 1
        following = np.array([leaf[end] for leaf in leaves[low:high]], np.uint64)
        cuts = low + np.flatnonzero(following[1:] != following[:-1]) + 1
        waiting += [(i, j, end, at, common) for i, j in zip([low, *cuts], [*cuts, high])]
    return found


def similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar."""
    pairs = stage(pairs.distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    chosen = stage(nodes.join(ends, "digest").select("id"), "chosen")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)

    def sets_of(batches):
        for batch in chunks(batches):
            sets = Sets(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"node": sets.digest, "grams": pa.ListArray.from_arrays(
                pa.array(sets.first, pa.int32()), pa.array(sets.gram.view(np.int64)))})

    sets = stage(docs.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("id")), "left_semi").select("text")
                 .mapInArrow(sets_of, "node long, grams array<long>"), "sets")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), "blocks").alias("block"), "b")
    probes = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("a").alias("b"))

    def walk(rows: pa.Table) -> pa.Table:
        a = rows.column("a")[0].as_py()
        grams = {b: np.sort(g.values.to_numpy().view(np.uint64))
                 for b, g in zip(rows.column("b").to_pylist(), rows.column("grams"))}
        found = trie_matches(grams.pop(a), grams)
        return pa.table({"a": pa.array([a] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})

    return (members.unionByName(probes).join(sets, F.col("b") == F.col("node")).select("a", "block", "b", "grams")
            .groupBy("a", "block").applyInArrow(walk, "a long, b long"))


def still_apart(crowds: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of crowds whose sets are in several components, with their roots."""
    rooted = crowds.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stage(rooted.join(several.select("gram"), "gram"), "crowds")


def link_similar(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest doc_id reachable by links."""
    described = stage(describe(docs), "shingle-sets")
    met = stage(meetings(docs, frequent_shingles(docs)), "meetings")
    nodes = stage(described.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "nodes")
    pairs = stage(plausible(met.where("b is not null").groupBy("a", "b").agg(F.count("*").alias("n")), nodes), "pairs")
    # The partner met most often joins each set to its component; other pairs matter only where sets are still apart.
    roots = components(similar(pairs.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b"), docs, nodes))

    crowds = met.where("b is null").select("gram", F.col("a").alias("node"), "left")
    for turn in range(CENTERS):
        # Another member of each crowd in the middle joins those that the ones before were not similar to.
        apart = still_apart(crowds, roots)
        center = apart.groupBy("gram").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("b"))
        near = apart.join(center, "gram").where("node != b").select(F.col("node").alias("a"), "b").distinct()
        roots = components(roots.toDF("a", "b").unionByName(similar(plausible(near, nodes), docs, nodes)))

    apart = still_apart(crowds, roots).join(nodes.select(F.col("digest").alias("node"), "size", "sketch"), "node")
    close = F.expr("x.gram = y.gram and x.root < y.root and 9 * least(x.left, y.left) >= 4 * (x.size + y.size)")
    missed = apart.alias("x").join(apart.alias("y"), close & may_be_similar("x", "y")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    for end in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    open_pairs = pairs.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")
    roots = components(roots.toDF("a", "b").unionByName(similar(missed.union(open_pairs), docs, nodes)))

    rooted = described.join(roots, F.col("digest") == F.col("node"), "left").select(
        "doc_id", "size", F.coalesce("root", "digest").alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
