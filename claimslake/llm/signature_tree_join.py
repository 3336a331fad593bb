"""Exact similarity join on word n-grams with signature trees.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Texts with equal sets count as one.  MinHash keys bring
similar sets together: a linked pair shares none of the keys with a chance
below one in a billion, whatever else the corpus holds.  Links then come in
two steps, both decided on the full sets:

1.  In each key group one member stands in the centre and is compared with all
    others, then with one member of each component that is still apart.  This
    joins large groups of near copies at a cost that grows with their size.
2.  Where a key group still spans several components, its sets form a tree.  A
    node holds the OR of its sets' token bitmaps and their range of sizes, so
    two nodes are skipped when no pair below them can overlap enough.  Single
    sets also have a parity bitmap: two of these differ in no more bits than the
    sets do in tokens, which rules out most near misses before the full check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.components import connected_components
from claimslake.llm.text import BASE, LOWER, SpanHasher, mix, ngram_hashes, text_chunks, word_spans
from claimslake.session import stored

KEYS = 24
#: Rounds of comparing each component of a key group with one member of another, before trees take over.
STAR_ROUNDS = 2
HASHES_PER_KEY = 3
BITMAP_BYTES = 128
LEAF = 16
#: Pairs of nodes whose bitmaps are compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 17
#: Larger key groups are compared block by block, each pair of blocks in a task of its own.
BLOCK = 20_000

_FACTORS = np.random.default_rng(5).integers(1, 2**63, KEYS * HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, ASCII case ignored.

    A text with fewer than ``words`` words has one shingle, all its words.
    """
    low = LOWER[data]
    starts, ends, doc = word_spans(low, bounds)
    each = SpanHasher(low)(starts, ends)
    first = np.searchsorted(doc, np.arange(len(bounds)))
    grams, at = ngram_hashes(each, doc, words)
    limits = np.searchsorted(at, first)
    sets = [np.unique(grams[a:b]) for a, b in zip(limits[:-1], limits[1:])]
    for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words)):
        own = each[first[i]:first[i + 1]]
        sets[i] = ngram_hashes(own, np.zeros(len(own), np.int64), len(own))[0] ^ np.uint64(len(own))
    return sets


def _min_hashes(tokens: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(tokens), 4096):
        np.minimum(least, (tokens[i:i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return least


def _bitmaps(tokens: np.ndarray) -> tuple[bytes, bytes]:
    """Which bits the tokens fall on, and which they fall on an odd number of times."""
    hits = np.bincount((tokens % np.uint64(BITMAP_BYTES * 8)).astype(np.int64), minlength=BITMAP_BYTES * 8)
    return np.packbits(hits > 0).tobytes(), np.packbits(hits % 2 == 1).tobytes()


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column(1)):
                sets = shingle_sets(data, bounds, words)
                full = [len(s) > 0 for s in sets]
                least = np.stack([_min_hashes(s) for s in sets]).reshape(-1, KEYS, HASHES_PER_KEY)
                keys = np.arange(KEYS, dtype=np.uint64)
                for i in range(HASHES_PER_KEY):
                    keys = mix(keys * np.uint64(BASE) + least[:, :, i])
                node = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if f else None for s, f in zip(sets, full)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(node, pa.int64()), pa.array([k if f else None for k, f in zip(keys.astype(np.int64), full)],
                                                          pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "keys"])
    return describe


def _full_sets(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column(0)):
                sets = [s for s in shingle_sets(data, bounds, words) if len(s)]
                bitmaps = [_bitmaps(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array([b[i] for b in bitmaps], pa.binary()) for i in (0, 1))],
                    names=["node", "tokens", "n_shingles", "bitmap", "parity"])
    return read


def _may_reach(size_a: np.ndarray, size_b: np.ndarray, odd_a: np.ndarray, odd_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sizes and parity bitmaps can be similar enough.

    The bitmaps differ in at most as many bits as there are tokens that only one set has.
    """
    apart = np.bitwise_count(odd_a ^ odd_b).sum(axis=1, dtype=np.int64)
    apart = np.maximum(apart, np.abs(size_a - size_b))
    return 100 * (size_a + size_b - apart) >= percent * (size_a + size_b + apart)


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that sizes and parity bitmaps don't rule out; full sets are much larger to move."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, BITMAP_BYTES // 8) for c in (4, 5)]
            keep = _may_reach(batch.column(2).to_numpy(), batch.column(3).to_numpy(), *odd, percent)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    named = lambda side: sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "n_a", "n_b", "parity_a", "parity_b") \
        .mapInArrow(check, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int(np.count_nonzero(y[at] == x))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    named = lambda side: sets.select(F.col("node").alias(side), F.col("tokens").alias(f"tokens_{side}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "tokens_a", "tokens_b") \
        .mapInArrow(check, "a long, b long")


class SignatureTree:
    """Binary tree over sets; level 0 has the leaves, ``LEAF`` sets each.

    Sets of large groups stand together, so that pairs within a group go early; the others stand in order of size.
    """

    def __init__(self, bitmaps: np.ndarray, parities: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
        self.order = np.lexsort((sizes, np.where(members[group] > LEAF, group, len(members))))
        self.bits, self.parities = bitmaps[self.order], parities[self.order]
        self.sizes, self.groups = sizes[self.order], groups[self.order]
        # Tokens beyond one a bit: an overlap can exceed the common bits by no more than these.
        self.excess = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        cuts = np.arange(0, len(sizes), LEAF)
        level = [np.bitwise_or.reduceat(self.bits, cuts), np.minimum.reduceat(self.sizes, cuts),
                 np.maximum.reduceat(self.sizes, cuts), np.maximum.reduceat(self.excess, cuts),
                 np.minimum.reduceat(self.groups, cuts), np.maximum.reduceat(self.groups, cuts)]
        self.levels = [level]
        merge = [np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum]
        while len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), 2)
            level = [f.reduceat(x, cuts) for f, x in zip(merge, level)]
            self.levels.append(level)

    @staticmethod
    def _may_link(a: list, b: list, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether the bounds of nodes ``i`` and ``j`` leave room for a link between different groups."""
        bits, low, high, excess, least, most = a
        bits_b, low_b, high_b, excess_b, least_b, most_b = b
        common = np.bitwise_count(bits[i] & bits_b[j]).sum(axis=1, dtype=np.int64) + np.minimum(excess[i], excess_b[j])
        overlap = np.minimum(common, np.minimum(high[i], high_b[j]))
        # overlap / (|x| + |y| - overlap) is largest for the smallest sets that can hold the overlap
        union = np.maximum(low[i], overlap) + np.maximum(low_b[j], overlap) - overlap
        one_group = (least[i] == most[i]) & (least_b[j] == most_b[j]) & (least[i] == least_b[j])
        return (100 * overlap >= percent * union) & ~one_group

    def _filter(self, level: list, i: np.ndarray, j: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        keep = [self._may_link(level, level, i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE], percent)
                for at in range(0, len(i), PAIRS_AT_ONCE)]
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        return i[keep], j[keep]

    @staticmethod
    def _below(i: np.ndarray, j: np.ndarray, fan: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        i = np.repeat(i[:, None] * fan + np.arange(fan), fan, axis=1).ravel()
        j = np.tile(j[:, None] * fan + np.arange(fan), (1, fan)).ravel()
        keep = (i < n) & (j < n) & (i <= j)
        return i[keep], j[keep]

    def candidates(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pairs from different groups that the bounds can't rule out."""
        i = j = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, 0, -1):
            i, j = self._below(*self._filter(self.levels[depth], i, j, percent), 2, len(self.levels[depth - 1][0]))
        leaves = self._filter(self.levels[0], i, j, percent)
        own = [self.bits, self.sizes, self.sizes, self.excess, self.groups, self.groups]
        found = [np.zeros((2, 0), np.int64)]
        step = PAIRS_AT_ONCE // LEAF**2
        for at in range(0, len(leaves[0]), step):
            i, j = self._filter(own, *self._below(*(side[at:at + step] for side in leaves), LEAF, len(self.sizes)), percent)
            keep = _may_reach(self.sizes[i], self.sizes[j], self.parities[i], self.parities[j], percent)
            found.append(self.order[np.stack([i[keep], j[keep]])])
        return tuple(np.concatenate(found, axis=1))


def _first_shared(own: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest key that the rows ``i`` and ``j`` of ``own`` (ascending, zeros after the last) have in common."""
    first = np.zeros(len(i), np.int64)
    for at in range(0, len(i), PAIRS_AT_ONCE):
        a, b = own[i[at:at + PAIRS_AT_ONCE]], own[j[at:at + PAIRS_AT_ONCE]]
        for column in range(own.shape[1] - 1, -1, -1):
            both = (b == a[:, column, None]).any(axis=1)
            first[at:at + PAIRS_AT_ONCE][both] = a[both, column]
    return first


def _tree_pairs(percent: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; a group may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["key"] == rows["key"].iloc[-1]) & (rows["block"] == rows["block"].iloc[-1]) if len(rows) else None
            if last is None:
                continue
            rest = rows[last]
            yield from compare(rows[~last])
        if rest is not None:
            yield from compare(rest)

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        key, block = rows["key"].to_numpy(), rows["block"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])]))
        bits, odd = (np.frombuffer(b"".join(rows[c]), np.uint64).reshape(len(rows), -1) for c in ("bitmap", "parity"))
        node, size, root = (rows[c].to_numpy() for c in ("node", "n_shingles", "root"))
        own = np.zeros((len(rows), KEYS), np.int64)
        for row, keys in zip(own, rows["keys"]):
            row[:len(keys)] = keys
        found = []
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            i, j = SignatureTree(bits[a:b], odd[a:b], size[a:b], root[a:b]).candidates(percent)
            here = _first_shared(own[a:b], i, j) == key[a]
            found.append((node[a:b][i[here]], node[a:b][j[here]]))
        x, y = (np.concatenate(side) for side in zip(*found))
        yield pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y)})
    return search


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts link when their shingle sets (``words`` words each, ASCII case
    ignored) have at least ``percent`` % of their union in common.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  Null texts and texts without words have no shingles and
    link with nothing.  Rows with equal ids are judged by their own texts.
    """
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(words), "doc_id long, n_shingles long, node long, keys array<long>"))
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))

    keyed = nodes.select("node", "first_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                      F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")) \
        .where("a <> b")
    # Similar sets share many keys; groups with the same members need one look.
    shared = shared.groupBy("a", "n", "members").agg(F.min("key").alias("key")).select("key", "n")
    grouped = stored(keyed.join(shared, "key").select("key", "n", "node", "first_id"))

    wanted = grouped.select(F.col("first_id").alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text") \
        .mapInArrow(_full_sets(words), "node long, tokens binary, n_shingles long, bitmap binary, parity binary").dropDuplicates(["node"]))

    roots, placed = None, grouped.select("key", "n", "node", F.col("node").alias("root"))
    for turn in range(STAR_ROUNDS):
        some = F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), "node")
        ones = placed.groupBy("key", "root").agg(F.min(some).alias("one"))
        centres = ones.groupBy("key").agg(F.min("one").alias("centre"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
        pairs = ones.join(centres, "key").select(F.col("centre.node").alias("a"), F.col("one.node").alias("b")).where("a <> b").distinct()
        found = _links(_near(pairs, sets, percent), sets, percent)
        roots = connected_components(found if roots is None else roots.union(found))
        placed = grouped.select("key", "n", "node").join(roots, "node", "left") \
            .select("key", "n", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b").select("key")
    # Each set knows all its groups, so that a pair comes from the first that it shares only.
    members = placed.join(mixed, "key").groupBy("node").agg(
        F.any_value("root").alias("root"), F.sort_array(F.collect_list(F.struct("key", "n"))).alias("groups")) \
        .join(sets.drop("tokens"), "node") \
        .select("*", F.col("groups.key").alias("keys"), F.inline("groups")) \
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block"),
                "node", "n_shingles", "root", "keys", "bitmap", "parity")
    pairs = members.repartition("key", "block").sortWithinPartitions("key", "block") \
        .mapInPandas(_tree_pairs(percent), "a long, b long").distinct()
    roots = connected_components(roots.union(_links(pairs, sets, percent)))

    root = F.coalesce("root", "node")
    named = nodes.select("node", "first_id").join(roots, "node", "left").select("node", "first_id", root.alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "root").select("node", "component_id")
    return described.select("doc_id", "n_shingles", "node").join(members, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
