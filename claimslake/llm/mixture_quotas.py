"""Mix sources to target weights with exact quotas.

Every source is cut into blocks of rows by a hash.  A source's target says how
many of its blocks the mix takes, whole rounds first and then part of one more.
A tree of multivariate hypergeometric draws splits these quotas among output
shards, so that each shard gets the mix's proportions as a random sample would,
while the totals stay exact.  Shards then draw disjoint runs of each source's
permuted blocks and shuffle their rows locally.

Only sums per source and per block reach the driver; rows find their shards
through a broadcast table of at most ``MAX_BLOCKS`` blocks besides one a source.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1 << 16
MAX_BLOCKS = 8192
SHARD_WORDS = 1 << 23
MAX_SHARDS = 1024


def n_words(text: Column) -> Column:
    """Words of a text, separated by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Targets that add up to all sizes, by weight, none above ``max_repeats`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    capped: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = sum(sizes) - max_repeats * sum(sizes[i] for i in capped)
        total = sum(weights[i] for i in free)
        share = {i: rest * weights[i] / total for i in free}
        over = {i for i in free if share[i] > max_repeats * sizes[i]}
        if not over:
            return [float(share.get(i, max_repeats * size)) for i, size in enumerate(sizes)]
        capped |= over


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


class Mixture(NamedTuple):
    """Small tables that tell where each row goes."""
    sources: DataFrame  # source, number, source_size, target, blocks
    blocks: DataFrame   # number, block, shards, last_shard, last_key, one_key


def _row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _block(key: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 20), F.col("blocks")).cast("int")


def plan_mixture(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> Mixture:
    """Decide the mix of ``docs`` (``doc_id``, ``source``, ``size``).

    Sources are taken by code point, null last, and get ``weights`` in turn.
    """
    spark = docs.sparkSession
    sums = {r["source"]: int(r["size"] or 0) for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = [sums[s] for s in names]
    total = max(1, sum(sizes))
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], max_repeats) if names else []
    counts = [max(1, min(-(-size // BLOCK_WORDS), -(-MAX_BLOCKS * size // total))) for size in sizes]
    sources = spark.createDataFrame(list(zip(names, range(len(names)), sizes, targets, counts)),
                                    "source string, number int, source_size long, target double, blocks int")

    placed = docs.join(F.broadcast(sources.select(F.col("source").alias("name"), "number", "blocks")),
                       F.col("source").eqNullSafe(F.col("name"))) \
        .select("number", "size", _row_key(seed).alias("key"), _block(_row_key(seed)).alias("block"))
    words = {(r["number"], r["block"]): r["size"]
             for r in placed.groupBy("number", "block").agg(F.sum("size").alias("size")).collect()}

    rng = np.random.default_rng(seed)
    runs, partial = [], {}
    for s, (size, target, count) in enumerate(zip(sizes, targets, counts)):
        rounds = int(target // size) if size else 0
        run = [b for _ in range(rounds) for b in rng.permutation(count).tolist()]
        rest = target - rounds * size
        for b in rng.permutation(count).tolist():
            run.append(b)
            if words.get((s, b), 0) >= rest:  # only some of this block's rows
                partial[s] = (b, float(rest))
                break
            rest -= words.get((s, b), 0)
        runs.append(run)

    last = spark.createDataFrame([(s, b, rest) for s, (b, rest) in partial.items()], "number int, block int, rest double")
    so_far = Window.partitionBy("number").orderBy("key")
    rows = placed.join(F.broadcast(last), ["number", "block"]).groupBy("number", "key", "rest").agg(F.sum("size").alias("size")) \
        .withColumn("end", F.sum("size").over(so_far))
    # All rows up to a key, then the one further row that comes nearest to what is still missing.
    first = rows.where("end <= rest").groupBy("number").agg(F.max("key").alias("last_key"), F.max("end").alias("taken"))
    missing = F.col("rest") - F.coalesce("taken", F.lit(0))
    gap = F.abs(missing - F.col("size"))
    cuts = rows.join(F.broadcast(first), "number", "left").groupBy("number").agg(
        F.first("last_key").alias("last_key"),
        F.min(F.when((F.col("end") > F.col("rest")) & (gap < missing), F.struct(gap.alias("gap"), "key")))["key"].alias("one_key"))
    cut = {r["number"]: (r["last_key"], r["one_key"]) for r in cuts.collect()}

    shards = int(min(MAX_SHARDS, max(1, -(-total // SHARD_WORDS))))
    homes: dict[tuple[int, int], list[int]] = {(s, b): [] for s, n in enumerate(counts) for b in range(n)}
    ends: dict[tuple[int, int], int] = {}
    if names:
        quotas = split_quotas(np.array([len(run) for run in runs]), shards, rng)
        for s, run in enumerate(runs):
            for i, (b, shard) in enumerate(zip(run, np.repeat(np.arange(shards), quotas[:, s]).tolist()), 1):
                if i == len(run) and s in partial:
                    ends[s, b] = shard
                else:
                    homes[s, b].append(shard)
    blocks = [(s, b, own, ends.get((s, b)), *(cut.get(s, (None, None)) if (s, b) in ends else (None, None)))
              for (s, b), own in homes.items()]
    return Mixture(sources, spark.createDataFrame(
        blocks, "number int, block int, shards array<int>, last_shard int, last_key long, one_key long"))


def assign_shards(docs: DataFrame, mixture: Mixture, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``mix_shards``: one shard for each time the mix takes the row."""
    sources = mixture.sources.withColumnRenamed("source", "_name")
    placed = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))) \
        .withColumn("_key", _row_key(seed)).withColumn("block", _block(F.col("_key")))
    placed = placed.join(F.broadcast(mixture.blocks), ["number", "block"])
    extra = F.when((F.col("_key") <= F.col("last_key")) | (F.col("_key") == F.col("one_key")), F.array("last_shard")).otherwise(F.array().cast("array<int>"))
    return placed.select(*[placed[c] for c in docs.columns], "source_size", "target",
                         F.concat("shards", extra).alias("mix_shards"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of the mix, in shuffled shards; a row appears as often as the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are kept.
    Null texts and texts without words have size 0.  Rows with equal ids are
    taken or left together.  The same input gives the same mix on every run.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size")).checkpoint()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source")
    drawn = assign_shards(rows, plan_mixture(sized, seed=seed), seed) \
        .select("row", F.posexplode("mix_shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.col("copy"))
    return drawn.withColumn("order", order).repartition("shard").sortWithinPartitions("shard", "order").select("row.*")
