"""Approximate nearest neighbours by inner product along shifted Hilbert curves.

Each ordering projects the vectors to a few random directions, shifts them and
sorts them along a Hilbert curve, which keeps near points near on the curve.
Spark deals every curve out in key ranges of equal size; a query looks at its
own range and the neighbouring ones, all orderings' finds merge, and original
vectors decide the final order.  More orderings or wider windows raise recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDERINGS = 8
DIRECTIONS = 6
BITS = 8
#: Key ranges of a curve, and how many a query looks at on either side of its own.
#: The share of rows a query sees fixes recall on vectors without clusters.
RANGES = 20
REACH = 2
#: Most rows of either side that meet in one task.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer grid cells (one a row) along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    flip = 1 << (bits - 1)
    while flip > 1:
        low = flip - 1
        for row in x:
            high = (row & flip) > 0
            swap = np.where(high, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(high, low, swap)
            row ^= swap
        flip >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, flip = np.zeros_like(x[0]), 1 << (bits - 1)
    while flip > 1:
        turn ^= np.where(x[-1] & flip, flip - 1, 0)
        flip >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def curve_keys(vectors: np.ndarray, orderings: int, seed: int) -> np.ndarray:
    """One key per vector (row) and ordering (column)."""
    rng = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dims = vectors.shape[1]
    keys = []
    for _ in range(orderings):
        directions = np.linalg.qr(rng.normal(size=(dims, min(DIRECTIONS, dims))))[0]
        # A coordinate of a unit vector spreads by about 1/sqrt(dims); half the grid is left for the shift.
        at = (np.clip(unit @ directions * np.sqrt(dims) / 6, -0.5, 0.5) + 0.5) / 2
        at += rng.random(at.shape[1]) / 2
        keys.append(hilbert_keys(np.minimum(at * (1 << BITS), (1 << BITS) - 1)))
    return np.stack(keys, axis=1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _best_of_block(k: int):
    """The k largest products of each query of a block with the block's candidates."""
    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks, rows = group[group["asks"]], group[~group["asks"]]
        if asks.empty or rows.empty:
            return pd.DataFrame({"query_class": [], "class": [], "score": []})
        q, c = np.stack(asks["vector"]).astype(np.float64), np.stack(rows["vector"]).astype(np.float64)
        q_ids, c_ids = asks["class"].to_numpy(), rows["class"].to_numpy()
        out = []
        for i in range(0, len(q), 256):
            near = q[i:i + 256] @ c.T
            some = min(k, len(c))
            floor = np.partition(near, len(c) - some, axis=1)[:, len(c) - some]
            a, b = np.nonzero(near >= floor[:, None] - 1e-12)
            score = (q[i + a] * c[b]).sum(axis=1)  # row by row, so that equal pairs score equally everywhere
            found = pd.DataFrame({"query_class": q_ids[i + a], "class": c_ids[b], "score": score})
            found = found.sort_values(["query_class", "score", "class"], ascending=[True, False, True])
            out.append(found.groupby("query_class").head(k))
        return pd.concat(out)
    return search


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20,
                       orderings: int = ORDERINGS, ranges: int = RANGES, reach: int = REACH,
                       seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the inner
    product in double precision, the largest first, ties to the smaller id.  A
    row is never its own neighbour.  Vectors that are null, all zero, or hold a
    null or non-finite component take no part, nor do those of another than the
    most frequent length.  Ids are taken as distinct; null ids take no part.

    Equal vectors count as one during the search, so any number of copies costs
    as much as one, and their ids come back afterwards, the smallest first.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("id IS NOT NULL").where(_usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    rows = rows.where(F.size("vector") == (length[0]["dims"] if length else 0))

    # A class is a set of equal vectors, named by its smallest id. No query needs more than k + 1 of its ids.
    alike = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= k + 1)
    classes = firsts.groupBy("vector").agg(F.min("id").alias("class"), F.sort_array(F.collect_list("id")).alias("ids"))
    asking = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    classes = classes.join(asking, "vector").select("class", "ids", "vector", "asks")

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = curve_keys(np.stack(batch["vector"]), orderings, seed)
                yield batch.assign(keys=list(keys))

    keyed = classes.mapInPandas(add_keys, "class long, ids array<long>, vector array<double>, asks boolean, keys array<long>")
    keyed = keyed.checkpoint()

    cuts = [i / ranges for i in range(1, ranges)]
    shape = keyed.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("n_asks"),
                      *[F.percentile_approx(F.col("keys")[c], cuts, 10_000).alias(f"c{c}") for c in range(orderings)]).first()
    # The ranges at a curve's end may hold no more than one full share of the rows; where that is too few, a query looks at all.
    if shape["n"] < (k + 2) * ranges:
        reach = ranges
    blocks = max(1, -(-shape["n"] // (ranges * BLOCK)))
    ask_blocks = max(1, -(-shape["n_asks"] * (2 * reach + 1) // (ranges * BLOCK)))
    # Equal cuts count once, so that no number between two ranges stays empty.
    limits = spark.createDataFrame([(c, sorted(set(shape[f"c{c}"] or []))) for c in range(orderings)], "curve int, cuts array<long>")

    placed = keyed.select("class", "vector", "asks", F.posexplode("keys").alias("curve", "key")) \
        .join(F.broadcast(limits), "curve") \
        .withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("key"))))
    dealt = lambda n: F.pmod(F.xxhash64("class"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = placed.select("curve", "range", dealt(blocks).alias("block"), every(ask_blocks).alias("ask_block"),
                               F.lit(False).alias("asks"), "class", "vector")
    queries = placed.where("asks") \
        .select("curve", F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)),
                                              F.least(F.col("range") + reach, F.lit(ranges - 1)))).alias("range"),
                dealt(ask_blocks).alias("ask_block"), "asks", "class", "vector") \
        .select("curve", "range", every(blocks).alias("block"), "ask_block", "asks", "class", "vector")
    found = candidates.unionByName(queries).groupBy("curve", "range", "block", "ask_block") \
        .applyInPandas(_best_of_block(k + 1), "query_class long, class long, score double") \
        .groupBy("query_class", "class").agg(F.max("score").alias("score"))

    nearest = Window.partitionBy("query_class").orderBy(F.desc("score"), "class")
    best = found.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
    per_id = best.join(keyed.select("class", "ids"), "class") \
        .select("query_class", "score", F.explode("ids").alias("vec_id"))
    nearest = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    lists = per_id.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1) \
        .groupBy("query_class").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))

    asked = rows.where("asks").select("id", "vector") \
        .join(keyed.where("asks").select("vector", F.col("class").alias("query_class")), "vector").drop("vector")
    near = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return asked.join(lists, "query_class").select(F.col("id").alias("query_id"), F.posexplode(near).alias("at", "hit")) \
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
