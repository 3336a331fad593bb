"""Connected components of large link tables, without collecting any link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.session import brief_shuffles, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all linked nodes but the roots.

    ``links`` has two columns of longs.  Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest neighbour, which ends
    in stars after about as many rounds as the logarithm of the longest chain.
    Earlier results may be among the links; they take no further rounds.
    """
    a, b = links.columns
    pairs = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct())
    while not _all_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = stored(least.withColumnRenamed("least", "root").unionByName(smaller).distinct())
    return pairs


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs below one root and no root below another."""
    ends = pairs.select(F.col("node").alias("end"), F.lit(1).alias("below")) \
        .unionByName(pairs.select(F.col("root").alias("end"), F.lit(0).alias("below")))
    with brief_shuffles(pairs.sparkSession):
        return ends.groupBy("end").agg(F.sum("below").alias("above"), F.min("below").alias("least")) \
            .where("above > 1 OR (above = 1 AND least = 0)").isEmpty()
