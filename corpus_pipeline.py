"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimslake.llm import best_fit_packing, kneser_ney_filter, mixture_quotas, run_length_dedup, signature_tree_join
from claimslake.session import shared_work_dir


#: A passage of 50 words has so many bytes even where words have only four letters and a space.
PASSAGE_BYTES = 250


def keep_trusted_style(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose perplexity lies above nearly all trusted texts of their language."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    rejected = kneser_ney_filter.classify_quality(docs, labels).where("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that share 80 % of their five-word shingles, keep the one with the smallest id.

    Different texts with the same id are judged each for itself, and of rows
    with the same id and text one stays.  A row without an id comes last.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = signature_tree_join.similar_documents(rows.select(F.col("_key").alias("doc_id"), "text"), words=5, percent=80) \
        .select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = rows.select("_key", "doc_id").distinct().join(groups, "_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first._key")
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rows.join(first, "_key", "left_semi").withColumn("_nth", nth).where("_nth = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every passage of some 50 words or more that occurs again, and measure the texts anew."""
    return run_length_dedup.cut_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample each source's documents to its share of the mix, in shuffled shards."""
    return mixture_quotas.mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every text's tokens in sequences of 4096."""
    return best_fit_packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below the shared work folder."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
