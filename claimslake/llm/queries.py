"""The operators applied to whole tables: ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.llm import (backoff_automaton, best_fit_packing, compression_bands, dataset_manifest,
                            hilbert_neighbors, mixture_quotas, output_code_language, phrase_tries,
                            random_secrets, run_length_dedup, signature_tree_join, toxic_terms)
from claimslake.llm.text import remainder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(parts: int):
    return F.coalesce(remainder(F.col("doc_id"), parts) == 1, F.lit(False))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return hilbert_neighbors.nearest_neighbours(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the compression verdict of every document."""
    return compression_bands.quality_by_compression(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = toxic_terms.train(docs, _table(spark, tables_dir, "labels").where(~_held_out(3)))
    return toxic_terms.score_toxicity(docs, model) \
        .select("doc_id", _held_out(3).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = output_code_language.train(docs.where(~_held_out(3)))
    return output_code_language.identify(docs, model) \
        .select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, against its source's target."""
    docs = _table(spark, tables_dir, "documents") \
        .select("doc_id", "source", mixture_quotas.n_words(F.col("text")).alias("size")).checkpoint()
    return mixture_quotas.assign_shards(docs, mixture_quotas.plan_mixture(docs)) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"), "mix_shards")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 4096 tokens."""
    return best_fit_packing.pack_documents(_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 % of the four-word shingles in common."""
    return signature_tree_join.similar_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is part of a passage of 400 bytes or more that occurs again."""
    return run_length_dedup.measure_repeats(_table(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; a fifth of the ids is held out of training."""
    scores = backoff_automaton.score_texts(_table(spark, tables_dir, "documents"), ~_held_out(5))
    return scores.select("doc_id", _held_out(5).alias("held_out"), *scores.columns[1:])


def attested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in the dataset's manifest, checked against a copy in which some rows were changed."""
    content = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [c + 1 if i == 3 else c for i, c in enumerate(content)]
    touched = F.coalesce(remainder(F.col("doc_id"), 7) == 0, F.lit(False))
    leaf = dataset_manifest.row_digest(*content)
    seen = F.when(touched, dataset_manifest.row_digest(*changed))
    rows = dataset_manifest.attest(_table(spark, tables_dir, "documents"), "lang", "doc_id", leaf, seen=seen)
    folded = dataset_manifest.climb(F.coalesce("seen", "leaf"), F.col("path"))
    return rows.select("doc_id", "leaf", "subroot", "root", dataset_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every language's 2000 phrases whose words belong together most."""
    return phrase_tries.collocations(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other random-looking strings in every document."""
    return random_secrets.find_secrets(_table(spark, tables_dir, "documents"))
