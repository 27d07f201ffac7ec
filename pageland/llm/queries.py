"""The operators applied to whole tables of a folder, as f(spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.config import new_work_dir
from pageland.llm import (
    best_fit_pack,
    exact_dedup,
    language_id,
    length_buckets,
    maxent_lm,
    ngram_join,
    quality_rules,
    secret_crf,
    source_mix,
    subvector_clusters,
)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_copies(documents(spark, base_dir))


def source_mix_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the words that a weighted mix of all sources takes of it."""
    return source_mix.mix_sources(documents(spark, base_dir))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its class of near copies and the number of its links."""
    return ngram_join.similar_documents(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every piece of every document, its place in a training sequence."""
    return best_fit_pack.packed_documents(documents(spark, base_dir), tokenizer_path())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the language its text is written in."""
    return language_id.held_out_languages(documents(spark, base_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its quality measures and whether the rules keep it."""
    return quality_rules.judge(documents(spark, base_dir))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the secrets in its text."""
    docs = documents(spark, base_dir)
    return secret_crf.find_secrets(docs, secret_crf.train(docs))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the probability of its text under a model of the others."""
    return maxent_lm.score_texts(documents(spark, base_dir))


def length_buckets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as unpadded sequences in buckets of equal length, and list the sequences."""
    folder = new_work_dir(spark, "length-buckets")
    length_buckets.write_buckets(length_buckets.binary_sequences(documents(spark, base_dir), tokenizer_path()), folder)
    return length_buckets.read_buckets(spark, folder).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"),
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every embedding, its cluster and how far it lies from the centroid."""
    return subvector_clusters.cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
