"""Build packed training sequences from a folder's documents.

Each stage works on all that its predecessor kept. All but the last return documents with
their columns; the last returns the place of each piece of text in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageland.llm.best_fit_pack import packed_documents
from pageland.llm.exact_dedup import drop_exact_copies
from pageland.llm.language_id import drop_unidentified
from pageland.llm.ngram_join import drop_near_copies
from pageland.llm.queries import documents, tokenizer_path
from pageland.llm.source_mix import mixed_documents
from pageland.llm.tables import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit no language of the labelled documents."""
    return drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word n-grams."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return packed_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("n-gram similarity join", drop_similar),
    ("source mix", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
