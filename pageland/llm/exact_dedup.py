"""Exact deduplication that stays even when one text makes up a large share of all rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.tables import SPACE, text_of, without_copies, written

SALTS = 16


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Of each group, the row with the longest original text stays, then the one with the
    smallest doc_id. Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256, the digest of the text without white space.

    Copies are combined in three steps, so that no task meets a whole group: each task
    combines its own rows before the shuffle, then the rows of one digest and salt are
    merged, then the winners of the salts. Every step groups by the text itself, not by the
    digest alone. Only the final lookup of a row's group goes by digest, and it raises an
    error should two texts ever share one.

    A null text counts as empty; all empty texts are copies of each other. A repeated row is
    a copy of itself: it counts twice, and both rows are marked alike. Rows without a doc_id
    lose ties. Other columns are ignored.
    """
    text = text_of()
    keyed = docs.select(
        "doc_id",
        F.length(text).alias("length"),
        F.regexp_replace(text, f"[{SPACE}]+", "").alias("body"),
    ).withColumn("digest", F.unhex(F.sha2("body", 256)))

    # One number orders the candidates: the longer text first, then the smaller doc_id. An
    # aggregate of plain numbers lets Spark combine rows in a hash map instead of sorting texts.
    span = F.lit(Decimal(2**64))
    last = F.lit(Decimal(2**63))
    rank = F.col("length").cast("decimal(12,0)") * span - F.coalesce(F.col("doc_id").cast("decimal(20,0)"), last)

    def combine(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.max_by("keep_id", "rank").alias("keep_id"),
            F.max("rank").alias("rank"),
            F.sum("copies").alias("copies"),
        )

    rows = keyed.select(
        "digest",
        "body",
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        F.col("doc_id").alias("keep_id"),
        rank.alias("rank"),
        F.lit(1).cast("long").alias("copies"),
    )
    groups = combine(combine(rows, "digest", "body", "salt"), "digest", "body")
    groups = groups.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"), F.count("*").alias("texts")
    )
    # Read back from a table, the join below has a plain scan on either side, and Spark can
    # split the rows of a digest that very many documents share.
    groups = written(groups, "copy-groups")
    clash = F.when(F.col("texts") > 1, F.raise_error(F.lit("two different texts share a SHA-256 digest")))
    return keyed.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.coalesce(clash.cast("long"), F.col("group_size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of copies, with all their columns.

    Repeated rows are copies too. Different texts that share a doc_id, or have none, all stay.
    """
    return without_copies(docs, lambda rows: exact_copies(rows).filter(~F.col("kept")))
