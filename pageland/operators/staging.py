"""Staging: judge page bodies, explode valid pages into sales records, quarantine the rest.

All of it is narrow work on page rows (no shuffle): the records of sound pages are read at
once, other pages are parsed into a VARIANT array and judged with higher-order functions. A
page is exploded only when every element is valid, which is what makes a page atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.functions.records import (
    HUGE_NUMBER,
    elements_of,
    first_violation,
    huge_number_reason,
    object_keys,
    page_fields,
    parse_document,
    record_columns,
    sound_records,
)
from pageland.functions.sound_pages import read_sound_pages
from pageland.schema import SALES_FIELD_NAMES


def judge_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``elements``, ``records``, ``pos``, ``field`` and ``reason`` to each page; drop the body.

    ``elements`` is the number of top-level elements (NULL when the body is not a JSON array),
    ``records`` the page's sales (NULL for rejected pages), and ``reason`` the first violation
    (NULL for a page that stages cleanly). Most pages are sound and read in one pass; only the
    others are taken apart to find what is wrong. Each step is its own projection so the body is
    parsed once: Spark does not inline an expensive expression into several uses.
    """
    keep = [c for c in pages.columns if c != body_col]
    first = read_sound_pages(pages.select(*keep, F.col(body_col).alias("_text")), "_text", "_read")
    parsed = first.select(*keep, "_text", "_read", parse_document(F.col("_text")).alias("_doc"))
    read = parsed.select(*keep, "_text", "_doc", F.coalesce("_read", sound_records(F.col("_doc"))).alias("_sound"))
    closer = F.when(F.col("_sound").isNull(), F.col("_doc"))
    typed = read.select(
        *keep,
        "_text",
        "_sound",
        (F.col("_sound").isNull() & F.col("_doc").isNull()).alias("_malformed"),
        F.coalesce(F.size("_sound"), F.size(elements_of(closer))).cast("bigint").alias("elements"),
        page_fields(closer).alias("_fields"),
    )
    judged = typed.select("*", first_violation(F.col("_fields")).alias("_bad"))
    issue = F.col("_bad.issue")
    literal = huge_number_reason(F.col("_text"), F.col("_bad.pos"), issue["field"])
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed_json"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(issue["reason"] == HUGE_NUMBER, literal)
        .otherwise(issue["reason"])
    )
    named = judged.select(
        *keep,
        "elements",
        "_sound",
        "_fields",
        F.col("_bad.pos").cast("int").alias("pos"),
        issue["field"].alias("field"),
        reason.alias("reason"),
    )
    records = F.coalesce("_sound", F.transform("_fields", lambda f: F.struct(*record_columns(f))))
    return named.select(
        *keep, "elements", F.when(F.col("reason").isNull(), records).alias("records"), "pos", "field", "reason"
    )


def with_records(judged: DataFrame) -> DataFrame:
    """Judged pages in the form to keep them in: what they hold, without the number of elements."""
    return judged.drop("elements")


def explode_records(judged: DataFrame, keys: list[str]) -> DataFrame:
    """One row per element of every page without a violation, in element order.

    ``pos`` (0-based element index) is kept so callers can order records as sent. Exploding NULL
    drops the rejected pages; a filter would be pushed below the parse and evaluated twice.
    """
    # Spark filters an array column before it explodes it; an expression isn't computed twice.
    records = F.when(F.col("records").isNotNull(), F.col("records"))
    rows = judged.select(*keys, F.posexplode(records).alias("pos", "r"))
    return rows.select(*keys, "pos", *(F.col("r")[name].alias(name) for name in SALES_FIELD_NAMES))


def staged_records(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sales records of the valid pages: ``keys`` columns plus the four record fields."""
    keys = keys or ["ds", "feed_id", "source_stem"]
    return explode_records(judge_pages(pages.select(*keys, "body")), keys).select(*keys, *SALES_FIELD_NAMES)


def rejected_pages(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per rejected page: ``keys`` plus pos, field, reason of the first violation."""
    keys = keys or ["feed_id", "ds", "source_stem"]
    return violations(judge_pages(pages.select(*keys, "body")), *keys)


def violations(judged: DataFrame, *keys: str) -> DataFrame:
    """keys, pos, field and reason of the judged pages that have a violation.

    Exploding null drops the others. A filter would be pushed below the parse, and every body
    parsed once for it and once for the result.
    """
    found = F.when(F.col("reason").isNotNull(), F.array(F.struct("pos", "field", "reason")))
    return judged.select(*keys, F.explode(found).alias("_found")).select(*keys, "_found.*")


def page_record_counts(pages: DataFrame) -> DataFrame:
    """Per accepted page: array elements, staged records and their price total.

    The price total is summed with higher-order functions on the page's own array,
    so no explode or shuffle is needed.
    """
    judged = judge_pages(pages.select("feed_id", "ds", "page", "body"))
    total = F.aggregate("records", F.lit(0).cast("bigint"), lambda acc, r: acc + r["price"])
    none = F.lit(0).cast("bigint")
    return judged.select(
        "feed_id",
        "ds",
        "page",
        "elements",
        F.when(F.col("reason").isNull(), F.col("elements")).otherwise(none).alias("records"),
        F.coalesce(total, none).alias("price_total"),
    )


def record_keys(pages: DataFrame) -> DataFrame:
    """(feed_id, ds, key) for each top-level key of each object element of array bodies."""
    parsed = pages.select("feed_id", "ds", elements_of(parse_document(F.col("body"))).alias("elements"))
    # Spark filters an array column before it explodes it; an expression isn't computed twice.
    elements = F.when(F.col("elements").isNotNull(), F.col("elements"))
    return parsed.select("feed_id", "ds", F.explode(elements).alias("e")).select(
        "feed_id", "ds", F.explode(object_keys(F.col("e"))).alias("key")
    )
