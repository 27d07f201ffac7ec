"""Operational reports over captured responses (latency, statuses, retries, lateness).

The capture is at-least-once: a response may appear in several identical rows.
Reports that count or average responses first project the few columns they need
(never the body) and keep one row per response_id; reports built only from
min/max-by aggregates are insensitive to copies and skip that shuffle.

Time bucketing works on epoch microseconds, so UTC days and hours do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def distinct_responses(responses: DataFrame, columns: list[str]) -> DataFrame:
    """One row per response_id with only ``columns`` (copies are identical rows)."""
    cols = list(dict.fromkeys(["response_id", *columns]))
    return responses.select(*cols).dropDuplicates(["response_id"])


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def late_responses(responses: DataFrame, min_days: int = 2) -> DataFrame:
    """Per (feed_id, ds): responses captured ``min_days`` or more after midnight UTC of ds."""
    ds = F.col("ds").try_cast("date")
    cutoff = (F.unix_date(ds) + min_days).cast("bigint") * MICROS_PER_DAY
    late = responses.select("response_id", "run_id", "feed_id", ds.alias("ds"), "fetched_at").where(
        F.unix_micros("fetched_at") >= cutoff
    )
    return late.groupBy("feed_id", "ds").agg(
        F.count_distinct("response_id").alias("late_responses"),
        F.count_distinct("run_id").alias("late_runs"),
        F.min("fetched_at").alias("first_late_at"),
    )


def feed_daily_health(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and UTC capture day: requests, ok, errors, timeouts, retries, latency."""
    rows = distinct_responses(responses, ["feed_id", "status", "attempt", "elapsed_ms", "fetched_at"])
    rows = rows.join(feeds.select("feed_id", "end_statuses"), "feed_id", "left")
    status = F.col("status")
    is_end = F.coalesce(F.array_contains("end_statuses", status), F.lit(False))
    return (
        rows.groupBy("feed_id", utc_day(F.col("fetched_at")).alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == 200).alias("ok"),
            F.count_if(status.isNull() | ((status != 200) & ~is_end)).alias("errors"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Responses and mean latency by (feed_id, ds, status); a null status is its own group."""
    rows = distinct_responses(responses, ["feed_id", "ds", "status", "elapsed_ms"])
    return rows.groupBy("feed_id", F.col("ds").try_cast("date").alias("ds"), "status").agg(
        F.count("*").alias("responses"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def retried_pages(responses: DataFrame) -> DataFrame:
    """Pages with two or more attempts in a run, with first/final status and retry time.

    min_by / max_by over the attempt number are unaffected by repeated deliveries,
    so no de-duplication shuffle is needed.
    """
    first = F.min_by(F.struct("status", "fetched_at"), F.col("attempt"))
    last = F.max_by(F.struct("status", "fetched_at"), F.col("attempt"))
    agg = responses.groupBy("run_id", "page").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.min("feed_id").alias("feed_id"),
        F.min("ds").alias("ds"),
        first.alias("first"),
        last.alias("last"),
    )
    return agg.where(F.col("attempts") >= 2).select(
        "run_id",
        "page",
        "feed_id",
        F.col("ds").try_cast("date").alias("ds"),
        F.col("attempts").cast("int").alias("attempts"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("final_status"),
        ((F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")) / 1e6).alias("retry_seconds"),
    )


def duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Response ids delivered in two or more rows, with the number of copies."""
    return (
        responses.groupBy("response_id")
        .agg(F.count("*").alias("copies"), F.min("run_id").alias("run_id"), F.min("feed_id").alias("feed_id"))
        .where(F.col("copies") >= 2)
        .select("response_id", "run_id", "feed_id", "copies")
    )


def status_counts_by_hour(responses: DataFrame) -> DataFrame:
    """Responses per (feed_id, UTC hour of capture, status), each response once."""
    rows = distinct_responses(responses, ["feed_id", "status", "fetched_at"])
    return rows.groupBy("feed_id", utc_hour_start(F.col("fetched_at")).alias("window_start"), "status").agg(
        F.count("*").alias("responses")
    )


def latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of elapsed_ms per feed, each response once.

    ``percentile_approx`` keeps a mergeable sketch per feed (relative rank error
    1/accuracy), so a feed with most of the traffic still aggregates map-side.
    """
    rows = distinct_responses(responses, ["feed_id", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("feed_id").agg(q.alias("q")).select(
        "feed_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )
