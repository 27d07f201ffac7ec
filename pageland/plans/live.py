"""Extract against the live sales API: page on executors, then land accepted pages.

Fetched responses are shaped like captured responses (one run per feed and date), so the same run
logic decides which pages are accepted, and the same writer lands them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.config import new_work_dir
from pageland.operators import loads
from pageland.operators.runs import Extraction
from pageland.sinks import zones
from pageland.sources import paged_http
from pageland.sources.tables import read_or_empty

REQUEST_COLUMNS = ["feed_id", "base_url", "endpoint", "method", "token_env", "end_statuses", "max_pages", "check_nonempty"]
RANGE_PAGES = 200


def page_requests(pairs: DataFrame, feeds: DataFrame, *extra: str) -> DataFrame:
    """One request for each (feed_id, ds): address, method, token variable name and paging rules."""
    rows = pairs.join(feeds.select(*REQUEST_COLUMNS), "feed_id")
    return rows.select(F.date_format("ds", "yyyy-MM-dd").alias("ds"), *REQUEST_COLUMNS, *extra)


def fetch_in_waves(requests: DataFrame, folder: str, range_pages: int = RANGE_PAGES, tasks: int | None = None, **how) -> DataFrame:
    """Fetch every page of every request, the many pages of a large date by several tasks.

    How many pages a date has shows only at its end. So the first wave asks for one range of
    pages of each date. Dates that have pages to the end of it go on to the next wave with twice
    as many ranges, side by side, and so on; a range ends at the first page that isn't there. The
    few requests beyond a date's last page end at once, and :mod:`pageland.operators.runs` leaves
    out what comes after a gap. Responses are written to ``folder``, wave by wave. ``tasks`` is the
    number of tasks, each with several calls at a time; ``how`` goes to :func:`pageland.sources.paged_http.fetch_table`.
    """
    spark = requests.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in paged_http.RESPONSE_SCHEMA)}, wave int"
    begin, ranges, wave = 1, 1, 0
    while True:
        starts = F.sequence(F.lit(begin), F.lit(begin + (ranges - 1) * range_pages), F.lit(range_pages))
        asked = requests.withColumn("first_page", F.explode(starts))
        asked = asked.withColumn("last_page", F.col("first_page") + range_pages - 1)
        got = paged_http.fetch_table(asked.repartition(tasks, "feed_id", "ds", "first_page"), **how)
        got.withColumn("wave", F.lit(wave)).write.mode("append").partitionBy("wave").parquet(folder)
        good = read_or_empty(spark, folder, schema).where((F.col("wave") == wave) & (F.col("status") == 200) & ~F.col("refused"))
        whole = good.groupBy("feed_id", "ds").count().where(F.col("count") == ranges * range_pages)
        requests = requests.join(whole.select("feed_id", "ds"), ["feed_id", "ds"], "left_semi").checkpoint(eager=True)
        if requests.isEmpty():
            return read_or_empty(spark, folder, schema).drop("wave")
        begin, ranges, wave = begin + ranges * range_pages, 2 * ranges, wave + 1


def fetch(spark: SparkSession, pairs: DataFrame, feeds: DataFrame, transport: str | Callable | None = None, **how) -> DataFrame:
    """Responses of the live API for the given pairs, shaped like captured responses.

    ``how`` has the options of :func:`fetch_in_waves` and of the HTTP calls, such as ``check``,
    ``auth``, ``headers``, ``params`` and ``retries``.
    """
    if transport:
        how["connect"] = lambda request: paged_http.imported(transport, paged_http.urllib_transport)
    raw = fetch_in_waves(page_requests(pairs, feeds), new_work_dir(spark, "responses"), **how)
    return raw.select(
        F.xxhash64("feed_id", "ds", "page", "attempt").alias("response_id"),
        F.xxhash64("feed_id", "ds").alias("run_id"),
        "*",
        F.lit("application/json").alias("content_type"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(0).alias("elapsed_ms"),
    )


def fetch_and_land(spark: SparkSession, feeds: DataFrame, requests: DataFrame, raw_dir: str,
                   transport: str | Callable | None = None, **how) -> DataFrame:
    """Fetch every date of the valid load requests, land accepted pages, return run outcomes."""
    pairs = loads.requested_pairs(requests, feeds).select("feed_id", "ds")
    responses = fetch(spark, pairs, feeds, transport, **how)
    ex = Extraction(responses, feeds, check=~F.col("refused")).materialized()
    pages = ex.pages().join(feeds.select("feed_id", "conn_id"), "feed_id")
    zones.write_raw_pages(pages, raw_dir, zones.new_load_id())
    return ex.run_outcomes()
