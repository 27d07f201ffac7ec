"""Extraction runs over captured responses: final attempts, run endings, counting runs.

A run fetches pages 1, 2, ... of one feed and date. For each (run_id, page) the
highest attempt is final. A page is *good* when its final status is 200 and, for
feeds with ``check_nonempty``, its body is not ``[]``. The run ends at the first page
that is not good (missing pages included), so the accepted pages are exactly
1 .. end_page - 1, and ``end_page`` is the smallest positive integer that is not a
good page. A run is complete when the ending page's status is one of the feed's end
statuses or the response check stopped it, unless it accepted more than
``max_pages``. Of the complete runs of a (feed_id, ds), the one with the latest
start (earliest capture time), ties by higher run_id, counts.

Scale notes. The run logic aggregates fixed-width keys only (hash aggregation with
map-side combining); bodies are never shuffled through it. They are fetched at the
end by joining the responses to the one-row-per-page keys of the accepted pages,
which adaptive execution broadcasts when small. The end of a run is found with an
anti-join on (run_id, page + 1) rather than a window over the run, so one very long
run (a hot date) never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageland.functions.records import is_empty_array_text

RULE_COLUMNS = ["feed_id", "end_statuses", "max_pages", "check_nonempty", "page_size", "conn_id"]


def feed_rules(feeds: DataFrame) -> DataFrame:
    """The per-feed settings that drive paging, small enough for Spark to broadcast."""
    return feeds.select(*RULE_COLUMNS)


def final_attempts(responses: DataFrame, rules: DataFrame, check: Column | None = None) -> DataFrame:
    """Key-only view: one row per (run_id, page) describing its final (highest) attempt.

    Columns: run_id, page, feed_id, ds (date), status, response_id, page_first_at,
    good, check_stop. The body is read for the response check but not shuffled.
    ``check``, a condition over the columns of responses, is true for a response to accept;
    it replaces the feeds' ``check_nonempty`` rule.
    Repeated deliveries are identical rows and leave every max-by-attempt value
    unchanged, so no de-duplication is needed.
    """
    if check is None:
        check = ~(F.coalesce(F.col("check_nonempty"), F.lit(False)) & is_empty_array_text(F.col("body")))
    rows = responses.where(F.col("page") >= 1).join(rules.select("feed_id", "check_nonempty"), "feed_id", "left")
    rows = rows.select(
        "run_id",
        "page",
        "attempt",
        "feed_id",
        F.col("ds").try_cast("date").alias("ds"),
        "status",
        "response_id",
        "fetched_at",
        (~F.coalesce(check, F.lit(False))).alias("refused"),
    )
    final = rows.groupBy("run_id", "page").agg(
        F.max_by("status", "attempt").alias("status"),
        F.max_by("response_id", "attempt").alias("response_id"),
        F.max_by("refused", "attempt").alias("refused"),
        F.min("feed_id").alias("feed_id"),
        F.min("ds").alias("ds"),
        F.min("fetched_at").alias("page_first_at"),
    )
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    check_stop = ok & F.col("refused")
    return final.select(
        "run_id",
        "page",
        "feed_id",
        "ds",
        "status",
        "response_id",
        "page_first_at",
        (ok & ~check_stop).alias("good"),
        check_stop.alias("check_stop"),
    )


def run_table(final: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per run: where it ended, how, and whether it is the counting run.

    Columns: run_id, feed_id, ds (date), started_at, accepted, end_page, end_status,
    outcome ('end', 'check', 'limit' or 'error'), complete, counts.
    """
    goods = final.where("good").select("run_id", "page")
    successors = goods.select("run_id", (F.col("page") - 1).alias("page"))
    first_gap = (
        goods.join(successors, ["run_id", "page"], "left_anti")
        .groupBy("run_id")
        .agg((F.min("page") + 1).alias("first_gap"))
    )
    per_run = final.groupBy("run_id").agg(
        F.min("feed_id").alias("feed_id"),
        F.min("ds").alias("ds"),
        F.min("page_first_at").alias("started_at"),
        F.min(F.when(F.col("good"), F.col("page"))).alias("min_good"),
    )
    ends = per_run.join(first_gap, "run_id", "left").select(
        "run_id",
        "feed_id",
        "ds",
        "started_at",
        F.when(F.coalesce(F.col("min_good"), F.lit(0)) == 1, F.col("first_gap"))
        .otherwise(F.lit(1))
        .alias("end_page"),
    )
    end_rows = final.select(
        "run_id",
        F.col("page").alias("end_page"),
        F.col("status").alias("end_status"),
        F.col("check_stop").alias("end_check"),
    )
    runs = ends.join(end_rows, ["run_id", "end_page"], "left").join(
        rules.select("feed_id", "end_statuses", "max_pages"), "feed_id", "left"
    )
    accepted = (F.col("end_page") - 1).cast("int")
    at_end = F.coalesce(F.array_contains("end_statuses", F.col("end_status")), F.lit(False))
    checked = F.coalesce(F.col("end_check"), F.lit(False))
    over_limit = F.col("max_pages").isNotNull() & (accepted > F.col("max_pages"))
    outcome = (
        F.when((at_end | checked) & over_limit, F.lit("limit"))
        .when(at_end, F.lit("end"))
        .when(checked, F.lit("check"))
        .otherwise(F.lit("error"))
    )
    classified = runs.select(
        "run_id",
        "feed_id",
        "ds",
        "started_at",
        accepted.alias("accepted"),
        F.col("end_page").cast("int").alias("end_page"),
        F.col("end_status").cast("int").alias("end_status"),
        outcome.alias("outcome"),
    ).withColumn("complete", F.col("outcome").isin("end", "check"))
    counting = (
        classified.where("complete")
        .groupBy("feed_id", "ds")
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
        .select("run_id", F.lit(True).alias("counts"))
    )
    return classified.join(counting, "run_id", "left").withColumn(
        "counts", F.coalesce(F.col("counts"), F.lit(False))
    )


def page_bodies(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Bodies of the final attempts listed in ``keys`` (run_id, page, response_id, ...).

    ``keys`` holds one row per page, so the join is a broadcast when it is small and
    a join partitioned on (run_id, page) otherwise; copies of one delivery are then
    dropped on that same partitioning.
    """
    chosen = responses.select("run_id", "page", F.col("response_id").alias("rid"), "body")
    return (
        chosen.join(keys, ["run_id", "page"])
        .where(F.col("rid") == F.col("response_id"))
        .drop("rid")
        .dropDuplicates(["run_id", "page"])
    )


def _page_keys(final: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        final.join(runs.select("run_id", "end_page"), "run_id")
        .where(F.col("page") < F.col("end_page"))
        .select("run_id", "page", "response_id", "feed_id", "ds")
    )


def _page_columns() -> list:
    return [
        "feed_id",
        "ds",
        F.col("page").cast("int").alias("page"),
        F.format_string("sales_%s_%d", F.date_format("ds", "yyyy-MM-dd"), F.col("page")).alias("source_stem"),
        "body",
    ]


def accepted_pages(responses: DataFrame, final: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted pages of the counting runs: feed_id, ds (date), page, source_stem, body, run_id."""
    keys = _page_keys(final, runs.where("counts"))
    return page_bodies(responses, keys).select(*_page_columns(), "run_id")


def complete_run_pages(responses: DataFrame, final: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted pages of every complete run, counting or not, with run_id."""
    keys = _page_keys(final, runs.where("complete"))
    return page_bodies(responses, keys).select("run_id", *_page_columns())


def best_failed_runs(runs: DataFrame) -> DataFrame:
    """Of each (feed_id, ds) without a complete run, the run that accepted the most pages.

    Ties go to the run that started last, then to the higher run_id. Runs without an accepted
    page have nothing to give and are left out.
    """
    order = F.struct("accepted", "started_at", "run_id")
    return (
        runs.groupBy("feed_id", "ds")
        .agg(F.bool_or("complete").alias("covered"), F.max_by(F.struct("run_id", "accepted", "end_page"), order).alias("best"))
        .where(~F.col("covered") & (F.col("best.accepted") > 0))
        .select("best.run_id", "best.end_page")
    )


class Extraction:
    """The derived frames of one extraction over captured responses."""

    def __init__(self, responses: DataFrame, feeds: DataFrame, check: Column | None = None):
        self.responses = responses
        self.rules = feed_rules(feeds)
        self.final = final_attempts(responses, self.rules, check)
        self.runs = run_table(self.final, self.rules)

    def materialized(self) -> Extraction:
        """The same extraction with its final attempts, keys without bodies, computed once.

        All later steps use them in other ways, and would each read the bodies again for the
        response check.
        """
        self.final = self.final.checkpoint(eager=True)
        self.runs = run_table(self.final, self.rules)
        return self

    def page_keys(self) -> DataFrame:
        """feed_id, ds, page and source_stem of the accepted pages of counting runs."""
        *keys, _ = _page_columns()
        return _page_keys(self.final, self.runs.where("counts")).select(*keys)

    def contents(self) -> DataFrame:
        """run_id and content of each counting run with a page: a digest of the responses behind its pages."""
        keys = _page_keys(self.final, self.runs.where("counts"))
        return keys.groupBy("run_id").agg(F.bit_xor(F.xxhash64("page", "response_id")).alias("content"))

    def pages(self) -> DataFrame:
        """Accepted pages of counting runs (the pages the extract step lands)."""
        return accepted_pages(self.responses, self.final, self.runs)

    def complete_pages(self) -> DataFrame:
        """Accepted pages of every complete run, counting or not."""
        return complete_run_pages(self.responses, self.final, self.runs)

    def pages_until_error(self) -> DataFrame:
        """Pages that each run got before whatever ended it, with run_id."""
        return page_bodies(self.responses, _page_keys(self.final, self.runs)).select("run_id", *_page_columns())

    def salvaged_pages(self) -> DataFrame:
        """Pages served before the error, for the dates that no complete run covers."""
        return page_bodies(self.responses, _page_keys(self.final, best_failed_runs(self.runs))).select(*_page_columns())

    def run_outcomes(self) -> DataFrame:
        return self.runs.select(
            "run_id", "feed_id", "ds", "started_at", "accepted", "end_page", "end_status", "outcome", "counts"
        )
