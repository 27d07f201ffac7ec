"""Load bookkeeping: served dates, audit marks, load requests and staging-zone merges.

Date ranges are expanded with ``sequence``/``explode`` on the executors; a feed or
request expands to at most a few hundred dates, so these frames stay small and
their joins against per-(feed_id, ds) tables are planned by adaptive execution
(broadcast when measured small, else sort-merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageland.schema import SALES_FIELD_NAMES

# Last date the feeds serve when a feed has no end date.
OPEN_END_DATE = "2023-08-08"


def served_dates(feeds: DataFrame, open_end: str = OPEN_END_DATE) -> DataFrame:
    """(feed_id, ds) for every date a feed serves, start_date to end_date inclusive."""
    end = F.coalesce(F.col("end_date"), F.lit(open_end).cast("date"))
    return (
        feeds.select("feed_id", F.col("start_date").alias("s"), end.alias("e"))
        .where(F.col("s") <= F.col("e"))
        .select("feed_id", F.explode(F.sequence("s", "e")).alias("ds"))
    )


def marked_pairs(audit: DataFrame) -> DataFrame:
    return audit.select("feed_id", "ds").distinct()


def missing_load_dates(feeds: DataFrame, audit: DataFrame, open_end: str = OPEN_END_DATE) -> DataFrame:
    return served_dates(feeds, open_end).join(marked_pairs(audit), ["feed_id", "ds"], "left_anti")


def feed_load_coverage(feeds: DataFrame, audit: DataFrame, open_end: str = OPEN_END_DATE) -> DataFrame:
    marked = marked_pairs(audit).withColumn("loaded", F.lit(True))
    served = served_dates(feeds, open_end).join(marked, ["feed_id", "ds"], "left")
    loaded = F.coalesce(F.col("loaded"), F.lit(False))
    # A feed whose end lies before its start serves no date, and still gets a row.
    per_feed = feeds.select("feed_id").join(served, "feed_id", "left").groupBy("feed_id").agg(
        F.count("ds").alias("served_days"),
        F.count_if(loaded).alias("loaded_days"),
        F.max(F.when(loaded, F.col("ds"))).alias("last_loaded_ds"),
    )
    return per_feed.select(
        "feed_id",
        "served_days",
        "loaded_days",
        (F.col("served_days") - F.col("loaded_days")).alias("missing_days"),
        "last_loaded_ds",
    )


def latest_marks(audit: DataFrame) -> DataFrame:
    """The mark that counts per (feed_id, ds): latest loaded_at, ties by higher audit_id."""
    latest = F.max_by(F.struct("pages", "rejected_pages", "records", "audit_id", "loaded_at"), F.struct("loaded_at", "audit_id"))
    return audit.groupBy("feed_id", "ds").agg(latest.alias("m")).select("feed_id", "ds", "m.*")


def audit_staged_reconcile(audit: DataFrame, staged: DataFrame) -> DataFrame:
    marks = latest_marks(audit).select("feed_id", "ds", F.col("records").alias("audit_records"))
    counts = staged.groupBy("feed_id", "ds").agg(F.count("*").alias("staged_records"))
    pairs = marks.join(counts, ["feed_id", "ds"], "full")
    staged_n = F.coalesce(F.col("staged_records"), F.lit(0))
    issue = (
        F.when(F.col("audit_records").isNull(), F.lit("no_mark"))
        .when((F.col("audit_records") > 0) & F.col("staged_records").isNull(), F.lit("no_data"))
        .when(F.col("audit_records") != staged_n, F.lit("count_mismatch"))
    )
    return (
        pairs.select(
            "feed_id",
            "ds",
            F.col("audit_records").cast("bigint").alias("audit_records"),
            staged_n.cast("bigint").alias("staged_records"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def _strict_date(text: Column) -> Column:
    """The date when ``text`` is exactly a valid YYYY-MM-DD calendar date, else NULL."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    exact = F.date_format(parsed, "yyyy-MM-dd") == text
    return F.when(shaped & exact, parsed)


def classify_requests(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every request with parsed dates and its first failing reason (NULL when valid)."""
    known = feeds.select("feed_id").distinct().withColumn("known", F.lit(True))
    start = _strict_date(F.col("start_date"))
    end = _strict_date(F.col("end_date"))
    rows = requests.join(known, "feed_id", "left").select(
        "request_id",
        "feed_id",
        "mode",
        "start_date",
        "end_date",
        F.coalesce("known", F.lit(False)).alias("known"),
        start.alias("start"),
        F.when(F.col("end_date").isNull(), start).otherwise(end).alias("end"),
    )
    reason = (
        F.when(~F.col("known"), F.lit("unknown_feed"))
        .when(F.col("start").isNull() | (F.col("end_date").isNotNull() & F.col("end").isNull()), F.lit("bad_date"))
        .when(F.col("start") > F.col("end"), F.lit("start_after_end"))
    )
    return rows.withColumn("reason", reason)


def invalid_load_requests(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    return (
        classify_requests(requests, feeds)
        .where(F.col("reason").isNotNull())
        .select("request_id", "feed_id", "reason")
    )


def requested_pairs(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per (feed_id, ds) covered by a valid request, with all_backfill.

    ``all_backfill`` is true when every request covering the pair is a backfill;
    resubmitted duplicates collapse in the grouping.
    """
    valid = classify_requests(requests, feeds).where(F.col("reason").isNull())
    return (
        valid.select("feed_id", "mode", F.explode(F.sequence("start", "end")).alias("ds"))
        .groupBy("feed_id", "ds")
        .agg(F.bool_and(F.col("mode") == "backfill").alias("all_backfill"))
    )


def load_outcomes(
    pairs: DataFrame, runs: DataFrame, records: DataFrame, skip: Column | None = None, failed_dates: list[str] | None = None
) -> DataFrame:
    """outcome and records for (feed_id, ds) pairs given extraction runs and staged records.

    'skipped' where ``skip`` holds; else 'loaded' with a counting run; else 'failed'
    when any run exists, or the load of its date broke off; else 'no_data'. records counts staged
    rows when loaded.
    """
    run_pairs = runs.select(
        "feed_id", F.col("ds").try_cast("date").alias("ds"), "counts"
    ).groupBy("feed_id", "ds").agg(F.bool_or("counts").alias("has_counting"), F.bool_or(F.lit(True)).alias("has_run"))
    staged_n = records.groupBy("feed_id", "ds").agg(F.count("*").alias("n"))
    joined = pairs.join(run_pairs, ["feed_id", "ds"], "left").join(staged_n, ["feed_id", "ds"], "left")
    loaded = F.coalesce(F.col("has_counting"), F.lit(False))
    broken = F.date_format("ds", "yyyy-MM-dd").isin(failed_dates or [])
    outcome = F.when(loaded, F.lit("loaded")).when(broken | F.coalesce("has_run", F.lit(False)), F.lit("failed"))
    outcome = outcome.otherwise(F.lit("no_data"))
    if skip is not None:
        outcome = F.when(skip, F.lit("skipped")).otherwise(outcome)
        loaded = loaded & ~skip
    return joined.select(
        "feed_id",
        "ds",
        outcome.alias("outcome"),
        F.when(loaded, F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("records"),
    )


def stale_pages(staged: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Staged stems of pairs with a counting run that the counting run did not return."""
    pairs = runs.where("counts").select("feed_id", F.col("ds").try_cast("date").alias("ds"))
    current = pages.select("feed_id", "ds", "source_stem")
    return (
        staged.join(pairs, ["feed_id", "ds"], "left_semi")
        .join(current, ["feed_id", "ds", "source_stem"], "left_anti")
        .groupBy("feed_id", "ds", "source_stem")
        .agg(F.count("*").alias("records"))
    )


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The records that a reload adds and removes, whatever page they stand on.

    One row per distinct record with more copies after the reload ('insert') or before it
    ('delete'), and the number of copies. Both sides go through one aggregation.
    """
    record = ["feed_id", "ds", *SALES_FIELD_NAMES]
    counted = before.select(*record, F.lit(-1).alias("n")).unionByName(after.select(*record, F.lit(1).alias("n")))
    change = counted.groupBy(*record).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    kind = F.when(F.col("n") > 0, F.lit("insert")).otherwise(F.lit("delete"))
    return change.select(*record, kind.alias("change"), F.abs("n").alias("copies"))


def files_of_feeds(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add feed_id and the date ds to raw-zone files; files of other folders are left out.

    A folder that several feeds name belongs to the lowest feed_id.
    """
    owners = feeds.groupBy("conn_id").agg(F.min("feed_id").alias("feed_id"))
    dated = files.withColumn("ds", _strict_date(F.col("ds"))).where(F.col("ds").isNotNull())
    return dated.join(owners, "conn_id")


def due_files(files: DataFrame, staged: DataFrame) -> DataFrame:
    """The files of every page that staging lacks, or that has a file newer than its records.

    files has feed_id, ds, source_stem and modified_at; staged has loaded_at beside the same
    keys. Files that share these keys form one page and are due together.
    """
    page = ["feed_id", "ds", "source_stem"]
    changed = files.groupBy(*page).agg(F.max("modified_at").alias("changed_at"))
    loaded = staged.groupBy(*page).agg(F.max("loaded_at").alias("loaded_at"))
    current = changed.join(loaded, page).where(F.col("changed_at") <= F.col("loaded_at"))
    return files.join(current, page, "left_anti")


def record_drops(loads: DataFrame, before: int = 7) -> DataFrame:
    """Loads with fewer than half of the records that the loads before them usually had.

    ``loads`` has feed_id, ds and records. Usual is the lower median over so many loads of the feed
    just before this one; a load with fewer than that before it is left out.
    """
    earlier = Window.partitionBy("feed_id").orderBy("ds").rowsBetween(-before, -1)
    last = F.array_sort(F.collect_list("records").over(earlier))
    usual = F.when(F.size(last) == before, F.get(last, F.lit((before - 1) // 2)))
    rows = loads.select("feed_id", "ds", "records", usual.alias("usual"))
    return rows.where(2 * F.col("records") < F.col("usual"))
