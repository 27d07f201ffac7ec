"""Loads over the whole capture: every run in order, the staging zone of an earlier day, one history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageland.config import prepare
from pageland.operators import staging
from pageland.operators.loads import files_of_feeds, latest_marks
from pageland.operators.runs import Extraction
from pageland.plans import loads as jobs
from pageland.schema import STAGED_COLUMNS
from pageland.sources import raw_zone
from pageland.sources.tables import saved_keys

PAIR = jobs.PAIR


def replay_runs(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: jobs.Zones) -> None:
    """Load every complete run of the capture, the earlier ones of a date first, as if on its day.

    The first runs of all dates make one load, the second ones the next, and so on, so there are
    as many loads as the most often fetched date has complete runs.
    """
    prepare(spark)
    runs = Extraction(responses, feeds).materialized().runs.where("complete")
    order = Window.partitionBy(*PAIR).orderBy("started_at", "run_id")
    turns = saved_keys(runs.select("run_id", F.row_number().over(order).alias("turn")), "turns")
    for turn in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        mine = turns.where(F.col("turn") == turn).select("run_id")
        jobs.load(spark, responses.join(mine, "run_id", "left_semi"), feeds, zones_)


def load_until_any_error(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: jobs.Zones) -> jobs.LoadResult:
    """Load every run up to whatever ended it, later runs over earlier ones, page by page.

    Any error quietly counts as the end of the data, and no run has too many pages. A page keeps
    its earlier records when a later run doesn't get it, or gets a version that staging rejects;
    that version goes to quarantine. ``runs`` of the result says how each run ended. Responses may
    come from a capture or from :func:`pageland.plans.live.fetch`.
    """
    prepare(spark)
    ex = Extraction(responses, feeds).materialized()
    ex.runs = ex.runs.checkpoint(eager=True)
    pages = ex.pages_until_error().join(ex.runs.select("run_id", "started_at"), "run_id")
    judged = staging.judge_pages(pages.select(*jobs.STAGE_KEYS, "run_id", "started_at", "body"))
    judged = staging.with_records(judged).persist()
    try:
        good = judged.where(F.col("reason").isNull())
        last = good.groupBy(*jobs.STAGE_KEYS).agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("last"))
        chosen = judged.join(last, jobs.STAGE_KEYS, "left").where(F.col("reason").isNotNull() | (F.col("run_id") == F.col("last")))
        pairs = ex.runs.select(*PAIR, F.lit(None).cast("bigint").alias("run_id"), F.lit(jobs.ADOPTED).alias("raw_id")).distinct()
        result = jobs.LoadResult(pairs=pairs, zones=zones_, runs=ex.runs)
        return jobs.publish(spark, result, chosen.drop("started_at", "last", "run_id"))
    finally:
        judged.unpersist()


def sales_as_of(responses: DataFrame, feeds: DataFrame, as_of: datetime | str) -> DataFrame:
    """The staged sales as they stood at a moment: only responses that had come by then count."""
    known = responses.where(F.col("fetched_at") < F.lit(as_of).cast("timestamp"))
    return staging.staged_records(Extraction(known, feeds).materialized().pages())


def loaded_since(marks: DataFrame, staged: DataFrame, since: datetime | str) -> tuple[DataFrame, datetime | None]:
    """The staged rows of every feed and date marked as loaded since then, and the next ``since``.

    Dates without a mark are hidden, since their load never finished. The marks choose the dates,
    of which there is one a day, so a zone partitioned by ds opens no other folders.
    """
    recent = latest_marks(marks).where(F.col("loaded_at") >= F.lit(since).cast("timestamp"))
    dates = [r["ds"] for r in recent.select("ds").distinct().collect()]
    rows = staged.where(F.col("ds").isin(dates)).join(recent.select(*PAIR), PAIR, "left_semi")
    newest = marks.agg(F.max("loaded_at")).first()[0]
    return rows, newest


def sales_history(spark: SparkSession, responses: DataFrame, feeds: DataFrame, listing: DataFrame, staged: DataFrame,
                  folder: str) -> DataFrame:
    """One history from the API capture, an old raw zone and an old staging zone, as a table by ds.

    The first source that covers a feed and date gives all its records, even if it has none.
    """
    prepare(spark)
    ex = Extraction(responses, feeds).materialized()
    by_api = ex.runs.where("counts").select(*PAIR)
    files = files_of_feeds(raw_zone.select_json_files(listing), feeds)
    by_files = files.select(*PAIR).distinct()
    old_files = files.join(by_api, PAIR, "left_anti").withColumnRenamed("content", "body")
    parts = {
        "api": staging.staged_records(ex.pages()),
        "raw": staging.staged_records(old_files),
        "staged": staged.join(by_api.unionByName(by_files), PAIR, "left_anti"),
    }
    for source, rows in parts.items():
        rows = rows.select(*STAGED_COLUMNS, F.lit(source).alias("source"))
        rows.hint("rebalance", "ds").write.mode("append").partitionBy("ds").parquet(folder)
    return spark.read.parquet(folder).select(*STAGED_COLUMNS, "source")
