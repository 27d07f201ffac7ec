"""Structured Streaming jobs over captured responses and raw-zone listings.

Captured responses arrive late, repeated and out of order, and a later complete run
of a (feed, date) replaces an earlier one, so a record can only be staged once the
run it belongs to has ended. The jobs therefore keep the capture itself as state:
each micro-batch is appended to a capture table under the checkpoint folder (keyed
by batch id, so a replayed batch overwrites its own files), and the dates the
batch touched are reloaded from the capture with the batch load job. The streaming
checkpoint plus these idempotent writes make any restart converge to the same
zone, and nothing is dropped for lateness.

The hourly status counts are a plain streaming aggregation (state-store
de-duplication by response_id, then counts in complete mode).
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.operators import monitoring, sales, staging
from pageland.operators.runs import Extraction
from pageland.plans import loads as jobs
from pageland.plans.expiry import expire_loads
from pageland.schema import AVRO, SALES_FIELD_NAMES
from pageland.sinks import zones
from pageland.sources import raw_zone


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``path``, in file order.

    A batch takes all files that wait, since each one reloads the dates it touches: after a
    backlog, a batch for every file would load the same dates again and again.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def _capture(batch: DataFrame, batch_id: int, capture_dir: str) -> list[str]:
    """Append the batch to the capture table (idempotently) and return the dates it touched."""
    rows = batch.hint("rebalance", "ds")  # few files for each date, however many the batch came in
    rows.write.mode("overwrite").partitionBy("ds").parquet(f"{capture_dir}/batch_id={batch_id}")
    return [r.ds for r in batch.select("ds").distinct().collect()]


def _captured(batch: DataFrame, capture_dir: str, dates: list[str]) -> DataFrame:
    """All that was captured for the dates; only their folders are read."""
    captured = batch.sparkSession.read.schema(batch.schema).parquet(capture_dir)
    return captured.where(F.col("ds").isin(dates)).select(*batch.columns)


def stage_responses_stream(stream: DataFrame, feeds: DataFrame, zones_: jobs.Zones, state_dir: str,
                           once: bool = True, grace: timedelta = timedelta(days=30)) -> None:
    """Keep the staging zone equal to batch staging over everything captured so far.

    A batch writes only the feeds and dates whose pages it changed. What this stream replaced
    longer than ``grace`` ago is deleted from the dates that a batch touches.
    """
    capture_dir = f"{state_dir}/capture"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = _capture(batch, batch_id, capture_dir)
        if dates:
            jobs.load(spark, _captured(batch, capture_dir, dates), feeds, zones_, dates=dates, only_changed=True)
            expire_loads(spark, zones_, datetime.now(UTC), grace, dates=dates)

    _run(stream, handle, f"{state_dir}/checkpoint", once)


def daily_totals_stream(stream: DataFrame, feeds: DataFrame, totals_dir: str, state_dir: str,
                        once: bool = True) -> None:
    """Keep per-feed daily revenue equal to the batch figures over everything captured.

    Every (feed, date) of a touched date is rewritten, with zero-record pairs kept as
    rows so a date whose records vanished is overwritten too; readers drop them.
    """
    capture_dir = f"{state_dir}/capture"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = _capture(batch, batch_id, capture_dir)
        if not dates:
            return
        ex = Extraction(_captured(batch, capture_dir, dates), feeds).materialized()
        totals = sales.sales_summary(staging.staged_records(ex.pages()))
        pairs = ex.runs.select("feed_id", "ds").distinct()
        rows = pairs.join(totals, ["feed_id", "ds"], "left").na.fill(0, ["records", "revenue", "clients", "negative"])
        zones.write_table(zones.side_by_side(rows, "ds"), totals_dir, ["ds"])

    _run(stream, handle, f"{state_dir}/checkpoint", once)


def status_counts_stream(stream: DataFrame, counts_dir: str, state_dir: str, once: bool = True) -> None:
    """Hourly response counts by feed and status; each response_id counted once, none dropped."""
    unique = stream.select("response_id", "feed_id", "status", "fetched_at").dropDuplicates(["response_id"])
    counts = unique.groupBy(
        "feed_id", monitoring.utc_hour_start(F.col("fetched_at")).alias("window_start"), "status"
    ).agg(F.count("*").alias("responses"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()


def raw_file_ingest_stream(stream: DataFrame, stage_dir: str, rejects_dir: str, state_dir: str,
                           once: bool = True) -> None:
    """Stage each selected raw-zone file once, in the batch that lists it.

    Each batch writes into its own ``batch_id=`` folder with overwrite, so a batch
    replayed after a restart replaces its own output and no file is staged twice. The records of a
    date's page files share a few Avro files, in which ``conn_id`` and ``source_stem`` name their page.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = raw_zone.select_json_files(batch).select(
            "conn_id", F.col("ds").try_cast("date").alias("ds"), "source_stem", "path", F.col("content").alias("body")
        )
        judged = staging.with_records(staging.judge_pages(files)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = staging.explode_records(judged, ["conn_id", "ds", "source_stem"])
            (
                records.select(*SALES_FIELD_NAMES, "source_stem", "conn_id", "ds")
                .hint("rebalance", "ds")
                .write.mode("overwrite")
                .format(AVRO)
                .option("avroSchema", zones.sales_avro_schema(with_file=True))
                .partitionBy("ds")
                .save(f"{stage_dir}/batch_id={batch_id}")
            )
            rejects = judged.where(F.col("reason").isNotNull()).select(
                "path", "conn_id", "ds", "source_stem", "pos", "field", "reason"
            )
            rejects.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    _run(stream, handle, f"{state_dir}/checkpoint", once)
