"""Writers for the raw zone, the Avro staging zone, quarantine and the tables of marks.

Nothing is overwritten. Each load adds its rows under a ``load_id`` of its own, and its audit
marks, written last, make them the ones that readers see. A load that stops before its marks
leaves everything as it was.
"""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.schema import AVRO, REJECT_COLUMNS, SALES_FIELD_NAMES, sales_avro_schema

RAW_PARTITIONS = ["load_id", "ds", "conn_id"]
STAGE_PARTITIONS = ["load_id", "ds"]

# Loads that this process has written, as (folder, load_id); only these may it delete again.
_written_here: set[tuple[str, str]] = set()


def new_load_id() -> str:
    """A unique name for a load; later loads sort after earlier ones."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def side_by_side(rows: DataFrame, *partitions: str) -> DataFrame:
    """Small rows laid out for one small file in each folder, with the folders written side by side.

    Left to itself, Spark packs so few rows into one task, which then opens all files in turn.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *partitions)


def write_raw_pages(pages: DataFrame, raw_dir: str, load_id: str, one_file_per_page: bool = False,
                    by_feed: bool = True) -> None:
    """Land accepted pages under ``raw_dir/load_id=<load>/ds=<date>/conn_id=<feed folder>/``.

    Each page is one JSON document {feed_id, page, source_stem, body}, one per line,
    with the body kept exactly as received. By default a date's pages are packed
    into a few files: at scale one file per 10 KB page means billions of files to
    commit, list and open. ``one_file_per_page=True`` writes each page as its own
    file (``maxRecordsPerFile=1``), as a per-page file layout requires.

    Without ``by_feed`` all feeds of a date share its files, and ``conn_id`` is null: the number of
    files then follows the data and the dates, not the feeds.
    """
    _written_here.add((raw_dir, load_id))
    rows = pages.withColumn("load_id", F.lit(load_id))
    if not by_feed:
        rows = rows.withColumn("conn_id", F.lit(None).cast("string"))
    rows = rows.select("feed_id", "page", "source_stem", "body", *RAW_PARTITIONS)
    if not one_file_per_page:
        # Group each date's pages into few files; adaptive execution splits a hot
        # date across tasks and packs small dates together.
        rows = rows.hint("rebalance", *RAW_PARTITIONS)
    writer = rows.write.mode("append")
    if one_file_per_page:
        writer = writer.option("maxRecordsPerFile", 1)
    writer.partitionBy(*RAW_PARTITIONS).json(raw_dir)


def write_staged(records: DataFrame, stage_dir: str, load_id: str, compression: str = "snappy",
                 by: list[Column] | None = None) -> None:
    """Add a load's records as Avro files, a folder per date, whatever the number of pages and feeds.

    Spark chooses the size of the files, unless ``by`` says which of a date's records share one.
    """
    _written_here.add((stage_dir, load_id))
    rows = records.repartition(*by) if by else records.hint("rebalance", "ds")
    rows = rows.withColumn("load_id", F.lit(load_id))
    rows = rows.select(*SALES_FIELD_NAMES, "source_stem", "feed_id", *STAGE_PARTITIONS)
    (
        rows.write.mode("append")
        .format(AVRO)
        .option("avroSchema", sales_avro_schema(with_source=True))
        .option("compression", compression)
        .partitionBy(*STAGE_PARTITIONS)
        .save(stage_dir)
    )


def write_rejects(rejects: DataFrame, rejects_dir: str, load_id: str = "") -> None:
    """Add a load's rejected pages to the quarantine table, Parquet partitioned by ds."""
    rows = rejects.select(*REJECT_COLUMNS, F.lit(load_id).alias("load_id"))
    side_by_side(rows, "ds").write.mode("append").partitionBy("ds").parquet(rejects_dir)


def write_marks(marks: DataFrame, folder: str, *partitions: str) -> None:
    """Add marks, one row per feed and date, in one commit."""
    if partitions:
        marks = side_by_side(marks, *partitions)
    marks.write.mode("append").partitionBy(*partitions).parquet(folder)


def write_table(df: DataFrame, path: str, partitions: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def delete_load(spark: SparkSession, folder: str, load_id: str, ds: date) -> bool:
    """Delete a load's files of one date, if this process wrote the load; say whether it did.

    What another process wrote stays. The folder's name holds the load_id and the date, so that
    the owner of the storage can remove it.
    """
    if (folder, load_id) not in _written_here:
        return False
    load = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/load_id={load_id}")
    store = load.getFileSystem(spark._jsc.hadoopConfiguration())
    deleted = store.delete(spark._jvm.org.apache.hadoop.fs.Path(load, f"ds={ds}"), True)
    if deleted and not store.listStatus(load):
        store.delete(load, False)
    return deleted
