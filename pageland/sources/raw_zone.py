"""The raw zone: selecting page files from a listing, and reading landed pages back.

Two layouts are supported:

* a *listing* of an existing raw zone (path, size, directory flag and the file
  text), laid out as ``raw/<conn_id>/<ds>/<name>``; the convert step reads every
  non-directory entry directly inside a date folder whose name ends with ``.json``
  in any letter case, including empty files and names starting with ``_`` or ``.``;
* the zone this library lands (:mod:`pageland.sinks.zones`): JSON page documents
  partitioned by ``conn_id`` and ``ds``, read with partition pruning on ``ds``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.sources.tables import read_loads, read_or_empty

# Stem = name without its last extension; a name made of leading dots plus one
# extension-like part (".json") has no extension, as with os.path.splitext.
STEM_PATTERN = r"^(\.*[^.].*)\.[^.]*$"
# Page number of a stem sales_<YYYY-MM-DD>_<digits>.
PAGE_PATTERN = r"^sales_[0-9]{4}-[0-9]{2}-[0-9]{2}_([0-9]+)$"


def file_stem(name: Column) -> Column:
    stem = F.regexp_extract(name, STEM_PATTERN, 1)
    return F.when(stem == "", name).otherwise(stem)


def stem_page(stem: Column) -> Column:
    digits = F.regexp_extract(stem, PAGE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def _segments(path: Column) -> Column:
    return F.split(path, "/")


def listing_entries(listing: DataFrame) -> DataFrame:
    """Listing rows that lie below a date folder ``raw/<conn_id>/<ds>/``, with their parts."""
    parts = _segments(F.col("path"))
    return listing.where(F.size(parts) >= 4).select(
        "*",
        F.get(parts, 1).alias("conn_id"),
        F.get(parts, 2).alias("ds_text"),
        F.element_at(parts, -1).alias("name"),
        (F.size(parts) == 4).alias("direct"),
    )


def selection_flag() -> Column:
    """True for entries the convert step reads (direct, not a directory, *.json any case)."""
    return F.col("direct") & ~F.col("is_dir") & F.lower(F.col("name")).endswith(".json")


def select_json_files(listing: DataFrame, *extra: str) -> DataFrame:
    """path, conn_id, ds (text), source_stem, page and content of every selected file.

    ``extra`` names further columns of the listing to keep.
    """
    entries = listing_entries(listing).where(selection_flag())
    stem = file_stem(F.col("name"))
    return entries.select(
        "path",
        "conn_id",
        F.col("ds_text").alias("ds"),
        stem.alias("source_stem"),
        stem_page(stem).alias("page"),
        "size_bytes",
        "content",
        *extra,
    )


def zone_inventory(listing: DataFrame) -> DataFrame:
    """Per date folder: entries below it, selected files, skipped, empty files, bytes."""
    entries = listing_entries(listing).withColumn("selected", selection_flag())
    sel = F.col("selected")
    return (
        entries.groupBy("conn_id", F.col("ds_text").alias("ds"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(sel).alias("selected"),
            F.count_if(sel & (F.col("size_bytes") == 0)).alias("empty_files"),
            F.coalesce(F.sum(F.when(sel, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("selected_bytes"),
        )
        .select(
            "conn_id",
            "ds",
            "entries",
            "selected",
            (F.col("entries") - F.col("selected")).alias("skipped"),
            "empty_files",
            "selected_bytes",
        )
    )


def read_landed_pages(spark: SparkSession, raw_dir: str, dates: list[str] | None = None,
                      loads: list[str] | None = None) -> DataFrame:
    """Pages landed by :func:`pageland.sinks.zones.write_raw_pages`, of all loads or the given ones.

    Columns: load_id, conn_id, ds (date), feed_id, page, source_stem, body. With ``dates`` only
    those ``ds=`` folders are read (partition pruning). A zone that nothing has
    landed in yet is empty.
    """
    schema = "feed_id bigint, page int, source_stem string, body string, load_id string, ds date, conn_id string"
    df = read_or_empty(spark, raw_dir, schema, "json") if loads is None else read_loads(spark, raw_dir, schema, loads, "json", dates)
    if dates is not None:
        df = df.where(F.col("ds").isin([F.lit(d).cast("date") for d in dates]))
    return df


def folder_entries(folders: DataFrame) -> DataFrame:
    """What lies directly in each folder: path, is_dir and size_bytes. A missing folder is empty."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                store, path = FileSystem.from_uri(folder)
                found = store.get_file_info(FileSelector(path, allow_not_found=True))
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([f"{folder}/{f.base_name}" for f in found], pa.string()),
                        "is_dir": pa.array([f.type == FileType.Directory for f in found], pa.bool_()),
                        "size_bytes": pa.array([f.size for f in found], pa.int64()),
                    }
                )

    return folders.select("path").mapInArrow(entries, "path string, is_dir boolean, size_bytes bigint")


def read_page_folder(spark: SparkSession, root: str) -> DataFrame:
    """The page files below ``root/<feed folder>/<date>/``, shaped like a listing with contents.

    Spark's own file readers skip names that begin with ``_`` or a dot, and a page may have
    such a name; so executors list and read the files through Arrow. The tree is listed level
    by level, each spread over the cluster. A file that isn't UTF-8 has null content.
    """
    tasks = spark.sparkContext.defaultParallelism

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read()
                try:
                    text = data.decode()
                except UnicodeDecodeError:
                    text = None
                shown = "/".join(["raw", *row["path"].split("/")[-3:]])
                yield pa.RecordBatch.from_pylist(
                    [{"path": shown, "is_dir": False, "size_bytes": row["size_bytes"], "content": text}], schema=schema
                )

    schema = pa.schema([("path", pa.string()), ("is_dir", pa.bool_()), ("size_bytes", pa.int64()), ("content", pa.string())])
    level = spark.createDataFrame([(root.rstrip("/"),)], "path string")
    for _ in range(2):
        level = folder_entries(level).where("is_dir").repartition(tasks, "path")
    files = folder_entries(level).where(~F.col("is_dir") & F.lower("path").endswith(".json"))
    return files.repartition(tasks, "path").mapInArrow(contents, "path string, is_dir boolean, size_bytes bigint, content string")
