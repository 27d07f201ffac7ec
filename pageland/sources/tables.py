"""Readers for the captured input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pageland.config import new_work_dir

TABLES = ("feeds", "responses", "raw_files", "staged_sales", "audit_marks", "load_requests")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "responses")


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")


def staged_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_sales")


def audit_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "audit_marks")


def load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_requests")


def raw_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_files")


def read_or_empty(spark: SparkSession, path: str | list[str], schema: str, kind: str = "parquet", **options: str) -> DataFrame:
    """The table at path, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).options(**options).format(kind).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_loads(spark: SparkSession, folder: str, schema: str, loads: list[str], kind: str = "parquet",
               dates: list[str] | None = None) -> DataFrame:
    """What the named loads hold of a zone with a folder for each ``load_id``.

    Other loads are not even listed, so reads don't slow down with the number of reruns. With
    ``dates`` only those ``ds`` folders are listed; they must lie right below the load's.
    """
    if not loads:
        return spark.createDataFrame([], schema)
    chosen = lambda name, values: f"{name}={{{','.join(sorted(values))}}}"
    path = "/".join([folder, chosen("load_id", loads), *([chosen("ds", dates)] if dates else [])])
    return read_or_empty(spark, path, schema, kind, basePath=folder)


def saved_keys(keys: DataFrame, label: str) -> DataFrame:
    """The same keys from a table of their own, computed once.

    Spark knows a table's size, so it sends few keys to the page bodies they are joined with. Of a
    checkpoint it doesn't, and would shuffle the bodies, all those of a hot date to one task.
    """
    path = new_work_dir(keys.sparkSession, label)
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)
