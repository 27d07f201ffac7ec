"""Table helpers the operators share: written intermediates, row removal and running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageland.config import new_work_dir

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Words of a text: split at white space, without the empty edges."""
    parts = F.split(text, f"[{SPACE}]+")
    edges = text.rlike(rf"\A[{SPACE}]").cast("int") + text.rlike(rf"[{SPACE}]\z").cast("int")
    return F.when(text.rlike(WORD), F.size(parts) - edges).otherwise(0).cast("long")


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    This cuts the lineage: a lost executor costs no recomputation, and rows that depend on
    how a stage was partitioned stay as they were first computed.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def without_copies(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of docs that copies doesn't name, with all their columns.

    ``copies`` gets doc_id and text of every row and returns the doc_id of the rows to drop. A row
    whose doc_id is missing, or that shares it with another row, goes by a number of its own there,
    higher than any id, so each row is judged by its own text.
    """
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 or doc_id is null")
    ids = written(ids.select(F.col("doc_id").alias("_shared")), "shared-ids")
    rows = docs.withColumn("_row", F.col("doc_id").cast("long"))
    if not ids.isEmpty():
        # Written once, so that a row keeps its number.
        odd = docs.join(ids, same, "left_semi").withColumn("_row", F.lit(1 << 62) + F.monotonically_increasing_id())
        rows = rows.join(ids, same, "left_anti").unionByName(written(odd, "rows-with-shared-ids"))
    dropped = copies(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def running_total(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add the sum of value over all rows up to and including each row, in the given order.

    The rows are range-partitioned by the order, so a value that a third of all rows share in
    the first column is spread over many tasks. Each task sums its own range; the totals of
    the ranges, one row each, are then added. The order should tell all rows apart; rows that
    tie in it get their sums in any order.
    """
    part, before = f"{total}_range", f"{total}_before"
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, *order).withColumn(part, F.spark_partition_id())
    ranged = written(ranged, "ranges")
    sums = ranged.groupBy(part).agg(F.sum(value).alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn(total, F.sum(value).over(within)).join(F.broadcast(sums), part)
    return summed.withColumn(total, F.col(total) + F.col(before)).drop(part, before)
