"""Stage accepted pages under a record schema that the caller gives."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.config import prepare
from pageland.functions.avro_rules import converted, spark_type, violation
from pageland.functions.records import elements_of, parse_document
from pageland.schema import AVRO, sales_avro_schema
from pageland.sources.tables import read_or_empty

KEYS = ["ds", "feed_id", "source_stem"]


def judge_with_schema(pages: DataFrame, schema: dict) -> DataFrame:
    """ds, feed_id and source_stem of each page with its records, or with its first violation."""
    parsed = pages.select(*KEYS, parse_document(F.col("body")).alias("_doc"))
    arrays = parsed.select(*KEYS, F.col("_doc").isNull().alias("_malformed"), elements_of(F.col("_doc")).alias("_items"))
    found = F.transform("_items", lambda e, i: F.struct(i.alias("pos"), violation(e, schema).alias("issue")))
    first = F.get(F.filter(found, lambda v: v["issue"].isNotNull()), F.lit(0))
    judged = arrays.select(*KEYS, "_malformed", "_items", first.alias("_bad"))
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed_json"))
        .when(F.col("_items").isNull(), F.lit("not_array"))
        .otherwise(F.col("_bad.issue.reason"))
    )
    judged = judged.select(*KEYS, "_items", F.col("_bad.pos").alias("pos"), F.col("_bad.issue.field").alias("field"), reason.alias("reason"))
    records = F.when(F.col("reason").isNull(), F.transform("_items", lambda e: converted(e, schema)))
    return judged.select(*KEYS, "pos", "field", "reason", records.alias("records"))


def stage_with_schema(pages: DataFrame, folder: str, schema: str | None = None) -> DataFrame:
    """Write the pages' records as Avro under the given record schema and read them back.

    ``folder/stg`` gets the records, partitioned by ds, and ``folder/rejects`` each page that has
    a bad record, with its first violation. ``schema`` is an Avro record schema as JSON, by default
    the one of sales. The result has ds, feed_id, source_stem and the schema's fields.
    """
    spark = pages.sparkSession
    prepare(spark)
    record = json.loads(schema or sales_avro_schema())
    names = [f["name"] for f in record["fields"]]
    page = [{"name": "source_stem", "type": "string", "default": ""}, {"name": "feed_id", "type": "long", "default": 0}]
    stored = {**record, "fields": [*record["fields"], *page]}
    judged = judge_with_schema(pages, record).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = judged.select(*KEYS, F.explode("records").alias("r")).select(*[F.col("r")[n].alias(n) for n in names], "source_stem", "feed_id", "ds")
        rows = rows.hint("rebalance", "ds").write.format(AVRO).option("avroSchema", json.dumps(stored))
        rows.partitionBy("ds").save(f"{folder}/stg")
        bad = judged.where(F.col("reason").isNotNull()).select(*KEYS, "pos", "field", "reason")
        bad.hint("rebalance", "ds").write.partitionBy("ds").parquet(f"{folder}/rejects")
    finally:
        judged.unpersist()
    columns = ", ".join(f"`{f['name']}` {spark_type(f['type'])}" for f in stored["fields"])
    return read_or_empty(spark, f"{folder}/stg", f"{columns}, ds date", AVRO).select(*KEYS, *names)
