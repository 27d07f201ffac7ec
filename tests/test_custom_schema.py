"""Records under schemas of the caller, against a plain-Python reading of the same schema."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from pageland import catalog
from pageland.config import new_work_dir
from pageland.operators import staging
from pageland.operators.runs import Extraction
from pageland.plans.custom import judge_with_schema, stage_with_schema
from pageland.sources import tables
from tests import brute

LIMITS = {"int": 2**31, "long": 2**63}


class Bad(Exception):
    pass


def read(value, kind):
    if isinstance(kind, list):
        return None if value is None else read(value, next(k for k in kind if k != "null"))
    if isinstance(kind, dict) and kind["type"] == "array":
        if not isinstance(value, list):
            raise Bad
        return [read(v, kind["items"]) for v in value]
    if isinstance(kind, dict):
        if not isinstance(value, dict):
            raise Bad
        out = {}
        for f in kind["fields"]:
            if f["name"] not in value and "default" not in f:
                raise Bad
            out[f["name"]] = read(value[f["name"]], f["type"]) if f["name"] in value else f["default"]
        return out
    if kind == "string" and isinstance(value, str):
        return value
    if kind in LIMITS and type(value) is int and -LIMITS[kind] <= value < LIMITS[kind]:
        return value
    raise Bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extended_sales(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    runs = brute.runs_table(brute.load(base, "responses"), brute.load(base, "feeds"))
    schema, want = json.loads(catalog.EXTENDED_SALES), Counter()
    for page in brute.accepted_pages(runs):
        try:
            rows = json.loads(page["body"], parse_constant=brute._reject_constant)
            records = [read(r, schema) for r in (rows if isinstance(rows, list) else [None])]
        except (Bad, ValueError, TypeError):
            continue
        for r in records:
            meta = r.pop("meta") or {"store": {"id": None, "tags": None}, "coupon": None}
            want[str((page["ds"], page["feed_id"], page["source_stem"], *r.values(), *meta["store"].values(), meta["coupon"]))] += 1
    found = Counter(str((str(r[0]), *r[1:])) for r in catalog.stage_custom_schema(spark, base).collect())
    assert sum(want.values()) > 100 and found == want


def test_the_sales_schema_is_the_default(spark, small):
    pages = Extraction(tables.responses(spark, small), tables.feeds(spark, small)).materialized().pages()
    rows = stage_with_schema(pages, new_work_dir(spark, "default-schema"))
    want = staging.staged_records(pages)
    assert Counter(rows.select(want.columns).collect()) == Counter(want.collect())


@pytest.mark.parametrize(("record", "verdict"), [
    ('{"a": 1, "b": {"c": ["x"]}}', (None, None)),
    ('{"a": null, "b": {"c": []}}', ("a", "null_field")),
    ('{"b": {"c": []}}', ("a", "missing_field")),
    ('{"a": 2147483648, "b": {"c": []}}', ("a", "out_of_range")),
    ('{"a": 1.0, "b": {"c": []}}', ("a", "wrong_type")),
    ('{"a": 1, "b": {"c": ["x", 2]}}', ("b.c", "wrong_type")),
    ('{"a": 1, "b": {"c": ["x", null]}}', ("b.c", "null_field")),
    ('{"a": 1, "b": []}', ("b", "wrong_type")),
    ('{"a": 1, "b": {}}', ("b.c", "missing_field")),
    ("null", (None, "not_object")),
    ("[]", (None, "not_object")),
])
def test_violations_name_the_nested_field(spark, record, verdict):
    inner = {"type": "record", "name": "B", "fields": [{"name": "c", "type": {"type": "array", "items": "string"}}]}
    schema = {"type": "record", "name": "A", "fields": [{"name": "a", "type": "int"}, {"name": "b", "type": inner}]}
    pages = spark.createDataFrame([("2022-08-09", 1, "s", f"[{record}]")], "ds string, feed_id long, source_stem string, body string")
    row = judge_with_schema(pages, schema).first()
    assert (row["field"], row["reason"]) == verdict


def test_unions_of_several_types_are_refused(spark):
    pages = spark.createDataFrame([], "ds string, feed_id long, source_stem string, body string")
    with pytest.raises(ValueError):
        judge_with_schema(pages, {"type": "record", "name": "A", "fields": [{"name": "a", "type": ["int", "string"]}]})


def test_bodies_are_parsed_once(spark, small):
    """A second parse would show as more parse expressions than the one plan needs."""
    pages = tables.responses(spark, small).selectExpr("feed_id", "ds", "'s' source_stem", "body")
    for report in (staging.rejected_pages(pages), staging.record_keys(pages), staging.staged_records(pages)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1, plan


def test_files_are_grouped_by_date(spark, tmp_path):
    """Many feeds of one date share a file; the records still say which feed they are from."""
    body = '[{"purchase_date": "2022-11-25", "product": "cup", "price": 3}]'
    pages = spark.range(20).selectExpr("date'2022-11-25' ds", "id feed_id", "'page' source_stem", f"'{body}' body")
    staged = stage_with_schema(pages, str(tmp_path))
    assert sorted(r["feed_id"] for r in staged.collect()) == list(range(20))
    assert [f.parent.name for f in tmp_path.glob("stg/**/*.avro")] == ["ds=2022-11-25"]
