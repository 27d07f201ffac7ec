"""Bodies that must or must not parse as exactly one JSON document; all are made up."""

import pytest

from pyspark.sql import functions as F

from pageland.functions.records import parse_document, sound_records
from pageland.functions.sound_pages import read_sound_pages
from pageland.operators.staging import judge_pages, with_records

RECORD = '{"purchase_date": "2022-08-09", "product": "pen", "price": 5}'


@pytest.mark.parametrize(
    "body, reason",
    [
        (f"[{RECORD}]", None),
        ("[]", None),
        (f" [{RECORD}] \n", None),
        (f"[{RECORD}]]", "malformed_json"),
        (f"[{RECORD}]] x", "malformed_json"),
        (f"[{RECORD}] x", "malformed_json"),
        (f"[{RECORD}],[]", "malformed_json"),
        (f'[{RECORD}],"#end#"]', "malformed_json"),
        (f"[{RECORD}", "malformed_json"),
        ("", "malformed_json"),
        (None, "malformed_json"),
        (RECORD, "not_array"),
        ("[1]", "not_object"),
        (f"[{RECORD}, {RECORD.replace('5', '9' * 40)}]", "out_of_range"),
        (f"[{RECORD.replace('5', '-' + '9' * 20)}]", "out_of_range"),
        (f"[{RECORD.replace('5', '9' * 20 + '.0')}]", "wrong_type"),
        (f"[{RECORD.replace('5', '1e30')}]", "wrong_type"),
    ],
)
def test_body(spark, body, reason):
    pages = spark.createDataFrame([(1, body)], "page int, body string")
    assert judge_pages(pages).first()["reason"] == reason


def test_kept_pages_hold_plain_records(spark):
    """Pages to keep have typed records, not variants that repeat the page's keys for each value."""
    body = '[{"purchase_date": "2022-11-25", "product": "cup", "price": 3, "extra": [1, 2]}]'
    kept = with_records(judge_pages(spark.createDataFrame([(body,), ("[1]",)], "body string")))
    assert "variant" not in kept.schema.simpleString()
    records = [r["records"] for r in kept.collect()]
    assert [tuple(r) for r in records[0]] == [("", "2022-11-25", "cup", 3)] and records[1] is None


@pytest.mark.parametrize(
    "change, sound",
    [
        (("5", '5, "client": "eve", "meta": {"price": "x", "tags": ["a", {"b": 1}]}'), True),
        (("5", '5, "client": null'), False),
        (("5", "5.0"), False),
        (("5", "3000000000"), False),
        (('"pen"', "null"), False),
        (('"pen"', "7"), False),
        ((', "price": 5', ""), False),
    ],
)
def test_sound_pages_are_read_in_one_pass(spark, change, sound):
    """Only pages with a violation are looked at record by record, whatever other keys they hold."""
    pages = spark.createDataFrame([(f"[{RECORD}, {RECORD.replace(*change)}]",)], "body string")
    records = pages.select(parse_document(F.col("body")).alias("page")).select(sound_records(F.col("page")).alias("records")).first()[0]
    assert (records is not None and len(records) == 2) == sound


@pytest.mark.parametrize(
    "change, sound",
    [
        (("5", '5, "client": "eve", "meta": {"store": {"tags": [{"price": null}]}}'), True),
        (("5", '"x", "price": 5'), True),
        (("5", '5, "price": "x"'), False),
        (("5", '5, "client": null'), False),
        (("5", '5, "extra": NaN'), False),
        (("5", "true"), False),
        (("5", "2147483648"), False),
        (("pen", "\\ud83d"), False),
        (("}", "}]"), False),
        (("{", "7, {"), False),
        ((', "price": 5', ""), False),
    ],
)
def test_sound_pages_need_no_closer_look(spark, change, sound):
    """A page is read at once, whatever other keys it holds, or its body is left for the rules."""
    body = f"[{RECORD}, {RECORD.replace(*change)}]"
    left, records = read_sound_pages(spark.createDataFrame([(body,)], "body string"), "body", "records").first()
    assert (left is None, records is not None) == (sound, sound)
    assert not sound or [r["price"] for r in records] == [5, 5]
