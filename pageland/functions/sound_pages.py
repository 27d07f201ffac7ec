"""Reads the pages that have no violation, which are nearly all of them.

Python's JSON parser finds a page's four fields several times faster than VARIANT expressions
do. It decides only what is beyond doubt: every other page is left to the rules in
:mod:`pageland.functions.records`, which name the violation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.schema import SALES_FIELDS

RECORDS = "array<struct<" + ",".join(f"{name}:{kind}" for name, kind, _ in SALES_FIELDS) + ">>"
PYTHON_TYPES = {"string": str, "int": int}
ARROW_TYPES = {"string": pa.string(), "int": pa.int32()}
# Half of a surrogate pair may stand alone in JSON, but has no UTF-8 form.
SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")
# So many pages are held as Python objects at a time.
PAGES_AT_ONCE = 128


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


DECODER = json.JSONDecoder(parse_constant=_refuse)


def sound_columns(body: str | None) -> list[list] | None:
    """The values of each schema field, in record order, or None if the page needs a closer look."""
    if body is None or SURROGATE.search(body):
        return None
    try:
        page = DECODER.decode(body)
    except (ValueError, RecursionError):
        return None
    if type(page) is not list or not {dict}.issuperset(map(type, page)):
        return None
    columns = []
    for name, kind, default in SALES_FIELDS:
        values = [record.get(name, default) for record in page]
        # True and False are of their own type, and an absent value without a default is None.
        if not {PYTHON_TYPES[kind]}.issuperset(map(type, values)):
            return None
        if kind == "int" and values and not (-(2**31) <= min(values) and max(values) < 2**31):
            return None
        columns.append(values)
    return columns


def _records(bodies: list[str | None]) -> pa.ListArray:
    ends, unsound, columns = [0], [], [[] for _ in SALES_FIELDS]
    for body in bodies:
        page = sound_columns(body)
        unsound.append(page is None)
        for column, values in zip(columns, page or []):
            column += values
        ends.append(len(columns[0]))
    fields = [pa.field(name, ARROW_TYPES[kind]) for name, kind, _ in SALES_FIELDS]
    records = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), records, mask=pa.array(unsound))


def read_sound_pages(pages: DataFrame, body: str, records: str) -> DataFrame:
    """Add the records of each sound page, and empty its body; other pages keep theirs and get NULL."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                rows = batch.slice(start, PAGES_AT_ONCE)
                texts = rows.column(body).to_pylist()
                found = _records(texts)
                left = pa.array([None if sound else text for text, sound in zip(texts, found.is_valid().to_pylist())], pa.string())
                columns = [left if name == body else rows.column(name) for name in rows.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, found], [*rows.schema.names, records])

    schema = pages.withColumn(records, F.lit(None).cast(RECORDS)).schema
    return pages.mapInArrow(read, schema)
