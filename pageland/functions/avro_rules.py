"""Check and convert JSON records under any Avro record schema, with column expressions.

A schema may nest records and arrays, and make a value optional with a union of null and one other
type. The rules are those of :mod:`pageland.functions.records`, at every depth: an absent field
takes its default or is missing, null is good only where the schema allows it, and a value must
have the type of its field as written. Other keys are ignored. A violation names the field by its
path, such as ``meta.store.id``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageland.functions.records import let

# Avro type: Spark type, and the types that a JSON value may have in a VARIANT.
PRIMITIVES = {
    "string": ("string", "STRING"),
    "boolean": ("boolean", "BOOLEAN"),
    "int": ("int", "BIGINT"),
    "long": ("bigint", "BIGINT"),
    "float": ("float", "BIGINT|DECIMAL.*|DOUBLE"),
    "double": ("double", "BIGINT|DECIMAL.*|DOUBLE"),
}


def simplified(kind: str | list | dict) -> tuple[str | dict, bool]:
    """The type without its null branch, and whether it had one."""
    if isinstance(kind, list):
        others = [k for k in kind if k != "null"]
        if len(others) != 1:
            raise ValueError(f"a union must be of null and one other type, not {kind}")
        return simplified(others[0])[0], len(others) < len(kind)
    if isinstance(kind, dict) and kind["type"] not in ("record", "array"):
        kind = kind["type"]
    if isinstance(kind, str) and kind not in PRIMITIVES:
        raise ValueError(f"the type {kind} is not supported")
    return kind, False


def spark_type(kind: str | list | dict) -> str:
    """The Spark type that holds values of an Avro type."""
    kind, _ = simplified(kind)
    if isinstance(kind, str):
        return PRIMITIVES[kind][0]
    if kind["type"] == "array":
        return f"array<{spark_type(kind['items'])}>"
    return f"struct<{','.join(f'`{f["name"]}`:{spark_type(f["type"])}' for f in kind['fields'])}>"


def fields_of(value: Column, record: dict) -> Column:
    """The record's fields as a struct of variants: null where absent, all null if no object."""
    names = ",".join(f"`{f['name']}`:variant" for f in record["fields"])
    return F.try_variant_get(value, "$", f"struct<{names}>")


def items_of(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def issue(path: str, reason: str) -> Column:
    return F.struct(F.lit(path or None).cast("string").alias("field"), F.lit(reason).alias("reason"))


def violation(value: Column, kind: str | list | dict, path: str = "") -> Column:
    """struct(field, reason) of the first violation in a value that is there, or null."""
    kind, optional = simplified(kind)
    wrong = issue(path, "wrong_type" if path else "not_object")
    if isinstance(kind, str):
        shape = F.schema_of_variant(value)
        bad = F.when(~shape.rlike(f"^({PRIMITIVES[kind][1]})$"), wrong)
        if kind in ("int", "long"):
            # An integer beyond 64 bits is a decimal without a fraction that fits no bigint.
            huge = shape.like("DECIMAL(%,0)") & F.try_variant_get(value, "$", "bigint").isNull()
            narrow = (shape == "BIGINT") & F.try_variant_get(value, "$", PRIMITIVES[kind][0]).isNull()
            bad = F.when(huge | narrow, issue(path, "out_of_range")).otherwise(bad)
    elif kind["type"] == "array":
        each = lambda items: F.filter(F.transform(items, lambda x: violation(x, kind["items"], path)), lambda v: v.isNotNull())
        bad = let(items_of(value), lambda items: F.when(items.isNull(), wrong).otherwise(F.get(each(items), F.lit(0))))
    else:
        def first(fields: Column) -> Column:
            found = []
            for f in kind["fields"]:
                name = f"{path}.{f['name']}" if path else f["name"]
                absent = F.lit(None) if "default" in f else issue(name, "missing_field")
                found.append(F.when(fields[f["name"]].isNull(), absent).otherwise(violation(fields[f["name"]], f["type"], name)))
            return F.when(fields.isNull(), wrong).otherwise(F.coalesce(*found))

        bad = let(fields_of(value, kind), first)
    null = F.lit(None) if optional else issue(path, "null_field") if path else wrong
    return F.when(F.is_variant_null(value), null).otherwise(bad)


def converted(value: Column, kind: str | list | dict) -> Column:
    """A value without a violation as its Spark type, with defaults for absent fields."""
    kind, _ = simplified(kind)
    if isinstance(kind, str):
        return F.try_variant_get(value, "$", PRIMITIVES[kind][0])
    if kind["type"] == "array":
        return F.transform(items_of(value), lambda x: converted(x, kind["items"]))

    def build(fields: Column) -> Column:
        cells = []
        for f in kind["fields"]:
            cell = fields[f["name"]]
            if "default" in f:
                cell = F.coalesce(cell, F.parse_json(F.lit(json.dumps(f["default"]))))
            cells.append(converted(cell, f["type"]).alias(f["name"]))
        return F.when(fields.isNotNull(), F.struct(*cells))

    return let(fields_of(value, kind), build)
