"""Column expressions that parse a page body and apply the staged record rules.

Everything here is a built-in Spark expression (VARIANT parsing plus higher-order
array functions) without a shuffle: a page is judged as one row, which also makes a
page atomic. :mod:`pageland.functions.sound_pages` reads most pages before they get here.

Rules, in the order they are checked:

* the body must be one JSON document (``malformed_json``; a null or blank body,
  ``NaN``, ``Infinity``, truncated text and trailing garbage all fail);
* the document must be an array (``not_array``);
* each element must be an object (``not_object``);
* per field, in schema order: an explicit JSON null is ``null_field``; an absent
  ``purchase_date``, ``product`` or ``price`` is ``missing_field`` (an absent
  ``client`` defaults to ``""``); a non-string text field or a ``price`` that is
  not an integer literal is ``wrong_type``; an integer ``price`` outside 32 bits is
  ``out_of_range``.

Keys match with exact case; other keys are ignored. Duplicate keys resolve to the
last occurrence when ``spark.sql.variant.allowDuplicateKeys`` is true (see
:func:`pageland.config.prepare`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageland.schema import SALES_FIELDS

# A number beyond 64 bits, until its text shows whether it is an integer.
HUGE_NUMBER = "huge_number"

# Casting an object to this struct picks the four fields out as variants in one
# pass: an absent key gives NULL, a JSON null gives a variant null, and anything
# that is not an object gives a NULL struct.
FIELDS_STRUCT = "struct<" + ",".join(f"{name}:variant" for name, _, _ in SALES_FIELDS) + ">"

# The same fields as they are staged. A field that is absent, null or of another kind gives NULL.
RECORDS_ARRAY = "array<struct<" + ",".join(f"{name}:{kind}" for name, kind, _ in SALES_FIELDS) + ">>"


def _sound_shape() -> str:
    """A pattern for the types of a page whose texts are all strings and whose prices are all integers.

    Other keys may hold any value, here up to two levels deep.
    """
    known = [f"{name}: {'STRING' if kind == 'string' else 'BIGINT'}" for name, kind, _ in SALES_FIELDS]
    value = r"[A-Z]+(?:\([0-9]+,[0-9]+\))?"
    for _ in range(2):
        value = rf"(?:{value}|ARRAY<{value}>|OBJECT<(?:\w+: {value}(?:, )?)*>)"
    others = "".join(f"(?!{name}: )" for name, _, _ in SALES_FIELDS) + rf"\w+: {value}"
    return rf"\AARRAY<OBJECT<(?:(?:{'|'.join(known)}|{others})(?:, |(?=>)))*>>\z"


SOUND_SHAPE = _sound_shape()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_document(body: Column) -> Column:
    """The body as one VARIANT document, or NULL when it is not exactly one JSON value.

    Spark's JSON reader stops after the first value, so ``[1] x`` alone would parse.
    Put in an array before an end mark, the body must leave exactly two elements: text
    after it is a syntax error, and a surplus ``]`` closes the array before the mark.
    The mark is the body's own hash, which no body holds by chance.
    """
    mark = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    closed = lambda items: F.try_variant_get(F.get(items, F.lit(1)), "$", "bigint") == mark
    whole = lambda items: F.when((F.size(items) == 2) & closed(items), F.get(items, F.lit(0)))
    return let(F.try_variant_get(wrapped, "$", "array<variant>"), whole)


def elements_of(document: Column) -> Column:
    """The top-level elements when the document is a JSON array, else NULL."""
    return F.try_variant_get(document, "$", "array<variant>")


def _field_issue(value: Column, kind: str, default: str | None) -> Column:
    absent = F.lit(None).cast("string") if default is not None else F.lit("missing_field")
    shape = F.schema_of_variant(value)
    if kind == "string":
        typed = F.when(shape != "STRING", F.lit("wrong_type"))
    else:
        # An integer literal parses as BIGINT; beyond 64 bits it parses as DECIMAL(p,0) or
        # DOUBLE, and so does a number like 1e30. Only the text can tell those apart.
        # 5.0 normalises to DECIMAL(1,0) too, but then fits a bigint: wrong_type.
        huge = shape.like("DECIMAL(%,0)") & F.try_variant_get(value, "$", "bigint").isNull()
        typed = (
            F.when(
                shape == "BIGINT",
                F.when(F.try_variant_get(value, "$", "int").isNull(), F.lit("out_of_range")),
            )
            .when(huge | (shape == "DOUBLE"), F.lit(HUGE_NUMBER))
            .otherwise(F.lit("wrong_type"))
        )
    return F.when(value.isNull(), absent).when(F.is_variant_null(value), F.lit("null_field")).otherwise(typed)


def huge_number_reason(body: Column, pos: Column, field: Column) -> Column:
    """``out_of_range`` if the number at this place is written as an integer, else ``wrong_type``."""
    element = F.get(F.from_json(body, "array<string>"), pos)
    literal = F.try_element_at(F.from_json(element, "map<string,string>"), field)
    return F.when(literal.rlike(r"\A-?[0-9]+\z"), F.lit("out_of_range")).otherwise(F.lit("wrong_type"))


def page_fields(document: Column) -> Column:
    """The four schema fields of each element as a struct of variants, NULL for non-objects."""
    return F.try_variant_get(document, "$", f"array<{FIELDS_STRUCT}>")


def sound_records(document: Column) -> Column:
    """The records of a page that surely has no violation, else NULL; most pages need no closer look.

    The types of all its values are found in one pass. They leave out nulls, so those are looked for
    in the records, and so are prices that don't fit. An absent text with a default is no violation,
    but a null is: only where one of them occurs, the field is read again to tell which.
    """

    required = [name for name, _, default in SALES_FIELDS if default is None]
    optional = [name for name, _, default in SALES_FIELDS if default is not None]
    as_sent = F.try_variant_get(document, "$", "array<struct<" + ",".join(f"{name}:variant" for name in optional) + ">>")
    lacks = lambda names: lambda record: reduce(or_, (record[name].isNull() for name in names), record.isNull())
    nulls = lambda sent: reduce(or_, (F.coalesce(F.is_variant_null(sent[name]), F.lit(False)) for name in optional))

    def checked(records: Column) -> Column:
        explicit = F.when(F.exists(records, lacks(optional)), F.exists(as_sent, nulls)).otherwise(F.lit(False))
        return F.when(~F.exists(records, lacks(required)) & ~explicit, F.transform(records, with_defaults))

    shape = F.schema_of_variant(document)
    return F.when(shape.rlike(SOUND_SHAPE), let(F.try_variant_get(document, "$", RECORDS_ARRAY), checked))


def with_defaults(record: Column) -> Column:
    """The record with the default of each text that it lacks."""
    return F.struct(*(
        (record[name] if default is None else F.coalesce(record[name], F.lit(default))).alias(name) for name, _, default in SALES_FIELDS
    ))


def fields_issue(fields: Column) -> Column:
    """struct(field, reason) of the first violation given an element's field struct, or NULL."""
    parts = []
    for name, kind, default in SALES_FIELDS:
        issue = _field_issue(fields[name], kind, default)
        parts.append(F.when(issue.isNotNull(), F.struct(F.lit(name).alias("field"), issue.alias("reason"))))
    return F.when(
        fields.isNull(),
        F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("reason")),
    ).otherwise(F.coalesce(*parts))


def first_violation(fields_array: Column) -> Column:
    """struct(pos, issue) of the first element whose fields violate the rules, or NULL."""
    return F.get(
        F.filter(
            F.transform(fields_array, lambda f, i: F.struct(i.alias("pos"), fields_issue(f).alias("issue"))),
            lambda c: c["issue"].isNotNull(),
        ),
        0,
    )


def record_columns(fields: Column) -> list[Column]:
    """The four staged columns from a valid element's field struct, client defaulted."""
    out = []
    for name, kind, default in SALES_FIELDS:
        value = F.variant_get(fields[name], "$", kind)
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        out.append(value.alias(name))
    return out


def object_keys(element: Column) -> Column:
    """Distinct top-level keys of an object element (NULL for non-objects)."""
    return F.map_keys(F.try_variant_get(element, "$", "map<string,variant>"))


def starts_as_array(body: Column) -> Column:
    """True when the body's first character other than white space is ``[``."""
    return F.coalesce(body.rlike(r"\A\s*\["), F.lit(False))


def is_empty_array_text(body: Column) -> Column:
    """True when the body, with all white space removed, is exactly ``[]``."""
    return F.coalesce(body.rlike(r"\A\s*\[\s*\]\s*\z"), F.lit(False))
