"""The staged record schema and the storage formats of the zones."""

from __future__ import annotations

import json

# Avro writer class shipped inside spark-sql; the short name "avro" needs the
# external spark-avro package, the class name does not.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# The staged record: field name, Avro type, default (None = no default).
SALES_FIELDS: list[tuple[str, str, str | None]] = [
    ("client", "string", ""),
    ("purchase_date", "string", None),
    ("product", "string", None),
    ("price", "int", None),
]

SALES_FIELD_NAMES = [name for name, _, _ in SALES_FIELDS]


def sales_avro_schema(name: str = "Sales", with_source: bool = False, with_file: bool = False) -> str:
    """Avro record schema of a staged sale, embedded in every staged file.

    ``with_source`` adds ``source_stem``, the page a record came from, and ``feed_id`` as last
    fields with a default, so that a reader of the four sale fields still works. ``with_file`` adds
    ``source_stem`` and ``conn_id`` likewise, for records of page files in a feed's folder.
    """
    fields = []
    for field, kind, default in SALES_FIELDS:
        entry = {"name": field, "type": kind}
        if default is not None:
            entry["default"] = default
        fields.append(entry)
    if with_source or with_file:
        fields.append({"name": "source_stem", "type": "string", "default": ""})
    if with_file:
        fields.append({"name": "conn_id", "type": "string", "default": ""})
    if with_source:
        fields.append({"name": "feed_id", "type": "long", "default": -1})
    return json.dumps({"type": "record", "name": name, "fields": fields})


# Column order of staged rows produced from API responses.
STAGED_COLUMNS = ["ds", "feed_id", "source_stem", *SALES_FIELD_NAMES]

# Column order of quarantine rows.
REJECT_COLUMNS = ["feed_id", "ds", "source_stem", "pos", "field", "reason"]
