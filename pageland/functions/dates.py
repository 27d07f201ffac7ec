"""Strict date parsing for the date formats sale records carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact(text: Column, shape: str, pattern: str) -> Column:
    """The date when ``text`` has ``shape`` and round-trips through ``pattern``, else NULL."""
    parsed = F.try_to_date(text, pattern)
    return F.when(text.rlike(shape) & (F.date_format(parsed, pattern) == text), parsed)


def purchase_day_and_hour(text: Column) -> tuple[Column, Column]:
    """Day and hour of a purchase date that is exactly YYYY-MM-DDTHH:MM:SSZ, else NULLs."""
    timed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z")
    day = F.when(timed, _exact(F.substring(text, 1, 10), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"))
    return day, F.when(day.isNotNull(), F.substring(text, 12, 2).cast("int"))


def parse_purchase_date(text: Column) -> Column:
    """Parse YYYY-MM-DD, DD/MM/YYYY, or YYYY-MM-DD followed by T and any time text.

    Anything else, an impossible calendar date, or surrounding blanks give NULL.
    """
    iso = _exact(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
    european = _exact(text, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy")
    head = F.substring(text, 1, 10)
    stamped = F.when(text.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}T.*$"), _exact(head, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"))
    return F.coalesce(iso, european, stamped)
