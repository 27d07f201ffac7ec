"""Every report with an expected-result statement returns exactly its rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from pageland import catalog, oracles
from pageland.sources.tables import TABLES

NAMES = sorted(oracles.STATEMENTS)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, base, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(catalog, name)(spark, base).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(base, oracles.statements()[name]))
    assert got == want
