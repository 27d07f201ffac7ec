"""Compaction and erasure of names in a staging zone. Clients and sales are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest

from pageland import catalog
from pageland.plans import loads as jobs
from tests import brute

COLUMNS = ["ds", "feed_id", "source_stem", "client", "purchase_date", "product", "price"]
CUTOFF = "2022-12-01"


def sale(day: str, client: str, feed: int = 1, page: int = 1, price: int = 5):
    return date.fromisoformat(day), feed, f"sales_{day}_{page}", client, day, "pen", price, datetime(2023, 1, 1)


SALES = [
    sale("2022-11-01", "Ann"), sale("2022-11-01", "Ann"), sale("2022-11-01", "Bo", feed=2), sale("2022-11-01", "", page=2),
    sale("2022-11-02", "Bo"), sale("2022-12-01", "Bo"), sale("2022-12-02", ""),
]


def test_records_are_read_once_to_adopt_them(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "ds date, feed_id long, source_stem string, client string, purchase_date string, product string, price int, loaded_at timestamp"
    zone = jobs.Zones.fresh(spark, "adopted-once")
    jobs.describe_adopted(spark.createDataFrame(SALES, schema).mapInArrow(counted, schema), zone)
    assert read.value == len(SALES)
    marks = {(str(m["ds"]), m["feed_id"]): (m["pages"], m["records"]) for m in jobs.read_audit(spark, zone).collect()}
    assert marks["2022-11-01", 1] == (2, 3) and marks["2022-11-01", 2] == (1, 1) and len(marks) == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inactive_clients_lose_their_names(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    staged = brute.load(base, "staged_sales")
    staged["ds"] = staged.ds.astype(str).str[:10]
    last = staged.groupby("client").ds.max()
    staged["client"] = [c if last[c] >= "2023-02-08" else "" for c in staged.client]
    plain = lambda rows: Counter(tuple(str(v)[:19] if i == 7 else v for i, v in enumerate(r)) for r in rows)
    got = [(str(r[0]), *r[1:]) for r in catalog.erase_inactive_clients(spark, base).collect()]
    assert plain(got) == plain(staged[[*COLUMNS, "loaded_at"]].itertuples(index=False, name=None))
