"""Loads on a zone that already holds data: reruns, other feeds, and stops after each write."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pageland.operators import loads as reports
from pageland.plans import expiry
from pageland.plans import loads as jobs
from pageland.schema import AVRO
from pageland.sinks import zones as writers
from pageland.sources import tables

DAY = "2022-11-25"


@pytest.fixture
def capture(spark, sf001):
    feeds = tables.feeds(spark, sf001)
    row = feeds.where("max_pages is null and array_contains(end_statuses, 404)").orderBy("feed_id").first()
    schema = tables.responses(spark, sf001).schema

    def run(number: int, bodies: list[str], feed_id: int = row["feed_id"]):
        """A made-up run that gets these bodies as pages, then the end status."""
        at = datetime(2022, 12, number)
        rows = []
        for page, body in enumerate([*bodies, None], start=1):
            values = dict(
                response_id=1000 * number + page, run_id=number, feed_id=feed_id, ds=DAY, page=page, attempt=1,
                status=404 if body is None else 200, content_type="application/json", body=body or "{}",
                fetched_at=at + timedelta(seconds=page), elapsed_ms=5,
            )
            rows.append(tuple(values[name] for name in schema.names))
        return spark.createDataFrame(rows, schema)

    return feeds, run, row["feed_id"]


def page(*products: str) -> str:
    return "[" + ",".join(f'{{"purchase_date": "{DAY}", "product": "{p}", "price": 5}}' for p in products) + "]"


def products(spark, zone) -> Counter:
    return Counter(r["product"] for r in jobs.staged_zone(spark, zone).collect())


def test_reruns_replace_the_date_wholly(spark, capture):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "reruns")
    for number, bodies, want in (
        (1, [page("a", "b"), page("c")], "abc"),
        (2, [page("e") + "]"], ""),
        (3, [page("f", "f")], "ff"),
        (4, [], ""),
    ):
        jobs.load(spark, run(number, bodies), feeds, zone)
        assert products(spark, zone) == Counter(want)
        mark = jobs.read_audit(spark, zone).collect()
        assert [(m["pages"], m["records"]) for m in mark] == [(len(bodies), len(want))]


def test_other_feeds_of_the_date_keep_their_marks(spark, capture):
    feeds, run, feed = capture
    zone = jobs.Zones.fresh(spark, "feeds")
    other = feeds.where(f"feed_id <> {feed} and array_contains(end_statuses, 404)").first()["feed_id"]
    jobs.load(spark, run(1, [page("a")]), feeds, zone)
    jobs.load(spark, run(2, [page("b")], other), feeds, zone)
    assert products(spark, zone) == Counter("ab")
    assert {m["feed_id"] for m in jobs.read_audit(spark, zone).collect()} == {feed, other}


def test_feeds_of_a_date_land_in_the_same_files(spark, capture):
    """The files of a load follow its dates and data; only an extraction by itself makes a folder for each feed."""
    feeds, run, feed = capture
    other = feeds.where(f"feed_id <> {feed} and array_contains(end_statuses, 404)").first()["feed_id"]
    both = run(1, [page("a")]).unionByName(run(2, [page("b")], other))
    files = lambda zone: sum(name.endswith(".json") for _, _, names in os.walk(zone.raw) for name in names)
    loaded, landed = jobs.Zones.fresh(spark, "loaded"), jobs.Zones.fresh(spark, "landed")
    jobs.load(spark, both, feeds, loaded)
    jobs.extract(spark, both, feeds, landed)
    assert (files(loaded), files(landed)) == (1, 2) and products(spark, loaded) == Counter("ab")
    # Both layouts may lie in one zone.
    jobs.extract(spark, run(3, [page("c")]), feeds, loaded)
    assert {r["body"] for r in jobs.landed_zone(spark, loaded).collect()} == {page("b"), page("c")}


def stop_at(monkeypatch, zone, step: str, after: bool):
    """Make the next load stop before or after it writes to one of the zone's folders."""

    def stopping(write):
        def wrapped(rows, folder, *args, **kwargs):
            here = folder == getattr(zone, step)
            if not here or after:
                write(rows, folder, *args, **kwargs)
            if here:
                raise KeyboardInterrupt

        return wrapped

    for name in ("write_marks", "write_raw_pages", "write_staged", "write_rejects"):
        monkeypatch.setattr(writers, name, stopping(getattr(writers, name)))


@pytest.mark.parametrize(("step", "after"), [("plans", True), ("raw", True), ("landed", True), ("stage", True), ("audit", False)])
def test_a_load_that_stops_anywhere_changes_nothing_and_is_finished(spark, capture, monkeypatch, step, after):
    """The date was loaded before, so its earlier records must stay until the new ones are whole."""
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "stopped")
    jobs.load(spark, run(1, [page("a")]), feeds, zone)
    rerun = run(2, [page("b"), page("c")])
    with monkeypatch.context() as patch:
        stop_at(patch, zone, step, after)
        with pytest.raises(KeyboardInterrupt):
            jobs.load(spark, rerun, feeds, zone)
    assert products(spark, zone) == Counter("a")
    landed = step in ("landed", "stage", "rejects", "audit")
    # Pages that have landed are not asked for again, so no responses are needed then.
    jobs.resume_load(spark, rerun.limit(0) if landed else rerun, feeds, zone)
    assert products(spark, zone) == Counter("bc")
    marks = spark.read.parquet(zone.audit).count()
    jobs.resume_load(spark, rerun, feeds, zone)
    assert products(spark, zone) == Counter("bc") and spark.read.parquet(zone.audit).count() == marks


def test_page_wise_loads_write_new_pages_only(spark, capture):
    """The marks and the manifest say what readers see, and a page keeps its own load time."""
    feeds, run, feed = capture
    zone = jobs.Zones.fresh(spark, "pages")
    jobs.load(spark, run(1, [page("a", "b"), page("c"), page("d")]), feeds, zone)
    first = {r["source_stem"]: r["loaded_at"] for r in jobs.page_manifest(spark, zone).collect()}
    # The second page comes back empty and the third one broken, which keeps its earlier version.
    jobs.load(spark, run(2, [page("e"), "[]", page("x") + "]"]), feeds, zone, replace="page")
    assert products(spark, zone) == Counter("ed")
    pages = {r["source_stem"][-1]: r for r in jobs.page_manifest(spark, zone).collect()}
    assert {k: (r["run_id"], r["records"]) for k, r in pages.items()} == {"1": (2, 1), "2": (2, 0), "3": (1, 1)}
    assert pages["3"]["loaded_at"] == first[f"sales_{DAY}_3"] < pages["1"]["loaded_at"]
    mark = jobs.read_audit(spark, zone).first()
    assert (mark["pages"], mark["rejected_pages"], mark["records"]) == (3, 1, 2)
    marks = jobs.read_audit(spark, zone).withColumn("audit_id", F.lit(1))
    assert reports.audit_staged_reconcile(marks, jobs.staged_zone(spark, zone)).count() == 0
    written = spark.read.format(AVRO).load(f"{zone.stage}/load_id={mark['load_id']}")
    assert [r["product"] for r in written.collect()] == ["e"]


def test_readers_open_current_loads_of_the_date_only(spark, capture):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "scans")
    for number, product in ((1, "a"), (2, "b")):
        jobs.load(spark, run(number, [page(product)]), feeds, zone)
        jobs.load(spark, run(number, [page(product)]).withColumn("ds", F.lit("2022-11-26")), feeds, zone)
    current = jobs.read_audit(spark, zone, [DAY]).first()["load_id"]
    files = jobs.staged_zone(spark, zone, [DAY]).inputFiles()
    assert files and all(f"/load_id={current}/ds={DAY}/" in f for f in files if "/stg/" in f)
    assert {r["body"] for r in jobs.landed_zone(spark, zone).collect()} == {page("b")}


def test_a_failing_date_leaves_the_others_loaded(spark, capture):
    feeds, run, feed = capture
    zone = jobs.Zones.fresh(spark, "dates")
    days = [f"2022-11-{n}" for n in range(20, 26)]
    rows = run(1, [page("a")])
    bad = F.when(F.col("ds") == days[3], F.raise_error(F.lit("unreadable"))).otherwise(F.col("body"))
    many = rows.select([F.explode(F.array(*map(F.lit, days))).alias("ds") if c == "ds" else F.col(c) for c in rows.columns])
    many = many.withColumn("run_id", F.xxhash64("ds")).withColumn("body", bad)
    pairs = many.select("feed_id", F.col("ds").cast("date")).distinct()
    failures: list = []
    jobs.load_pairs(spark, many, feeds, zone, pairs, failures)
    assert [d for d, _ in failures] == [days[3]]
    marks = jobs.read_audit(spark, zone).orderBy("ds").collect()
    assert [str(m["ds"]) for m in marks] == [d for d in days if d != days[3]]
    assert [m["load_id"] for m in marks] == sorted(m["load_id"] for m in marks)


def test_a_strict_load_writes_nothing_of_a_bad_date(spark, capture):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "strict")
    jobs.load(spark, run(1, [page("a")]), feeds, zone)
    for _ in range(2):
        jobs.resume_load(spark, run(2, [page("b"), page("c") + "]"]), feeds, zone, strict=True)
        assert products(spark, zone) == Counter("a")
    held = spark.read.parquet(zone.audit).where("not published").collect()
    assert [(m["rejected_pages"], m["records"]) for m in held] == [(1, 0)]
    assert {r["product"] for r in spark.read.format(AVRO).load(zone.stage).collect()} == {"a"}


def test_staged_files_carry_the_sales_schema(spark, capture):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "header")
    jobs.load(spark, run(1, [page(str(n)) for n in range(30)]), feeds, zone)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.avro").load(zone.stage).collect()
    assert len(files) < 5
    for name in (b'"name":"Sales"', b'"client"', b'"purchase_date"', b'"product"', b'"price"', b'"source_stem"'):
        assert name in files[0]["content"].replace(b" ", b"")


def test_only_changed_feeds_are_loaded_again(spark, capture):
    feeds, run, feed = capture
    other = feeds.where(f"feed_id <> {feed} and array_contains(end_statuses, 404)").first()["feed_id"]
    zone = jobs.Zones.fresh(spark, "changes")
    captured = run(1, [page("a"), page("b")]).unionByName(run(2, [page("c")], other))
    late = run(1, [page("d")]).where("page = 1").withColumns({"attempt": F.lit(2), "response_id": F.lit(7).cast("bigint")})
    for more, want, written in (
        (captured.limit(0), "abc", {feed, other}),
        (captured, "abc", set()),  # delivered again
        (late, "dbc", {feed}),  # a later attempt within the same run
        (run(3, [], other), "db", {other}),
    ):
        captured = captured.unionByName(more.select(captured.columns).to(captured.schema))
        landed = jobs.load(spark, captured, feeds, zone, [DAY], only_changed=True)
        assert {r["feed_id"] for r in landed.pairs.collect()} == written
        assert products(spark, zone) == Counter(want)


def test_pages_can_land_as_a_file_each(spark, capture):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "page-files")
    bodies = [page(name) for name in "abc"]
    jobs.extract(spark, run(1, bodies), feeds, zone, one_file_per_page=True)
    assert len([name for _, _, names in os.walk(zone.raw) for name in names if name.endswith(".json")]) == 3
    assert sorted(r["body"] for r in jobs.landed_zone(spark, zone).collect()) == bodies


def test_replaced_loads_are_deleted_after_the_grace_period(spark, capture):
    feeds, run, feed = capture
    zone = jobs.Zones.fresh(spark, "expiry")
    for number in (1, 2, 3):
        jobs.load(spark, run(number, [page(str(number))]), feeds, zone)
    ended = spark.createDataFrame([(n, datetime(2022, 12, n)) for n in (1, 2, 3)], "run_id long, finished_at timestamp")
    loads = lambda folder: len([f for f in os.listdir(folder) if f.startswith("load_id=")])
    for _ in range(2):
        states = expiry.expire_loads(spark, zone, datetime(2022, 12, 5), timedelta(days=3), ended)
        assert {r["run_id"]: r["state"] for r in states.collect()} == {1: "expired", 2: "kept", 3: "current"}
        assert (loads(zone.stage), loads(zone.raw)) == (2, 2)
    expiry.expire_loads(spark, zone, datetime(2022, 12, 6), timedelta(days=3), ended)
    assert (loads(zone.stage), loads(zone.raw)) == (1, 1) and products(spark, zone) == Counter("3")


def test_loads_of_another_process_are_only_named(spark, capture, monkeypatch):
    feeds, run, _ = capture
    zone = jobs.Zones.fresh(spark, "foreign")
    for number in (1, 2):
        jobs.load(spark, run(number, [page(str(number))]), feeds, zone)
    monkeypatch.setattr(writers, "_written_here", set())
    states = expiry.expire_loads(spark, zone, datetime(2100, 1, 1), timedelta(0))
    assert [r["state"] for r in states.orderBy("run_id").collect()] == ["expired", "current"]
    assert spark.read.format(AVRO).load(zone.stage).count() == 2
