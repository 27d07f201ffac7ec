"""Load jobs write real zones; what they read back must equal the plain-Python rules."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from pageland import catalog
from pageland.sources import tables
from tests import brute


def _norm(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def pages(base):
    runs = brute.runs_table(brute.load(base, "responses"), brute.load(base, "feeds"))
    return runs, brute.accepted_pages(runs)


def test_stage_response_pages_round_trip(spark, base, pages):
    _, accepted = pages
    assert _rows(catalog.stage_response_pages(spark, base)) == Counter(brute.staged(accepted))


def test_process_sales_daily_is_one_date(spark, base, pages):
    _, accepted = pages
    want = Counter(r for r in brute.staged(accepted) if r[0] == "2022-11-25")
    assert sum(want.values()) > 0
    assert _rows(catalog.process_sales_daily(spark, base)) == want


def test_write_load_audit(spark, base, pages):
    runs, accepted = pages
    want = Counter()
    for info in runs.values():
        if not info["counts"]:
            continue
        mine = [p for p in accepted if p["run_id"] == info["run_id"]]
        rejected = sum(1 for p in mine if brute.judge(p["body"])[1] is not None)
        records = len(brute.staged(mine))
        want[(info["feed_id"], info["ds"], info["accepted"], rejected, records)] += 1
    assert _rows(catalog.write_load_audit(spark, base)) == want


def test_reload_replaces_pairs_wholly(spark, base, pages):
    runs, accepted = pages
    loaded = {(i["feed_id"], i["ds"]) for i in runs.values() if i["counts"]}
    staged = brute.load(base, "staged_sales")
    kept = Counter(
        (r.ds.isoformat(), r.feed_id, r.source_stem, r.client, r.purchase_date, r.product, r.price)
        for r in staged.itertuples()
        if (r.feed_id, r.ds.isoformat()) not in loaded
    )
    want = kept + Counter(brute.staged(accepted))
    assert _rows(catalog.reload_staged_dates(spark, base)) == want
    assert _rows(catalog.resume_interrupted_load(spark, base)) == want


def test_upsert_replaces_only_new_valid_pages(spark, base, pages):
    _, accepted = pages
    valid = [p for p in accepted if brute.judge(p["body"])[1] is None]
    replaced = {(p["feed_id"], p["ds"], p["source_stem"]) for p in valid}
    staged = brute.load(base, "staged_sales")
    kept = Counter(
        (r.ds.isoformat(), r.feed_id, r.source_stem, r.client, r.purchase_date, r.product, r.price)
        for r in staged.itertuples()
        if (r.feed_id, r.ds.isoformat(), r.source_stem) not in replaced
    )
    assert _rows(catalog.upsert_staged_pages(spark, base)) == kept + Counter(brute.staged(valid))


def test_page_record_counts(spark, base, pages):
    _, accepted = pages
    want = Counter()
    for p in accepted:
        records, verdict, n = brute.judge(p["body"])
        ok = verdict is None
        want[(p["feed_id"], p["ds"], p["page"], n, len(records) if ok else 0,
              sum(r[3] for r in records) if ok else 0)] += 1
    assert _rows(catalog.page_record_counts(spark, base)) == want


def test_api_daily_revenue(spark, base, pages):
    _, accepted = pages
    df = pd.DataFrame(brute.staged(accepted), columns=["ds", "feed_id", "stem", "client", "pd", "product", "price"])
    want = Counter()
    for (feed, ds), g in df.groupby(["feed_id", "ds"]):
        named = g.loc[g.client != "", "client"].nunique()
        want[(feed, ds, len(g), int(g.price.sum()), named, int((g.price < 0).sum()))] += 1
    assert _rows(catalog.api_daily_revenue(spark, base)) == want


def test_streams_equal_batch(spark, base):
    assert _rows(catalog.stream_stage_responses(spark, base)) == _rows(catalog.stage_response_pages(spark, base))
    assert _rows(catalog.stream_daily_sales_totals(spark, base)) == _rows(catalog.api_daily_revenue(spark, base))
    assert _rows(catalog.stream_raw_file_ingest(spark, base)) == _rows(catalog.stage_raw_zone(spark, base))


def test_stage_raw_zone_matches_rules(spark, base):
    listing = brute.load(base, "raw_files")
    want = Counter()
    for r in listing.itertuples():
        parts = r.path.split("/")
        if len(parts) != 4 or r.is_dir or not parts[3].lower().endswith(".json"):
            continue
        stem = os.path.splitext(parts[3])[0]
        page = None
        if stem.startswith("sales_"):
            tail = stem[len("sales_"):]
            if len(tail) > 11 and tail[10] == "_" and tail[11:].isdigit() and tail[:4].isdigit():
                page = int(tail[11:])
        records, verdict, _ = brute.judge(r.content)
        if verdict is None:
            for rec in records:
                want[(parts[1], parts[2], stem, page, *rec)] += 1
    assert _rows(catalog.stage_raw_zone(spark, base)) == want


def test_saved_keys_reach_the_rows_without_a_shuffle(spark, capsys):
    """Rows that keys pick out stay where they are, so a hot key can't fill one task."""
    keys = tables.saved_keys(spark.range(5), "keys")
    rows = spark.range(10**9).join(keys, "id", "left_anti")
    rows.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
