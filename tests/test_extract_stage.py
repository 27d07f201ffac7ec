"""Extraction and staging against the plain-Python oracle, on real and odd tables."""

from __future__ import annotations

from collections import Counter

import pytest

from pageland.operators import staging
from pageland.operators.runs import Extraction
from pageland.sources import tables
from tests import brute


def _norm(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    ex = Extraction(tables.responses(spark, base), tables.feeds(spark, base))
    runs = brute.runs_table(brute.load(base, "responses"), brute.load(base, "feeds"))
    return base, ex, runs


def test_run_outcomes_match(case):
    _, ex, runs = case
    got = {
        r.run_id: (r.feed_id, str(r.ds), r.accepted, r.end_page, r.end_status, r.outcome, r.counts)
        for r in ex.run_outcomes().collect()
    }
    want = {
        run: (i["feed_id"], i["ds"], i["accepted"], i["end_page"], i["end_status"], i["outcome"], i["counts"])
        for run, i in runs.items()
    }
    assert got == want


def test_accepted_pages_match(case):
    _, ex, runs = case
    got = Counter(
        (r.feed_id, str(r.ds), r.page, r.source_stem, r.body) for r in ex.pages().collect()
    )
    want = Counter(
        (p["feed_id"], p["ds"], p["page"], p["source_stem"], p["body"]) for p in brute.accepted_pages(runs)
    )
    assert got == want


def test_staged_records_match(case):
    _, ex, runs = case
    got = Counter(tuple(_norm(v) for v in r) for r in staging.staged_records(ex.pages()).collect())
    want = Counter(brute.staged(brute.accepted_pages(runs)))
    assert sum(want.values()) > 0
    assert got == want


def test_rejects_match(case):
    _, ex, runs = case
    got = Counter(tuple(_norm(v) for v in r) for r in staging.rejected_pages(ex.pages()).collect())
    want = Counter(brute.rejects(brute.accepted_pages(runs)))
    assert got == want
