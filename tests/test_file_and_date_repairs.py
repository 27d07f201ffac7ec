"""Strict, salvaged and partial loads, and reports on their records, against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pageland import catalog
from pageland.sources import raw_zone
from tests import brute


def _norm(v):
    return v.isoformat()[:10] if hasattr(v, "isoformat") else v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    runs = brute.runs_table(brute.load(base, "responses"), brute.load(base, "feeds"))
    return base, runs, brute.staged(brute.accepted_pages(runs))


def _staged_rows(base):
    names = ["ds", "feed_id", "source_stem", "client", "purchase_date", "product", "price"]
    return Counter(tuple(_norm(getattr(r, n)) for n in names) for r in brute.load(base, "staged_sales").itertuples())


def test_strict_reload_keeps_dates_with_a_bad_page(spark, case):
    base, runs, _ = case
    pages = brute.accepted_pages(runs)
    bad = {(p["feed_id"], p["ds"]) for p in pages if brute.judge(p["body"])[1]}
    clean = {(i["feed_id"], i["ds"]) for i in runs.values() if i["counts"]} - bad
    assert bad and clean
    want = Counter({r: n for r, n in _staged_rows(base).items() if (r[1], r[0]) not in clean})
    want += Counter(r for r in brute.staged(pages) if (r[1], r[0]) in clean)
    assert _rows(catalog.reload_dates_strict(spark, base)) == want


def test_salvage_takes_the_longest_failed_run(spark, case):
    base, runs, _ = case
    by_date = defaultdict(list)
    for info in runs.values():
        by_date[info["feed_id"], info["ds"]].append(info)
    pages = []
    for (feed_id, ds), tries in by_date.items():
        if not any(i["complete"] for i in tries):
            best = max(tries, key=lambda i: (i["accepted"], i["started_at"], i["run_id"]))
            pages += [dict(feed_id=feed_id, ds=ds, source_stem=f"sales_{ds}_{p}", body=brute._none(r.body)) for p, r in best["pages"].items()]
    want = Counter(brute.staged(pages))
    assert want
    assert _rows(catalog.salvage_failed_dates(spark, base)) == want


def test_own_check_ends_a_run_at_the_first_refused_page(spark, case):
    base, _, _ = case
    responses, feeds = brute.load(base, "responses"), brute.load(base, "feeds")
    # A refused page acts like one that the rule against empty pages stops.
    passes = responses.body.map(lambda b: isinstance(b, str) and b.lstrip(" \t\n\r\x0b\x0c").startswith("["))
    marked = responses.assign(body=passes.map({True: "[1]", False: "[]"}))
    runs = brute.runs_table(marked, feeds.assign(check_nonempty=True))
    bodies = {r.response_id: brute._none(r.body) for r in responses.itertuples()}
    want = Counter(
        (i["feed_id"], i["ds"], p, f"sales_{i['ds']}_{p}", bodies[r.response_id])
        for i in runs.values() if i["counts"] for p, r in i["pages"].items()
    )
    assert _rows(catalog.extract_checked_pages(spark, base)) == want


def test_change_feed_turns_old_records_into_new_ones(spark, case):
    base, runs, fresh = case
    loaded = {(i["feed_id"], i["ds"]) for i in runs.values() if i["counts"]}
    record = lambda r: (r[1], r[0], *r[3:])
    old = Counter()
    for r, n in _staged_rows(base).items():
        if (r[1], r[0]) in loaded:
            old[record(r)] += n
    new = Counter(map(record, fresh))
    want = Counter({(*r, "insert", n): 1 for r, n in (new - old).items()})
    want.update({(*r, "delete", n): 1 for r, n in (old - new).items()})
    assert _rows(catalog.reload_change_feed(spark, base)) == want


def _purchase_day(text):
    for shape in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            if len(text) == 10 and datetime.strptime(text, shape).strftime(shape) == text:
                return datetime.strptime(text, shape).date().isoformat()
        except ValueError:
            pass
    return _purchase_day(text[:10]) if len(text) > 10 and text[10] == "T" and text[4] == "-" else None


def test_curated_sales_use_one_spelling_per_product(spark, case):
    base, _, fresh = case
    normal = lambda p: " ".join(unicodedata.normalize("NFKC", p).casefold().split())
    spellings = defaultdict(Counter)
    for r in fresh:
        spellings[normal(r[5])][" ".join(r[5].split())] += 1
    best = {k: min(c, key=lambda s: (-c[s], s.encode())) for k, c in spellings.items()}
    want = Counter((*r[:3], r[3].strip() or None, _purchase_day(r[4]), best[normal(r[5])], r[6]) for r in fresh)
    assert _rows(catalog.curated_sales(spark, base)) == want


def test_revenue_by_purchase_hour(spark, case):
    base, _, fresh = case
    sums = defaultdict(lambda: [0, 0])
    for r in fresh:
        try:
            at = datetime.strptime(r[4], "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
        if len(r[4]) == 20:
            cell = sums[r[1], at.date().isoformat(), at.hour]
            cell[0] += 1
            cell[1] += r[6]
    assert sums
    assert _rows(catalog.feed_daily_revenue_by_purchase_hour(spark, base)) == Counter((*k, *v) for k, v in sums.items())


def _page_files(base):
    for r in brute.load(base, "raw_files").itertuples():
        parts = r.path.split("/")
        if len(parts) == 4 and not r.is_dir and parts[3].lower().endswith(".json"):
            yield r, parts[1], parts[2], os.path.splitext(parts[3])[0]


def test_raw_zone_rejects(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want = Counter()
    for r, *_ in _page_files(base):
        verdict = brute.judge(brute._none(r.content))[1]
        if verdict:
            pos, field, reason = verdict
            want[r.path, reason, field, pos] += 1
    assert want
    assert _rows(catalog.raw_zone_rejects(spark, base)) == want


def test_page_folder_reads_hidden_names_and_no_others(spark, tmp_path):
    """The files are made up: hidden names, line breaks, bytes that aren't text, and other names."""
    day = tmp_path / "raw" / "feed" / "2022-08-09"
    (day / "dir.json").mkdir(parents=True)
    (day / "dir.json" / "inner.json").write_text("[1]")
    (tmp_path / "raw" / "feed" / "2022-08-10").mkdir()
    contents = {"_a.json": b"[\n1]", ".b.JSON": b"", "c.json": b"\xff", "d.txt": b"[2]", "e.json.bak": b"[3]"}
    for name, data in contents.items():
        (day / name).write_bytes(data)
    found = raw_zone.read_page_folder(spark, str(tmp_path / "raw"))
    assert {r.path.rpartition("/")[2]: r.content for r in found.collect()} == {"_a.json": "[\n1]", ".b.JSON": "", "c.json": None}
    assert raw_zone.read_page_folder(spark, str(tmp_path / "missing")).isEmpty()
    assert [r.conn_id for r in raw_zone.select_json_files(found).select(F.col("conn_id")).distinct().collect()] == ["feed"]
