"""Loads over the whole capture, and reports on loads, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from pageland import catalog
from pageland.operators import loads as reports
from pageland.plans import history
from pageland.sources import tables
from tests import brute

FIELDS = ["ds", "feed_id", "source_stem", "client", "purchase_date", "product", "price"]


def _norm(v):
    return v.isoformat()[:10] if hasattr(v, "isoformat") else v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    responses, feeds = brute.load(base, "responses"), brute.load(base, "feeds")
    return base, responses, feeds, brute.runs_table(responses, feeds)


def page_records(info: dict) -> dict[str, list[tuple]]:
    """The records of each page of a run that staging accepts."""
    out = {}
    for page, r in info["pages"].items():
        records, verdict, _ = brute.judge(brute._none(r.body))
        if verdict is None:
            out[f"sales_{info['ds']}_{page}"] = records
    return out


def test_any_error_ends_a_run_quietly(spark, case):
    base, _, _, runs = case
    zone: dict = {}
    for info in sorted(runs.values(), key=lambda i: (i["started_at"], i["run_id"])):
        for stem, records in page_records(info).items():
            zone[info["ds"], info["feed_id"], stem] = records
    want = Counter((*key, *record) for key, records in zone.items() for record in records)
    assert _rows(catalog.load_until_any_error(spark, base)) == want


def test_manifest_lists_the_pages_of_a_page_wise_merge(spark, case):
    base, _, _, runs = case
    staged = brute.load(base, "staged_sales")
    want = {(f, _norm(d), s): (None, n) for (f, d, s), n in staged.groupby(["feed_id", "ds", "source_stem"]).size().items()}
    for info in runs.values():
        if info["counts"]:
            want |= {(info["feed_id"], info["ds"], stem): (info["run_id"], len(r)) for stem, r in page_records(info).items()}
    found = catalog.staged_page_manifest(spark, base).collect()
    assert {tuple(map(_norm, r[:3])): tuple(r[3:]) for r in found} == want and len(found) == len(want)


def test_replaced_loads_expire(spark, case):
    base, responses, _, runs = case
    ended = responses.groupby("run_id").fetched_at.max()
    now = responses.fetched_at.max()
    by_date = defaultdict(list)
    for info in sorted(runs.values(), key=lambda i: (i["started_at"], i["run_id"])):
        if info["complete"]:
            by_date[info["feed_id"], info["ds"]].append(info)
    want = {}
    for mine in by_date.values():
        for info, later in zip(mine, [*mine[1:], None]):
            at = later and ended[later["run_id"]]
            state = "current" if later is None else "expired" if at <= now - timedelta(days=30) else "kept"
            want[info["run_id"]] = (info["feed_id"], info["ds"], info["accepted"], at and at.to_pydatetime().replace(tzinfo=None), state)
    found = {r["run_id"]: (r["feed_id"], str(r["ds"]), r["pages"], r["replaced_at"], r["state"]) for r in catalog.expire_old_loads(spark, base).collect()}
    assert found == want


def test_sales_as_of_an_earlier_moment(spark, case):
    base, responses, feeds, _ = case
    for moment in (pd.Timestamp("2023-03-15", tz=responses.fetched_at.dt.tz), pd.Timestamp("2100-01-01", tz=responses.fetched_at.dt.tz)):
        then = brute.runs_table(responses[responses.fetched_at < moment], feeds)
        found = history.sales_as_of(tables.responses(spark, base), tables.feeds(spark, base), f"{moment:%Y-%m-%d} 00:00:00+00:00")
        assert _rows(found) == Counter(brute.staged(brute.accepted_pages(then)))


def test_only_finished_dates_are_handed_over(spark, case):
    base = case[0]
    marks, staged = brute.load(base, "audit_marks"), brute.load(base, "staged_sales")
    last = marks.sort_values(["loaded_at", "audit_id"]).groupby(["feed_id", "ds"]).loaded_at.last()
    recent = set(last[last >= pd.Timestamp("2023-03-01", tz=marks.loaded_at.dt.tz)].index)
    want = Counter(tuple(_norm(getattr(r, n)) for n in FIELDS) for r in staged.itertuples() if (r.feed_id, r.ds) in recent)
    assert want and _rows(catalog.sales_loaded_since(spark, base).drop("loaded_at")) == want
    _, following = history.loaded_since(tables.audit_marks(spark, base), tables.staged_sales(spark, base), "2023-03-01")
    assert following == marks.loaded_at.max().to_pydatetime().replace(tzinfo=None)


def test_each_date_comes_from_its_best_source(spark, case):
    base, _, feeds, runs = case
    owner = feeds.groupby("conn_id").feed_id.min().to_dict()
    rows: dict = defaultdict(lambda: defaultdict(list))
    for info in runs.values():
        if info["counts"]:
            rows[info["feed_id"], info["ds"]]["api"] += [(stem, *r) for stem, records in page_records(info).items() for r in records]
    for f in brute.load(base, "raw_files").itertuples():
        parts = f.path.split("/")
        if len(parts) == 4 and not f.is_dir and parts[3].lower().endswith(".json") and parts[1] in owner:
            try:
                assert date.fromisoformat(parts[2]).isoformat() == parts[2]
            except (ValueError, AssertionError):
                continue
            records = brute.judge(brute._none(f.content))[0] if brute.judge(brute._none(f.content))[1] is None else []
            rows[owner[parts[1]], parts[2]]["raw"] += [(os.path.splitext(parts[3])[0], *r) for r in records]
    for r in brute.load(base, "staged_sales").itertuples():
        rows[r.feed_id, _norm(r.ds)]["staged"].append(tuple(getattr(r, n) for n in FIELDS[2:]))
    want = Counter()
    for (feed_id, ds), sources in rows.items():
        best = next(s for s in ("api", "raw", "staged") if s in sources)
        want.update((ds, feed_id, *r, best) for r in sources[best])
    assert {k[-1] for k in want} == {"api", "raw", "staged"}
    assert _rows(catalog.consolidate_sales_history(spark, base)) == want


def test_record_drops(spark):
    """Made-up daily counts of two feeds; the second one has too few loads to compare."""
    counts = [10, 30, 20, 40, 0, 60, 50, 14, 15, 9, 100]
    rows = [(1, date(2023, 1, 1 + 2 * i), n) for i, n in enumerate(counts)] + [(2, date(2023, 1, i), 5 * (i < 7)) for i in range(1, 8)]
    found = reports.record_drops(spark.createDataFrame(rows, "feed_id long, ds date, records long"))
    want = []
    for i in range(7, len(counts)):
        usual = sorted(counts[i - 7 : i])[3]
        want += [(1, rows[i][1], counts[i], usual)] if 2 * counts[i] < usual else []
    assert want and sorted(map(tuple, found.collect())) == want


def test_record_drop_alerts_read_the_audit(spark, case):
    base = case[0]
    audit = catalog.write_load_audit(spark, base).toPandas().sort_values("ds")
    want = Counter()
    for feed_id, mine in audit.groupby("feed_id"):
        values = mine.records.tolist()
        for i in range(7, len(values)):
            usual = sorted(values[i - 7 : i])[3]
            want.update([(feed_id, _norm(mine.ds.iloc[i]), values[i], usual)] if 2 * values[i] < usual else [])
    assert _rows(catalog.record_drop_alerts(spark, base)) == want
