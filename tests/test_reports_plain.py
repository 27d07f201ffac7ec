"""Reports on API pages and staged sales against plain Python, on real and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from pageland import catalog
from pageland.operators import loads
from tests import brute


class Case:
    """A folder of tables, with its runs and accepted pages worked out one by one."""

    def __init__(self, base: str):
        self.base = base
        self.feeds = {f["feed_id"]: f for f in brute.load(base, "feeds").to_dict("records")}
        self.runs = brute.runs_table(brute.load(base, "responses"), brute.load(base, "feeds"))
        self.pages = brute.accepted_pages(self.runs)
        self.records = brute.staged(self.pages)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    return Case(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def plain(value):
    return value.isoformat() if isinstance(value, dt.date) else value


def rows(df) -> Counter:
    return Counter(tuple(map(plain, r)) for r in df.collect())


def purchase_day(text: str) -> dt.date | None:
    iso = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(T.*)?", text, re.DOTALL)
    european = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", text)
    try:
        if iso:
            return dt.date(*map(int, iso.groups()[:3]))
        return dt.date(*map(int, reversed(european.groups()))) if european else None
    except ValueError:
        return None


def test_reject_reason_summary(spark, case):
    dates = defaultdict(list)
    for feed, ds, _, _, field, reason in brute.rejects(case.pages):
        dates[feed, reason, field].append(ds)
    want = Counter((*key, len(found), len(set(found))) for key, found in dates.items())
    assert want and rows(catalog.reject_reason_summary(spark, case.base)) == want


def test_unknown_record_keys(spark, case):
    seen = defaultdict(list)
    for page in case.pages:
        if brute.judge(page["body"])[2] is not None:
            for element in json.loads(page["body"]):
                for key in element if isinstance(element, dict) else ():
                    if key not in {"client", "purchase_date", "product", "price"}:
                        seen[key].append((page["feed_id"], page["ds"]))
    want = Counter((key, len(at), len({f for f, _ in at}), min(ds for _, ds in at)) for key, at in seen.items())
    assert want and rows(catalog.unknown_record_keys(spark, case.base)) == want


def test_short_page_check(spark, case):
    want = Counter()
    for page in case.pages:
        elements, expected = brute.judge(page["body"])[2], case.feeds[page["feed_id"]]["page_size"]
        if page["page"] < case.runs[page["run_id"]]["accepted"] and elements != expected:
            want[page["feed_id"], page["ds"], page["page"], elements, expected] += 1
    assert rows(catalog.short_page_check(spark, case.base)) == want


def test_rerun_record_diff(spark, case):
    complete = defaultdict(list)
    for run, info in case.runs.items():
        if info["complete"]:
            complete[info["feed_id"], info["ds"]].append((info["started_at"], run))
    want = Counter()
    for pair, runs in complete.items():
        if len(runs) > 1:
            previous, latest = (run for _, run in sorted(runs)[-2:])
            old, new = (
                Counter(r[3:] for r in brute.staged(brute.accepted_pages({run: {**case.runs[run], "counts": True}})))
                for run in (previous, latest)
            )
            revenue = sum(r[-1] * n for r, n in new.items()) - sum(r[-1] * n for r, n in old.items())
            want[*pair, latest, previous, (new - old).total(), (old - new).total(), revenue] += 1
    assert want and rows(catalog.rerun_record_diff(spark, case.base)) == want


def test_product_name_variants(spark, case):
    names = defaultdict(list)
    for record in case.records:
        names[" ".join(unicodedata.normalize("NFKC", record[5]).casefold().split())].append(record[5])
    want = Counter((norm, len(set(found)), len(found)) for norm, found in names.items() if len(set(found)) > 1)
    assert want and rows(catalog.product_name_variants(spark, case.base)) == want


def test_purchase_dates(spark, case):
    lags, months = Counter(), defaultdict(list)
    for ds, feed, _, _, purchased, _, price in case.records:
        day = purchase_day(purchased)
        lags[feed, day and (dt.date.fromisoformat(ds) - day).days] += 1
        months[feed, day and day.replace(day=1).isoformat()].append(price)
    assert rows(catalog.purchase_date_lag(spark, case.base)) == Counter((*key, n) for key, n in lags.items())
    want = Counter((*key, len(prices), sum(prices)) for key, prices in months.items())
    assert rows(catalog.monthly_sales_by_purchase_date(spark, case.base)) == want


def outcomes(case: Case, pairs: set, skipped: set = frozenset()) -> Counter:
    """feed_id, ds, outcome and records of each pair that a load was asked for."""
    captured, counting = (
        {(i["feed_id"], i["ds"]) for i in case.runs.values() if i["counts"] or not only} for only in (False, True)
    )
    staged = Counter((feed, ds) for ds, feed, *_ in case.records)
    want = Counter()
    for pair in pairs:
        if pair in skipped:
            want[*pair, "skipped", None] += 1
        elif pair in counting:
            want[*pair, "loaded", staged[pair]] += 1
        else:
            want[*pair, "failed" if pair in captured else "no_data", None] += 1
    return want


def days(start: dt.date, end: dt.date) -> list[str]:
    return [(start + dt.timedelta(n)).isoformat() for n in range((end - start).days + 1)]


def strict_date(text) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def marked_pairs(case: Case) -> set:
    return {(m.feed_id, str(m.ds)[:10]) for m in brute.load(case.base, "audit_marks").itertuples()}


def test_catchup_loads_every_unmarked_date(spark, case):
    served = {
        (feed, ds)
        for feed, f in case.feeds.items()
        for ds in days(f["start_date"], f["end_date"] or dt.date.fromisoformat(loads.OPEN_END_DATE))
    }
    assert rows(catalog.catchup_feed_dates(spark, case.base)) == outcomes(case, served - marked_pairs(case))


def test_backfill_loads_the_requested_dates(spark, case):
    modes = defaultdict(set)
    for r in brute.load(case.base, "load_requests").to_dict("records"):
        start, end = strict_date(r["start_date"]), strict_date(r["end_date"] or r["start_date"])
        if r["feed_id"] in case.feeds and start and end:
            for ds in days(start, end):
                modes[r["feed_id"], ds].add(r["mode"])
    skipped = {pair for pair in marked_pairs(case) if modes.get(pair) == {"backfill"}}
    want = outcomes(case, set(modes), skipped)
    assert want and rows(catalog.backfill_requested_dates(spark, case.base)) == want


def test_stale_pages(spark):
    """Made-up pages: the latest run of feed 1 no longer has page 2; feed 2 has no complete run."""
    staged = [(1, "2022-11-01", "p1"), (1, "2022-11-01", "p2"), (1, "2022-11-01", "p2"), (2, "2022-11-01", "p1"), (1, "2022-11-02", "p1")]
    page = "feed_id long, ds string, source_stem string"
    runs = spark.createDataFrame([(1, "2022-11-01", True), (2, "2022-11-01", False)], "feed_id long, ds string, counts boolean")
    dated = lambda values: spark.createDataFrame(values, page).selectExpr("feed_id", "date(ds) ds", "source_stem")
    assert rows(loads.stale_pages(dated(staged), runs, dated(staged[:1]))) == Counter([(1, "2022-11-01", "p2", 2)])


def near_rank(values: list, q: float, found) -> bool:
    """Whether found is a value whose rank is within a hundredth of all from the exact quantile's."""
    exact, slack = max(1, -(-q * len(values) // 1)), 0.01 * len(values)
    first = sum(v < found for v in values) + 1
    last = sum(v <= found for v in values)
    return first <= last and first <= exact + slack and last >= exact - slack


def test_approximate_quantiles(spark, case):
    prices, latencies = defaultdict(list), defaultdict(list)
    for r in brute.load(case.base, "staged_sales").itertuples():
        prices[r.feed_id].append(r.price)
    for r in brute.load(case.base, "responses").drop_duplicates("response_id").itertuples():
        latencies[r.feed_id].append(r.elapsed_ms)
    for report, values, shares in (
        (catalog.approx_price_quantiles, prices, (0.5, 0.9, 0.99)),
        (catalog.approx_latency_quantiles, latencies, (0.5, 0.95, 0.99)),
    ):
        found = {feed: quantiles for feed, *quantiles in report(spark, case.base).collect()}
        assert set(found) == set(values)
        assert all(near_rank(values[feed], q, v) for feed in found for q, v in zip(shares, found[feed]))


def test_approximate_counts(spark, case):
    staged = brute.load(case.base, "staged_sales")
    clients = {plain(ds): len(set(names) - {""}) for ds, names in staged.groupby("ds")["client"]}
    found = {plain(ds): n for ds, n in catalog.approx_distinct_clients(spark, case.base).collect()}
    assert set(found) == set(clients)
    assert all(abs(found[ds] - n) <= 0.05 * n for ds, n in clients.items())
    sold = Counter(staged["product"])
    top = dict(map(tuple, catalog.approx_top_products(spark, case.base).collect()))
    tenth = sorted(sold.values(), reverse=True)[:10][-1]
    assert len(top) == min(10, len(sold))
    assert all(abs(sold[product] - n) <= 0.001 * len(staged) for product, n in top.items())
    assert {product for product, n in sold.items() if n > tenth + 0.002 * len(staged)} <= set(top)
