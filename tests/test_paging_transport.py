"""The executor-side paging loop, driven by a replay transport (no sockets)."""

from __future__ import annotations

import threading

import pytest

from pageland.sources.paged_http import basic_auth, fetch_date, side_by_side

REQUEST = {
    "feed_id": 1, "ds": "2022-08-09", "base_url": "https://api.test", "endpoint": "sales",
    "method": "GET", "token_env": "PAGELAND_TEST_TOKEN", "end_statuses": [404], "max_pages": None,
    "check_nonempty": False,
}


def replay(script):
    """A transport answering from a list of (status, body); the last entry repeats."""
    calls = []

    def transport(method, url, params, headers, timeout):
        calls.append((method, url, dict(params), dict(headers)))
        status, body = script[min(len(calls) - 1, len(script) - 1)]
        if status is None:
            raise ConnectionError("no answer")
        return status, body

    return transport, calls


def run(script, **overrides):
    transport, calls = replay(script)
    rows = list(fetch_date({**REQUEST, **overrides}, transport, retries=2, retry_delay=0, timeout=1))
    return rows, calls


def test_pages_until_end_status_carry_date_page_and_token(monkeypatch):
    # The token is made up for the test.
    monkeypatch.setenv("PAGELAND_TEST_TOKEN", "made-up-token-for-test")
    rows, calls = run([(200, "[1]"), (200, "[2]"), (404, "{}")])
    assert [(r[2], r[4]) for r in rows] == [(1, 200), (2, 200), (3, 404)]
    assert calls[0][2] == {"date": "2022-08-09", "page": 1}
    assert calls[0][3] == {"Authorization": "made-up-token-for-test"}


def test_retry_then_success():
    rows, _ = run([(200, "[1]"), (500, ""), (200, "[2]"), (404, "")])
    assert [(r[2], r[3], r[4]) for r in rows] == [(1, 1, 200), (2, 1, 500), (2, 2, 200), (3, 1, 404)]


def test_persistent_error_stops_after_retries():
    rows, _ = run([(200, "[1]"), (500, "")])
    assert [(r[2], r[3], r[4]) for r in rows] == [(1, 1, 200), (2, 1, 500), (2, 2, 500), (2, 3, 500)]


def test_connection_errors_are_retried_and_reported():
    rows, _ = run([(None, None)])
    assert [r[6] for r in rows] == ["ConnectionError"] * 3


def test_unauthorised_fails_at_once():
    rows, _ = run([(401, "")])
    assert [(r[2], r[4]) for r in rows] == [(1, 401)]


def test_empty_page_ends_date_only_with_check():
    rows, calls = run([(200, "[1]"), (200, " [ ] ")], check_nonempty=True)
    assert len(calls) == 2 and rows[-1][4] == 200


@pytest.mark.parametrize("limit", [3])
def test_page_limit(limit):
    rows, _ = run([(200, "[]")], max_pages=limit)
    assert rows[-1][6] == "max_pages_exceeded"


def test_a_truncated_reply_is_retried():
    """The replies are made up; the first one breaks off midway."""
    from http.client import IncompleteRead

    from pageland.sources.paged_http import fetch_date

    replies = [IncompleteRead(b"[{"), (200, "[]"), (404, "")]

    def transport(*_):
        reply = replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    request = {"feed_id": 1, "ds": "2022-08-09", "base_url": "http://x.example", "endpoint": "sales"}
    rows = list(fetch_date(request, transport, retries=1, retry_delay=0, timeout=1))
    assert [(r[2], r[3], r[4], r[6]) for r in rows] == [(1, 1, None, "IncompleteRead"), (1, 2, 200, None), (2, 1, 404, None)]


def test_live_pages_land_until_the_callers_check_refuses_one(spark, tmp_path):
    """The feed and its requests are made up; one date is served, the other always fails."""
    from pageland.plans import live
    from pageland.sources.raw_zone import read_landed_pages

    feeds = spark.createDataFrame(
        [(1, "north", "sales", "http://x.example", "GET", "PAGELAND_NO_TOKEN", 50, [404], None, False)],
        "feed_id long, conn_id string, endpoint string, base_url string, method string, token_env string, "
        "page_size int, end_statuses array<int>, max_pages int, check_nonempty boolean",
    )
    requests = spark.createDataFrame(
        [(1, 1, "2022-08-09", "2022-08-10", "rerun")],
        "request_id long, feed_id long, start_date string, end_date string, mode string",
    )
    outcomes = live.fetch_and_land(
        spark, feeds, requests, str(tmp_path / "raw"), transport="tests.replay_api:answer", retries=1, retry_delay=0,
        check="tests.replay_api:is_array", headers={"X-Client": "nightly"}, params={"region": "north"},
    )
    rows = {str(r.ds): (r.accepted, r.end_page, r.end_status, r.outcome) for r in outcomes.collect()}
    assert rows == {"2022-08-09": (2, 3, 200, "check"), "2022-08-10": (0, 1, 500, "error")}
    landed = read_landed_pages(spark, str(tmp_path / "raw"))
    assert sorted((str(r.ds), r.page) for r in landed.collect()) == [("2022-08-09", 1), ("2022-08-09", 2)]


def test_post_requests_send_their_parameters_in_the_body(monkeypatch):
    """The login is made up for the test, and must not be in the log."""
    monkeypatch.setenv("PAGELAND_TEST_TOKEN", "user:made-up")
    transport, calls = replay([(404, "")])
    seen = []
    tracked = lambda *args, **options: (seen.append(options), transport(*args))[1]
    request = {**REQUEST, "method": "POST"}
    (row,) = fetch_date(request, tracked, 0, 0, 1, auth=basic_auth, own_params={"region": "north"}, own_options={"ca_file": "x.pem"})
    assert row[8:] == ("POST", "https://api.test/sales", "region=north&date=2022-08-09&page=1")
    assert calls[0][3] == {"Authorization": "Basic dXNlcjptYWRlLXVw"} and seen == [{"ca_file": "x.pem"}]


def test_many_pages_of_one_date_are_fetched_side_by_side(spark, tmp_path):
    """Two invented dates: one of 1,234 pages, and one that breaks off in the second wave."""
    from pyspark.sql import functions as F

    from pageland.plans import live

    def connect(request):
        pages = 1234 if request["ds"] == "2022-08-09" else 130
        tag = f"{request['first_page']}"
        return lambda method, url, params, headers, timeout: (200, tag) if params["page"] <= pages else (404 if pages > 999 else 500, "")

    rows = [(1, ds, "http://x.example", "sales", [404]) for ds in ("2022-08-09", "2022-08-10")]
    requests = spark.createDataFrame(rows, "feed_id long, ds string, base_url string, endpoint string, end_statuses array<int>")
    got = live.fetch_in_waves(requests, str(tmp_path / "responses"), range_pages=100, connect=connect, retries=0)
    pages = got.where("status = 200").groupBy("ds").agg(F.count("*"), F.max("page"), F.count_distinct("body")).orderBy("ds")
    assert [tuple(r) for r in pages.collect()] == [("2022-08-09", 1234, 1234, 13), ("2022-08-10", 130, 130, 2)]
    ends = {(r["ds"], r["status"]) for r in got.where("page in (1235, 131) and status <> 200").collect()}
    assert ends == {("2022-08-09", 404), ("2022-08-10", 500)}


def test_a_task_has_several_calls_under_way():
    """Four runs that wait for each other get through only side by side; each keeps its order."""
    together = threading.Barrier(4, timeout=20)

    def run(n):
        for page in range(3):
            together.wait()
            yield n, page

    rows = [row for some in side_by_side(map(run, range(8)), calls=4, rows_at_once=4) for row in some]
    assert sorted(rows) == [(n, page) for n in range(8) for page in range(3)]
    assert all([p for n, p in rows if n == run] == [0, 1, 2] for run in range(8))
