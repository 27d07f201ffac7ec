"""A Spark data source that pages through a sales HTTP API on the executors.

``spark.read.format("paged_http")`` with a ``requests`` option (JSON list of
{feed_id, ds, base_url, endpoint, method, token_env, end_statuses, max_pages,
check_nonempty}) returns one row per response: feed_id, ds, page, attempt, status,
body, error, refused. Each (feed, date) is one input partition, fetched sequentially from
page 1 because the page count is unknown up front; dates run in parallel across
tasks.

Paging rules: a 200 page is kept and the next one requested; a status in the
feed's ``end_statuses`` ends the date, and so does a 200 response that the response
check refuses: no later page is requested. The check is an importable callable given
with the ``check`` option (``"package.module:function"``); it gets the response
(status, body, page, attempt) and the request of the run, and returns true to accept.
Without it, feeds with ``check_nonempty`` refuse a body that is ``[]``. 429, 5xx and connection errors are retried
``retries`` times, ``retry_delay`` seconds apart, before the date is reported as
failed; any other status fails the date at once; more than ``max_pages`` pages
fails it. The token is read on the executor from the environment variable the
feed names and sent as the ``Authorization`` header; it never enters a plan, a
row or a log line. The ``headers`` and ``params`` options, JSON objects, add the
caller's own headers and query parameters to every request. Filters are not pushed into the source: dates are options.

:func:`fetch_table` does the same for requests that are rows of a table, which the driver never
sees; it also takes page ranges, so that one large date can be fetched by several tasks. A request
other than GET sends its parameters in the body. ``token_header``, ``basic_auth`` or the caller's
own function add what authorises a request. Method, address and body of every request are in the
rows; headers are not, since they hold the secrets.

The HTTP call goes through a *transport*, a callable (method, url, params,
headers, timeout) -> (status, body). The default uses :mod:`urllib`; tests pass
an importable replay transport with the ``transport`` option
(``"package.module:function"``).
"""

from __future__ import annotations

import base64
import importlib
import json
import os
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from itertools import islice
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

RESPONSE_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("ds", StringType()),
        StructField("page", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
        StructField("refused", BooleanType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField("request_body", StringType()),
    ]
)

KINDS = [pa.int64(), pa.string(), *[pa.int32()] * 3, pa.string(), pa.string(), pa.bool_(), *[pa.string()] * 3]

Transport = Callable[..., tuple]


def with_query(method: str, url: str, params: dict) -> tuple[str, str | None]:
    """The address to call and the body to send; only GET has its parameters in the address."""
    query = urllib.parse.urlencode(params)
    return (f"{url}?{query}", None) if method == "GET" else (url, query)


def urllib_transport(method: str, url: str, params: dict, headers: dict, timeout: float,
                     proxies: dict | None = None, ca_file: str | None = None,
                     trusted: ssl.SSLContext | None = None) -> tuple:
    """Plain HTTP call; returns (status, body). Connection problems raise OSError.

    ``proxies`` maps http and https to a proxy; ``ca_file`` has the certificates to trust. Reading
    them takes longer than many a call, so ``trusted`` may have them already.
    """
    target, body = with_query(method, url, params)
    request = urllib.request.Request(target, body and body.encode(), method=method, headers=headers)
    secure = urllib.request.HTTPSHandler(context=trusted or ssl.create_default_context(cafile=ca_file))
    opener = urllib.request.build_opener(secure, *([urllib.request.ProxyHandler(proxies)] if proxies else []))
    try:
        with opener.open(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def token_header(request: dict) -> dict:
    """The token in the environment variable that the feed names, sent as it is."""
    token = os.environ.get(request.get("token_env") or "", "")
    return {"Authorization": token} if token else {}


def basic_auth(request: dict) -> dict:
    """Basic authentication; the feed's environment variable holds ``user:password``."""
    login = os.environ.get(request.get("token_env") or "", "")
    return {"Authorization": f"Basic {base64.b64encode(login.encode()).decode()}"} if login else {}


def imported(spec: str | Callable | None, default: Callable) -> Callable:
    """The callable that ``package.module:function`` names; a callable stands for itself."""
    if not spec or callable(spec):
        return spec or default
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def accepts_by_feed_rule(response: dict, request: dict) -> bool:
    return not (request.get("check_nonempty") and "".join((response["body"] or "").split()) == "[]")


class _DatePartition(InputPartition):
    def __init__(self, request: dict):
        self.request = request


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def fetch_date(request: dict, transport: Transport, retries: int, retry_delay: float, timeout: float,
               check: Callable[[dict, dict], bool] = accepts_by_feed_rule,
               own_headers: dict | None = None, own_params: dict | None = None,
               auth: Callable[[dict], dict] = token_header, own_options: dict | None = None) -> Iterator[tuple]:
    """Yield one row per response of one (feed, date), stopping as the paging rules say.

    A request with ``first_page`` and ``last_page`` fetches that range of pages alone.
    """
    feed_id, ds = int(request["feed_id"]), request["ds"]
    headers = {**(own_headers or {}), **auth(request)}
    url = request["base_url"].rstrip("/") + "/" + request["endpoint"].lstrip("/")
    method = request.get("method") or "GET"
    max_pages, last_page = request.get("max_pages"), request.get("last_page")
    page = request.get("first_page") or 1
    while last_page is None or page <= last_page:
        params = {**(own_params or {}), "date": ds, "page": page}
        asked = (method, *with_query(method, url, params))
        for attempt in range(1, retries + 2):
            try:
                status, body = transport(method, url, params, headers, timeout, **(own_options or {}))
                error = None
            except (OSError, HTTPException) as err:
                status, body, error = None, None, type(err).__name__
            response = {"status": status, "body": body, "page": page, "attempt": attempt}
            refused = status == 200 and not check(response, request)
            yield (feed_id, ds, page, attempt, status, body, error, refused, *asked)
            if not _retryable(status) or attempt > retries:
                break
            time.sleep(retry_delay)
        if status != 200 or refused:
            return  # the end of the data, or a failed date
        if max_pages is not None and page > int(max_pages):
            yield (feed_id, ds, page + 1, 0, None, None, "max_pages_exceeded", False, None, None, None)
            return
        page += 1


def side_by_side(runs: Iterator[Iterator[tuple]], calls: int, rows_at_once: int) -> Iterator[list[tuple]]:
    """The rows of all runs, some at a time, with ``calls`` runs under way at once.

    A call mostly waits, for the API or before a retry. Each run goes on where it stopped, so no
    more than about ``rows_at_once`` responses are held.
    """
    few = max(1, rows_at_once // calls)
    with ThreadPoolExecutor(calls) as pool:
        under_way = list(islice(runs, calls))
        while under_way:
            parts = list(pool.map(lambda run: list(islice(run, few)), under_way))
            if rows := [row for part in parts for row in part]:
                yield rows
            under_way = [run for run, part in zip(under_way, parts) if len(part) == few]
            under_way += islice(runs, calls - len(under_way))


def fetch_table(requests: DataFrame, connect: Callable[[dict], Transport] | None = None, retries: int = 2,
                retry_delay: float = 1.0, timeout: float = 30.0, check: str | Callable | None = None,
                auth: str | Callable | None = None, headers: dict | None = None, params: dict | None = None,
                request_options: dict | None = None, rows_at_once: int = 50,
                calls_at_once: int = 16) -> DataFrame:
    """Send the requests of a table from the executors that hold its rows; one row per response.

    The table has the columns that the ``requests`` option has as keys, and may have first_page and
    last_page. Each task has ``calls_at_once`` requests under way, so the number of tasks times that
    is what the API gets at once. ``connect`` gives the transport for a request's row, for instance
    one that keeps a connection open for all pages.
    """
    ship_by_value()
    names = RESPONSE_SCHEMA.names

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, KINDS)))
        trusted = None if connect else ssl.create_default_context(cafile=(request_options or {}).get("ca_file"))

        def run(request: dict) -> Iterator[tuple]:
            transport = connect(request) if connect else partial(urllib_transport, trusted=trusted)
            return fetch_date(
                request, transport, retries, retry_delay, timeout, imported(check, accepts_by_feed_rule),
                headers, params, imported(auth, token_header), request_options,
            )

        runs = (run(request) for batch in batches for request in batch.to_pylist())
        for some in side_by_side(runs, calls_at_once, rows_at_once):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in some], schema=schema)

    return requests.mapInArrow(fetch, RESPONSE_SCHEMA)


class PagedHttpReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options["requests"])
        self.transport = options.get("transport")
        self.check = options.get("check")
        self.headers = json.loads(options.get("headers", "{}"))
        self.params = json.loads(options.get("params", "{}"))
        self.retries = int(options.get("retries", 2))
        self.retry_delay = float(options.get("retry_delay", 1.0))
        self.timeout = float(options.get("timeout", 30.0))

    def partitions(self):
        return [_DatePartition(r) for r in self.requests]

    def read(self, partition: _DatePartition):
        yield from fetch_date(
            partition.request, imported(self.transport, urllib_transport), self.retries, self.retry_delay, self.timeout,
            imported(self.check, accepts_by_feed_rule), self.headers, self.params,
        )


class PagedHttpDataSource(DataSource):
    """``format("paged_http")``: responses of a paged sales API, one partition per date."""

    @classmethod
    def name(cls) -> str:
        return "paged_http"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return PagedHttpReader(self.options)


def register(spark) -> None:
    ship_by_value()
    spark.dataSource.register(PagedHttpDataSource)


def ship_by_value() -> None:
    """Pickle this module's reader by value so executors need not install the library."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
