"""Plain-Python restatement of the paging and record rules, used as a test oracle.

It reads the Parquet tables with pandas and walks runs and pages one by one, the
obvious way, so the Spark plans can be checked against it on small inputs.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pandas as pd

FIELDS = ["client", "purchase_date", "product"]


def load(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def _none(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NA or x is pd.NaT:
        return None
    return x


def runs_table(responses: pd.DataFrame, feeds: pd.DataFrame) -> dict:
    """run_id -> dict(feed_id, ds, started_at, accepted, end_page, end_status, outcome, counts, pages)."""
    rules = {}
    for f in feeds.itertuples():
        rules[int(f.feed_id)] = f
    final = {}
    first_at = {}
    meta = {}
    for r in responses.itertuples():
        if r.page < 1:
            continue
        key = (int(r.run_id), int(r.page))
        prev = final.get(key)
        if prev is None or (r.attempt, r.response_id) > (prev.attempt, prev.response_id):
            final[key] = r
        run = int(r.run_id)
        first_at[run] = min(first_at.get(run, r.fetched_at), r.fetched_at)
        meta.setdefault(run, (int(r.feed_id), r.ds))
    by_run = defaultdict(dict)
    for (run, page), r in final.items():
        by_run[run][page] = r
    out = {}
    for run, pages in by_run.items():
        feed_id, ds = meta[run]
        rule = rules.get(feed_id)
        check = bool(rule.check_nonempty) if rule is not None else False
        ends = set(int(s) for s in rule.end_statuses) if rule is not None else set()
        max_pages = _none(rule.max_pages) if rule is not None else None
        page = 1
        accepted = []
        end_status = None
        outcome = "error"
        while True:
            r = pages.get(page)
            if r is None:
                end_status = None
                outcome = "error"
                break
            status = _none(r.status)
            body = _none(r.body)
            empty = body is not None and "".join(c for c in body if c not in " \t\n\r\x0b\x0c") == "[]"
            if status == 200 and not (check and empty):
                accepted.append(page)
                page += 1
                continue
            end_status = status
            if status is not None and int(status) in ends:
                outcome = "end"
            elif status == 200 and check and empty:
                outcome = "check"
            else:
                outcome = "error"
            break
        if outcome in ("end", "check") and max_pages is not None and len(accepted) > int(max_pages):
            outcome = "limit"
        out[run] = dict(
            run_id=run,
            feed_id=feed_id,
            ds=ds,
            started_at=first_at[run],
            accepted=len(accepted),
            end_page=page,
            end_status=None if end_status is None else int(end_status),
            outcome=outcome,
            complete=outcome in ("end", "check"),
            pages={p: pages[p] for p in accepted},
        )
    best = {}
    for run, info in out.items():
        if not info["complete"]:
            continue
        key = (info["feed_id"], info["ds"])
        rank = (info["started_at"], run)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, run)
    counting = {run for _, run in best.values()}
    for run, info in out.items():
        info["counts"] = run in counting
    return out


def accepted_pages(runs: dict) -> list[dict]:
    rows = []
    for info in runs.values():
        if not info["counts"]:
            continue
        for page, r in info["pages"].items():
            rows.append(
                dict(
                    feed_id=info["feed_id"],
                    ds=info["ds"],
                    page=page,
                    source_stem=f"sales_{info['ds']}_{page}",
                    body=_none(r.body),
                    run_id=info["run_id"],
                )
            )
    return rows


def _reject_constant(name):
    raise ValueError(name)


def _pairs(pairs):
    return dict(pairs)


def judge(body):
    """(records, verdict): verdict is None or (pos, field, reason); elements count or None."""
    if body is None:
        return None, (None, None, "malformed_json"), None
    try:
        doc = json.loads(body, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except ValueError:
        return None, (None, None, "malformed_json"), None
    if not isinstance(doc, list):
        return None, (None, None, "not_array"), None
    records = []
    for i, e in enumerate(doc):
        if not isinstance(e, dict):
            return None, (i, None, "not_object"), len(doc)
        for name in FIELDS:
            if name not in e:
                if name == "client":
                    continue
                return None, (i, name, "missing_field"), len(doc)
            v = e[name]
            if v is None:
                return None, (i, name, "null_field"), len(doc)
            if not isinstance(v, str):
                return None, (i, name, "wrong_type"), len(doc)
        if "price" not in e:
            return None, (i, "price", "missing_field"), len(doc)
        p = e["price"]
        if p is None:
            return None, (i, "price", "null_field"), len(doc)
        if isinstance(p, bool) or not isinstance(p, int):
            return None, (i, "price", "wrong_type"), len(doc)
        if not -(2**31) <= p < 2**31:
            return None, (i, "price", "out_of_range"), len(doc)
        records.append((e.get("client", ""), e["purchase_date"], e["product"], p))
    return records, None, len(doc)


def staged(pages: list[dict]) -> list[tuple]:
    rows = []
    for p in pages:
        records, verdict, _ = judge(p["body"])
        if verdict is None:
            for rec in records:
                rows.append((p["ds"], p["feed_id"], p["source_stem"], *rec))
    return rows


def rejects(pages: list[dict]) -> list[tuple]:
    rows = []
    for p in pages:
        _, verdict, _ = judge(p["body"])
        if verdict is not None:
            rows.append((p["feed_id"], p["ds"], p["source_stem"], *verdict))
    return rows
