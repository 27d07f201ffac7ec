"""A made-up sales API for tests, importable on executors: three pages a date, the third an error page."""

from __future__ import annotations

RECORD = '[{"purchase_date": "2022-08-09", "product": "lamp", "price": 5}]'


def answer(method: str, url: str, params: dict, headers: dict, timeout: float) -> tuple:
    if headers.get("X-Client") != "nightly" or params.get("region") != "north":
        return 401, ""
    if params["date"] == "2022-08-10":
        return 500, ""
    return (200, RECORD) if params["page"] < 3 else (200, '{"error": "maintenance"}')


def is_array(response: dict, request: dict) -> bool:
    return request["ds"] >= "2022" and response["body"].startswith("[")
