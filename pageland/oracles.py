"""Expected-result SQL (DuckDB dialect) stating what several reports return.

Each statement reads the input tables registered as views under their own names
and lives in a ``.sql`` file beside the code of the report it restates. The tests
compare every report with its statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# report name -> SQL file (relative to the package)
STATEMENTS = {
    "daily_sales_totals": "operators/daily_sales_totals.sql",
    "top_products_by_revenue": "operators/top_products_by_revenue.sql",
    "client_spend": "operators/client_spend.sql",
    "duplicate_sales_records": "operators/duplicate_sales_records.sql",
    "dedupe_staged_sales": "operators/dedupe_staged_sales.sql",
    "new_clients_daily": "operators/new_clients_daily.sql",
    "client_retention_monthly": "operators/client_retention_monthly.sql",
    "products_bought_together": "operators/products_bought_together.sql",
    "read_staged_dates": "operators/read_staged_dates.sql",
    "late_responses": "operators/late_responses.sql",
    "feed_daily_health": "operators/feed_daily_health.sql",
    "response_status_summary": "operators/response_status_summary.sql",
    "retried_pages": "operators/retried_pages.sql",
    "duplicate_deliveries": "operators/duplicate_deliveries.sql",
    "stream_feed_status_counts": "operators/status_counts_by_hour.sql",
    "missing_load_dates": "operators/missing_load_dates.sql",
    "feed_load_coverage": "operators/feed_load_coverage.sql",
    "audit_staged_reconcile": "operators/audit_staged_reconcile.sql",
    "invalid_load_requests": "operators/invalid_load_requests.sql",
    "select_raw_json_files": "sources/select_raw_json_files.sql",
    "raw_zone_inventory": "sources/raw_zone_inventory.sql",
}


def statements() -> dict[str, str]:
    return {name: (HERE / rel).read_text() for name, rel in STATEMENTS.items()}
