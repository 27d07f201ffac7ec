"""pageland: land paged sales API responses as raw JSON and stage them as Avro, on Spark.

The library turns captured HTTP responses (or a live paged API) into a raw zone of
JSON pages and a staging zone of four-field sales records, with quarantine tables,
load audit marks, date backfills and the operational reports built on top of them.
Every job is a Spark DataFrame plan; Python runs only inside tasks where a step
cannot be expressed with built-in functions (HTTP fetching, Unicode NFKC folding).
"""

__all__ = ["config", "schema"]
