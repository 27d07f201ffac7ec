"""Named jobs and reports over a folder of input tables, each ``f(spark, base_dir)``.

``base_dir`` holds the captured tables as Parquet (``feeds``, ``responses``,
``raw_files``, ``staged_sales``, ``audit_marks``, ``load_requests``). Reports return
a DataFrame straight from the plan. Jobs write their zones (raw JSON pages, Avro
staging, quarantine, audit marks) into a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.config import new_work_dir, prepare
from pageland.functions.records import starts_as_array
from pageland.operators import loads, monitoring, quality, sales, staging
from pageland.operators.runs import Extraction
from pageland.plans import custom, expiry, files, history, rewrites
from pageland.plans import loads as jobs
from pageland.schema import AVRO, SALES_FIELD_NAMES, STAGED_COLUMNS
from pageland.sinks import zones
from pageland.sources import raw_zone, tables

# A sale with what some feeds send beside the four fields, as an Avro record schema.
EXTENDED_SALES = """{"type": "record", "name": "ExtendedSales", "fields": [
    {"name": "client", "type": ["null", "string"], "default": null},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "long"},
    {"name": "currency", "type": ["null", "string"], "default": null},
    {"name": "qty", "type": ["null", "int"], "default": null},
    {"name": "meta", "default": null, "type": ["null", {"type": "record", "name": "Meta", "fields": [
        {"name": "store", "type": {"type": "record", "name": "Store", "fields": [
            {"name": "id", "type": "int"},
            {"name": "tags", "type": {"type": "array", "items": "string"}}]}},
        {"name": "coupon", "type": ["null", "string"], "default": null}]}]}]}"""

DAILY_RUN_DATE = "2022-11-25"
READ_START, READ_END = "2022-08-09", "2023-02-08"


def _extraction(spark: SparkSession, base: str) -> Extraction:
    prepare(spark)
    return Extraction(tables.responses(spark, base), tables.feeds(spark, base)).materialized()


def _records(spark: SparkSession, base: str) -> DataFrame:
    """Staged records of the accepted pages, computed in one plan (no zone writes)."""
    return staging.staged_records(_extraction(spark, base).pages())


# ---------------------------------------------------------------- extraction and staging jobs


def extract_api_pages(spark: SparkSession, base: str) -> DataFrame:
    """Land the accepted pages of every counting run, then read the raw zone back."""
    z = jobs.Zones.fresh(spark, "extract")
    jobs.extract(spark, tables.responses(spark, base), tables.feeds(spark, base), z)
    return jobs.landed_zone(spark, z).select("feed_id", "ds", "page", "source_stem", "body")


def stage_response_pages(spark: SparkSession, base: str) -> DataFrame:
    """Extract, land, stage as Avro (quarantining bad pages), audit; return staged rows."""
    z = jobs.Zones.fresh(spark, "stage")
    result = jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z)
    return result.staged(spark).select(*STAGED_COLUMNS)


def process_sales_daily(spark: SparkSession, base: str, run_date: str = DAILY_RUN_DATE) -> DataFrame:
    """The scheduled daily run for one date: only that date is read, landed and staged."""
    z = jobs.Zones.fresh(spark, f"daily-{run_date}")
    result = jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z, dates=[run_date])
    return result.staged(spark).select(*STAGED_COLUMNS)


def write_load_audit(spark: SparkSession, base: str) -> DataFrame:
    z = jobs.Zones.fresh(spark, "audit")
    jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z)
    return jobs.read_audit(spark, z).select("feed_id", "ds", "pages", "rejected_pages", "records")


def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected accepted pages with their first violation, written as a ds-partitioned table."""
    rejects = staging.rejected_pages(_extraction(spark, base).pages())
    path = new_work_dir(spark, "rejects")
    zones.write_rejects(rejects, path)
    return spark.read.parquet(path).select("feed_id", "ds", "source_stem", "pos", "field", "reason")


def backfill_requested_dates(spark: SparkSession, base: str) -> DataFrame:
    """Expand valid requests, skip marked backfill dates, load the rest, report outcomes."""
    prepare(spark)
    feeds = tables.feeds(spark, base)
    pairs = loads.requested_pairs(tables.load_requests(spark, base), feeds)
    marked = loads.marked_pairs(tables.audit_marks(spark, base)).withColumn("marked", F.lit(True))
    pairs = pairs.join(marked, ["feed_id", "ds"], "left")
    skip = F.col("all_backfill") & F.coalesce(F.col("marked"), F.lit(False))
    to_load = pairs.where(~skip).select("feed_id", "ds")
    z = jobs.Zones.fresh(spark, "backfill")
    failures: list[tuple[str, str]] = []
    runs = jobs.load_pairs(spark, tables.responses(spark, base), feeds, z, to_load, failures)
    return loads.load_outcomes(pairs, runs, jobs.staged_zone(spark, z), skip, [d for d, _ in failures])


def catchup_feed_dates(spark: SparkSession, base: str) -> DataFrame:
    """Load every served date without an audit mark; report each date's outcome."""
    prepare(spark)
    feeds = tables.feeds(spark, base)
    missing = loads.missing_load_dates(feeds, tables.audit_marks(spark, base))
    z = jobs.Zones.fresh(spark, "catchup")
    failures: list[tuple[str, str]] = []
    runs = jobs.load_pairs(spark, tables.responses(spark, base), feeds, z, missing, failures)
    return loads.load_outcomes(missing, runs, jobs.staged_zone(spark, z), failed_dates=[d for d, _ in failures])


def _zone_with_existing(spark: SparkSession, base: str, label: str) -> jobs.Zones:
    z = jobs.Zones.fresh(spark, label)
    jobs.adopt_staging(tables.staged_sales(spark, base), z)
    return z


def reload_staged_dates(spark: SparkSession, base: str) -> DataFrame:
    """Replace each reloaded (feed_id, ds) of the existing staging zone wholly."""
    z = _zone_with_existing(spark, base, "reload")
    jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z, replace="pair")
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def upsert_staged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Merge fresh pages into the existing staging zone page by page."""
    z = _zone_with_existing(spark, base, "upsert")
    jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z, replace="page")
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def resume_interrupted_load(spark: SparkSession, base: str) -> DataFrame:
    """Restartable reload of the existing staging zone; the finished zone is returned."""
    z = _zone_with_existing(spark, base, "resume")
    jobs.resume_load(spark, tables.responses(spark, base), tables.feeds(spark, base), z)
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def reload_dates_strict(spark: SparkSession, base: str) -> DataFrame:
    """Reload dates all or nothing: a date with any bad page keeps its earlier records."""
    z = _zone_with_existing(spark, base, "strict")
    jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z, strict=True)
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def staged_page_manifest(spark: SparkSession, base: str) -> DataFrame:
    """After a page-wise merge, every page that readers see and the run that supplied it."""
    z = _zone_with_existing(spark, base, "manifest")
    jobs.load(spark, tables.responses(spark, base), tables.feeds(spark, base), z, replace="page")
    return jobs.page_manifest(spark, z).select("feed_id", "ds", "source_stem", "run_id", "records")


def expire_old_loads(spark: SparkSession, base: str, grace: timedelta = timedelta(days=30)) -> DataFrame:
    """Replay all complete runs, then delete the loads that newer ones replaced a grace period ago."""
    responses = tables.responses(spark, base)
    z = jobs.Zones.fresh(spark, "expiry")
    history.replay_runs(spark, responses, tables.feeds(spark, base), z)
    finished = responses.groupBy("run_id").agg(F.max("fetched_at").alias("finished_at"))
    now = responses.agg(F.max("fetched_at")).first()[0]
    return expiry.expire_loads(spark, z, now, grace, finished)


def erase_inactive_clients(spark: SparkSession, base: str, cutoff: str = "2023-02-08") -> DataFrame:
    """The whole staging zone after the names of clients who stopped buying were removed."""
    z = _zone_with_existing(spark, base, "erasure")
    rewrites.erase_inactive_clients(spark, z, cutoff)
    loaded = jobs.page_manifest(spark, z).select(*jobs.STAGE_KEYS, "loaded_at")
    return jobs.staged_zone(spark, z).join(loaded, jobs.STAGE_KEYS).select(*STAGED_COLUMNS, "loaded_at")


def load_until_any_error(spark: SparkSession, base: str) -> DataFrame:
    """Every run up to whatever ended it, later runs over earlier ones, page by page."""
    z = jobs.Zones.fresh(spark, "lenient")
    history.load_until_any_error(spark, tables.responses(spark, base), tables.feeds(spark, base), z)
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def sales_as_of(spark: SparkSession, base: str, as_of: str = "2023-03-15 00:00:00+00:00") -> DataFrame:
    """The staged sales exactly as they stood at an earlier moment."""
    prepare(spark)
    return history.sales_as_of(tables.responses(spark, base), tables.feeds(spark, base), as_of)


def sales_loaded_since(spark: SparkSession, base: str, since: str = "2023-03-01 00:00:00+00:00") -> DataFrame:
    """All rows of the dates that finished loading since a job's last visit."""
    rows, _ = history.loaded_since(tables.audit_marks(spark, base), tables.staged_sales(spark, base), since)
    return rows.select(*STAGED_COLUMNS, "loaded_at")


def consolidate_sales_history(spark: SparkSession, base: str) -> DataFrame:
    """One sales history, each date from the best of the API capture, the old raw and the old staging zone."""
    return history.sales_history(
        spark, tables.responses(spark, base), tables.feeds(spark, base), tables.raw_files(spark, base),
        tables.staged_sales(spark, base), new_work_dir(spark, "history"),
    )


def record_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Loads that ended without error but with far fewer records than the feed's last ones."""
    return loads.record_drops(write_load_audit(spark, base))


def salvage_failed_dates(spark: SparkSession, base: str) -> DataFrame:
    """Records of the pages served before the error, for dates that no complete run covers."""
    z = jobs.Zones.fresh(spark, "salvage")
    return jobs.salvage(spark, tables.responses(spark, base), tables.feeds(spark, base), z).select(*STAGED_COLUMNS)


def extract_checked_pages(spark: SparkSession, base: str) -> DataFrame:
    """Extract with a check that lets only JSON arrays pass, so that error pages sent as 200 end a date."""
    z = jobs.Zones.fresh(spark, "checked")
    check = starts_as_array(F.col("body"))
    jobs.extract(spark, tables.responses(spark, base), tables.feeds(spark, base), z, check=check)
    return jobs.landed_zone(spark, z).select("feed_id", "ds", "page", "source_stem", "body")


def stage_raw_zone(spark: SparkSession, base: str) -> DataFrame:
    """Convert the listed raw zone's page files to Avro, one output per source stem."""
    return files.stage_files(spark, tables.raw_files(spark, base), new_work_dir(spark, "raw-stage"))


def stage_custom_schema(spark: SparkSession, base: str) -> DataFrame:
    """Stage accepted pages with the optional and nested fields that some feeds send."""
    rows = custom.stage_with_schema(_extraction(spark, base).pages(), new_work_dir(spark, "extended"), EXTENDED_SALES)
    store = F.col("meta.store")
    return rows.select(
        "ds", "feed_id", "source_stem", "client", "purchase_date", "product", "price", "currency", "qty",
        store["id"].alias("store_id"), store["tags"].alias("store_tags"), F.col("meta.coupon").alias("coupon"),
    )


def raw_zone_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every raw-zone page file that staging rejects, with its first violation."""
    prepare(spark)
    return files.file_rejects(tables.raw_files(spark, base))


def convert_new_raw_files(spark: SparkSession, base: str) -> DataFrame:
    """Convert the raw-zone pages that the existing staging zone lacks or that changed since."""
    z = _zone_with_existing(spark, base, "convert")
    listing, staged = tables.raw_files(spark, base), tables.staged_sales(spark, base)
    return files.convert_new_files(spark, listing, tables.feeds(spark, base), staged, z).select(*STAGED_COLUMNS)


def curated_sales(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned sales table for analysts, from everything the API delivered."""
    root = new_work_dir(spark, "curated")
    _records(spark, base).write.parquet(f"{root}/records")
    curated = quality.curated_sales(spark.read.parquet(f"{root}/records")).hint("rebalance", "ds")
    zones.write_table(curated, f"{root}/sales", ["ds"])
    columns = ["ds", "feed_id", "source_stem", "client", "purchase_day", "product", "price"]
    return spark.read.parquet(f"{root}/sales").select(*columns)


def dedupe_staged_sales(spark: SparkSession, base: str) -> DataFrame:
    path = new_work_dir(spark, "dedupe")
    zones.write_table(sales.dedupe_staged_sales(tables.staged_sales(spark, base)), path, ["ds"])
    return spark.read.parquet(path).select(*sales.RECORD_KEY, "loaded_at")


# ---------------------------------------------------------------- reports over runs and pages


def run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return _extraction(spark, base).run_outcomes()


def page_record_counts(spark: SparkSession, base: str) -> DataFrame:
    return staging.page_record_counts(_extraction(spark, base).pages())


def api_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_summary(_records(spark, base))


def reject_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_reason_summary(staging.rejected_pages(_extraction(spark, base).pages()))


def unknown_record_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_record_keys(_extraction(spark, base).pages(), SALES_FIELD_NAMES)


def short_page_check(spark: SparkSession, base: str) -> DataFrame:
    ex = _extraction(spark, base)
    return quality.short_pages(ex.pages(), ex.runs, ex.rules)


def stale_staged_pages(spark: SparkSession, base: str) -> DataFrame:
    ex = _extraction(spark, base)
    return loads.stale_pages(tables.staged_sales(spark, base), ex.runs, ex.page_keys())


def rerun_record_diff(spark: SparkSession, base: str) -> DataFrame:
    ex = _extraction(spark, base)
    return quality.rerun_record_diff(ex.complete_pages(), ex.runs)


def reload_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The staged records that a reload of all captured dates adds and removes."""
    ex = _extraction(spark, base)
    reloaded = ex.runs.where("counts").select("feed_id", "ds")
    before = tables.staged_sales(spark, base).join(reloaded, ["feed_id", "ds"], "left_semi")
    return loads.change_feed(before, staging.staged_records(ex.pages()))


def feed_daily_revenue_by_purchase_hour(spark: SparkSession, base: str) -> DataFrame:
    return quality.revenue_by_purchase_hour(_records(spark, base))


def product_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.product_name_variants(_records(spark, base))


def purchase_date_lag(spark: SparkSession, base: str) -> DataFrame:
    return quality.purchase_date_lag(_records(spark, base))


def monthly_sales_by_purchase_date(spark: SparkSession, base: str) -> DataFrame:
    return quality.monthly_sales_by_purchase_date(_records(spark, base))


# ---------------------------------------------------------------- reports over responses


def late_responses(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.late_responses(tables.responses(spark, base))


def feed_daily_health(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.feed_daily_health(tables.responses(spark, base), tables.feeds(spark, base))


def response_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.response_status_summary(tables.responses(spark, base))


def retried_pages(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.retried_pages(tables.responses(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.duplicate_deliveries(tables.responses(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.latency_quantiles(tables.responses(spark, base))


# ---------------------------------------------------------------- raw zone listing


def select_raw_json_files(spark: SparkSession, base: str) -> DataFrame:
    return raw_zone.select_json_files(tables.raw_files(spark, base)).select(
        "path", "conn_id", "ds", "source_stem", "page"
    )


def raw_zone_inventory(spark: SparkSession, base: str) -> DataFrame:
    return raw_zone.zone_inventory(tables.raw_files(spark, base))


# ---------------------------------------------------------------- audit and requests


def missing_load_dates(spark: SparkSession, base: str) -> DataFrame:
    return loads.missing_load_dates(tables.feeds(spark, base), tables.audit_marks(spark, base))


def feed_load_coverage(spark: SparkSession, base: str) -> DataFrame:
    return loads.feed_load_coverage(tables.feeds(spark, base), tables.audit_marks(spark, base))


def audit_staged_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return loads.audit_staged_reconcile(tables.audit_marks(spark, base), tables.staged_sales(spark, base))


def invalid_load_requests(spark: SparkSession, base: str) -> DataFrame:
    return loads.invalid_load_requests(tables.load_requests(spark, base), tables.feeds(spark, base))


# ---------------------------------------------------------------- reports over the staging zone


def daily_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_sales_totals(tables.staged_sales(spark, base))


def top_products_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return sales.top_products_by_revenue(tables.staged_sales(spark, base))


def client_spend(spark: SparkSession, base: str) -> DataFrame:
    return sales.client_spend(tables.staged_sales(spark, base))


def duplicate_sales_records(spark: SparkSession, base: str) -> DataFrame:
    return sales.duplicate_sales_records(tables.staged_sales(spark, base))


def price_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return sales.price_anomalies(tables.staged_sales(spark, base))


def new_clients_daily(spark: SparkSession, base: str) -> DataFrame:
    return sales.new_clients_daily(tables.staged_sales(spark, base))


def client_retention_monthly(spark: SparkSession, base: str) -> DataFrame:
    return sales.client_retention_monthly(tables.staged_sales(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return sales.products_bought_together(tables.staged_sales(spark, base))


def read_staged_dates(spark: SparkSession, base: str, start: str = READ_START, end: str = READ_END) -> DataFrame:
    rows = sales.read_dates(tables.staged_sales(spark, base), start, end)
    return rows.select(*STAGED_COLUMNS, "loaded_at")


def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_distinct_clients(tables.staged_sales(spark, base))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_price_quantiles(tables.staged_sales(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return sales.top_products_by_count(tables.staged_sales(spark, base))


def fetch_api_pages_live(spark: SparkSession, base: str) -> DataFrame:
    """Page through the live API for every requested date; one outcome row per date.

    Without network access every date ends as a failed run (connection errors after
    retries) and nothing is landed.
    """
    from pageland.plans import live

    raw = new_work_dir(spark, "live") + "/raw"
    return live.fetch_and_land(
        spark, tables.feeds(spark, base), tables.load_requests(spark, base), raw, retry_delay=0.2
    )


# ---------------------------------------------------------------- streaming jobs


def _stream_of(spark: SparkSession, base: str, name: str) -> DataFrame:
    from pageland.streaming.jobs import read_stream

    schema = tables.read_table(spark, base, name).schema
    # A file stream lists a folder or a glob; the glob picks out this table's file(s).
    return read_stream(spark, f"{base.rstrip('/')}/{name}.parque[t]", schema)


def stream_stage_responses(spark: SparkSession, base: str) -> DataFrame:
    """Stage responses as they stream in; the staging zone after the stream is returned."""
    from pageland.streaming.jobs import stage_responses_stream

    prepare(spark)
    root = new_work_dir(spark, "stream-stage")
    z = jobs.Zones.under(root)
    stage_responses_stream(_stream_of(spark, base, "responses"), tables.feeds(spark, base), z, f"{root}/state")
    return jobs.staged_zone(spark, z).select(*STAGED_COLUMNS)


def stream_daily_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    from pageland.streaming.jobs import daily_totals_stream

    prepare(spark)
    root = new_work_dir(spark, "stream-totals")
    daily_totals_stream(_stream_of(spark, base, "responses"), tables.feeds(spark, base), f"{root}/totals", f"{root}/state")
    try:
        totals = spark.read.parquet(f"{root}/totals")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return sales.sales_summary(spark.createDataFrame([], "feed_id bigint, ds date, client string, price int"))
    return totals.where(F.col("records") > 0).select("feed_id", "ds", "records", "revenue", "clients", "negative")


def stream_feed_status_counts(spark: SparkSession, base: str) -> DataFrame:
    from pageland.streaming.jobs import status_counts_stream

    root = new_work_dir(spark, "stream-status")
    status_counts_stream(_stream_of(spark, base, "responses"), f"{root}/counts", f"{root}/state")
    return spark.read.parquet(f"{root}/counts").select("feed_id", "window_start", "status", "responses")


def stream_raw_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    from pageland.streaming.jobs import raw_file_ingest_stream

    prepare(spark)
    root = new_work_dir(spark, "stream-raw")
    raw_file_ingest_stream(_stream_of(spark, base, "raw_files"), f"{root}/stg", f"{root}/rejects", f"{root}/state")
    schema = ("client string, purchase_date string, product string, price int, batch_id int, ds date, "
              "conn_id string, source_stem string")
    back = spark.read.schema(schema).format(AVRO).load(f"{root}/stg")
    return back.select(
        "conn_id", "ds", "source_stem", raw_zone.stem_page(F.col("source_stem")).alias("page"), *SALES_FIELD_NAMES
    )
