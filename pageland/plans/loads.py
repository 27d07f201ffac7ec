"""Load jobs: extract, land, stage, quarantine and audit, for dates or (feed, date) pairs.

A zone may hold earlier loads, and a job may stop at any point. So nothing is replaced in
place; the order of writes is the promise made to readers:

1. the load plan: which run of each (feed, date) pair the load will put in place, and how;
2. accepted pages land in the raw zone under a new load, then a landing mark for each pair;
3. staging reads only landed pages, never the capture or the API again, and adds the records
   and the rejected pages under a new load of its own;
4. the page manifest lists, for each pair, the pages that readers will see and the load that
   holds each one; a page that is carried over from an earlier load stays where it is;
5. audit marks come last and name the manifest. For each pair, readers take the latest mark,
   and from it the folders to read.

A rerun with fewer pages, or none, thus hides the old ones, and a load that dies before step 5
changes nothing that readers see. :func:`resume_load` finishes what a plan promised, and
:mod:`pageland.plans.expiry` finds the loads that no mark needs any more.
"""

from __future__ import annotations

from dataclasses import dataclass
from dataclasses import replace as replace_fields

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageland.config import new_work_dir, prepare
from pageland.operators import staging
from pageland.operators.runs import Extraction
from pageland.schema import AVRO, SALES_FIELD_NAMES
from pageland.sinks import zones
from pageland.sources.raw_zone import read_landed_pages
from pageland.sources.tables import read_loads, read_or_empty, saved_keys

PAIR = ["feed_id", "ds"]
STAGE_KEYS = ["ds", "feed_id", "source_stem"]
PLAN_SCHEMA = (
    "feed_id bigint, ds date, run_id bigint, started_at timestamp, pages bigint, raw_id string, replace string, "
    "strict boolean, content bigint"
)
LANDED_SCHEMA = "feed_id bigint, ds date, pages bigint, raw_id string"
MANIFEST_SCHEMA = (
    "feed_id bigint, ds date, source_stem string, run_id bigint, records bigint, loaded_at timestamp, held_by string, load_id string"
)
# ``held_by`` lists the loads that hold the pair's pages. A mark that isn't ``published`` says that
# the pair was judged and keeps its earlier records.
MARK_SCHEMA = (
    "feed_id bigint, run_id bigint, pages bigint, rejected_pages bigint, records bigint, loaded_at timestamp, "
    "load_id string, raw_id string, held_by array<string>, published boolean, ds date"
)
# Record fields as stored in Avro, then the partition folders of the staging zone.
STAGE_SCHEMA = (
    "client string, purchase_date string, product string, price int, source_stem string, feed_id bigint, "
    "load_id string, ds date"
)
# The load of records that were there before; it sorts before all others.
ADOPTED = "0"


@dataclass(frozen=True)
class Zones:
    """Folders of one deployment: load plans, raw pages and their marks, Avro staging, quarantine,
    page manifests and audit marks."""

    plans: str
    raw: str
    landed: str
    stage: str
    rejects: str
    manifest: str
    audit: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(*(f"{root}/{name}" for name in ("plans", "raw", "landed", "stg", "rejects", "manifest", "audit")))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Zones":
        return cls.under(new_work_dir(spark, label))


@dataclass
class LoadResult:
    pairs: DataFrame  # feed_id, ds, run_id, pages and raw_id of the pairs with a counting run
    zones: Zones
    runs: DataFrame | None = None  # one row per run considered; none when landed pages are resumed
    dates: list[str] | None = None  # the dates that the load was restricted to

    def staged(self, spark: SparkSession) -> DataFrame:
        """Staged records of the loaded pairs, read back from the Avro zone."""
        return staged_zone(spark, self.zones, self.dates).join(self.pairs.select(*PAIR), PAIR, "left_semi")


def of_dates(rows: DataFrame, dates: list[str] | None) -> DataFrame:
    return rows if dates is None else rows.where(F.col("ds").isin([F.lit(d).cast("date") for d in dates]))


def read_audit(spark: SparkSession, zones_: Zones, dates: list[str] | None = None) -> DataFrame:
    """The mark that counts for each feed and date: the latest that published anything."""
    marks = of_dates(read_or_empty(spark, zones_.audit, MARK_SCHEMA), dates).where("published")
    latest = F.max_by(F.struct(*(c for c in marks.columns if c not in PAIR)), "load_id")
    return marks.groupBy(*PAIR).agg(latest.alias("mark")).select(*PAIR, "mark.*")


def page_manifest(spark: SparkSession, zones_: Zones, dates: list[str] | None = None) -> DataFrame:
    """The pages that readers see: PAIR, source_stem, run_id, records, loaded_at and held_by."""
    marks = read_audit(spark, zones_, dates).select(*PAIR, "load_id")
    loads = [r["load_id"] for r in marks.select("load_id").distinct().collect()]
    pages = of_dates(read_loads(spark, zones_.manifest, MANIFEST_SCHEMA, loads), dates)
    return pages.join(marks, [*PAIR, "load_id"], "left_semi").drop("load_id")


def staged_zone(spark: SparkSession, zones_: Zones, dates: list[str] | None = None) -> DataFrame:
    """The records that readers see: ds, feed_id, source_stem and the four fields.

    The current marks choose the folders. Only loads that hold a page of the given dates are
    listed, and of a pair whose pages all lie in one load, whole folders are read. Where a later
    load replaced single pages, the manifest tells which of a folder's pages still count.
    """
    marks = read_audit(spark, zones_, dates)
    held = marks.select(*PAIR, F.explode("held_by").alias("load_id"), (F.size("held_by") > 1).alias("mixed"))
    # One row per load, not per feed and date.
    loads = held.groupBy("load_id").agg(F.bool_or("mixed").alias("mixed")).collect()
    rows = of_dates(read_loads(spark, zones_.stage, STAGE_SCHEMA, [r["load_id"] for r in loads], AVRO, dates), dates)
    seen = rows.join(held.where("not mixed"), [*PAIR, "load_id"], "left_semi")
    if mixed := [r["load_id"] for r in loads if r["mixed"]]:
        pages = page_manifest(spark, zones_, dates).withColumnRenamed("held_by", "load_id")
        pages = pages.join(held.where("mixed"), [*PAIR, "load_id"], "left_semi")
        part = of_dates(read_loads(spark, zones_.stage, STAGE_SCHEMA, mixed, AVRO, dates), dates)
        seen = seen.unionByName(part.join(pages, [*STAGE_KEYS, "load_id"], "left_semi"))
    return seen.select(*STAGE_KEYS, *SALES_FIELD_NAMES)


def landed_zone(spark: SparkSession, zones_: Zones, dates: list[str] | None = None) -> DataFrame:
    """The raw pages of the latest landing of each feed and date; reruns hide what landed before."""
    marks = of_dates(read_or_empty(spark, zones_.landed, LANDED_SCHEMA), dates)
    current = marks.groupBy(*PAIR).agg(F.max("raw_id").alias("load_id"))
    loads = [r["load_id"] for r in current.select("load_id").distinct().collect()]
    return read_landed_pages(spark, zones_.raw, dates, loads).join(current, [*PAIR, "load_id"], "left_semi")


def extract(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: Zones,
            dates: list[str] | None = None, one_file_per_page: bool = False, check: Column | None = None,
            replace: str = "pair", strict: bool = False, after: DataFrame | None = None,
            only_changed: bool = False, by_feed: bool = True) -> LoadResult:
    """Walk the captured runs and land the accepted pages of the counting runs.

    ``check`` is the caller's own response check, a condition over the columns of responses
    that is true for a response to accept. The first 200 response that fails it ends its run.
    ``replace`` and ``strict`` go into the load plan, for staging (see :func:`stage`). ``after``
    has the plans of earlier loads; only runs that began later than those are landed. With
    ``only_changed``, a pair whose readers already see exactly these pages is left alone. Pages land in
    a folder for each feed and date, or without ``by_feed`` in one for each date.
    """
    prepare(spark)
    if dates is not None:
        responses = responses.where(F.col("ds").isin(dates))
    ex = Extraction(responses, feeds, check).materialized()
    ex.runs = ex.runs.checkpoint(eager=True)
    raw_id = zones.new_load_id()
    counting = ex.runs.where("counts").withColumn("ds", F.col("ds").try_cast("date"))
    if after is not None:
        known = after.select(*PAIR, F.struct("started_at", "run_id").alias("known"))
        later = F.col("known.run_id").isNull() | (F.struct("started_at", "run_id") > F.col("known"))
        counting = counting.join(known, PAIR, "left").where(later)
    counting = counting.join(ex.contents(), "run_id", "left").na.fill(0, ["content"])
    if only_changed:
        seen = finished_plans(spark, zones_, dates).where(F.col("replace") == replace)
        counting = counting.join(seen, [*PAIR, "run_id", "content"], "left_anti")
    plan = counting.select(
        *PAIR, "run_id", "started_at", F.col("accepted").cast("bigint").alias("pages"), F.lit(raw_id).alias("raw_id"),
        F.lit(replace).alias("replace"), F.lit(strict).alias("strict"), "content",
    )
    zones.write_marks(plan, zones_.plans)
    # From here on the plan is what was written, not what the capture says by now.
    pairs = read_or_empty(spark, zones_.plans, PLAN_SCHEMA).where(F.col("raw_id") == raw_id)
    pages = ex.pages().join(feeds.select("feed_id", "conn_id"), "feed_id")
    if after is not None or only_changed:
        pages = pages.join(pairs, [*PAIR, "run_id"], "left_semi")
    zones.write_raw_pages(pages, zones_.raw, raw_id, one_file_per_page=one_file_per_page, by_feed=by_feed)
    zones.write_marks(pairs.select(*PAIR, "pages", "raw_id"), zones_.landed)
    return LoadResult(pairs=pairs.select(*PAIR, "run_id", "pages", "raw_id"), zones=zones_, runs=ex.runs, dates=dates)


def stage(spark: SparkSession, result: LoadResult, replace: str = "pair", strict: bool = False) -> LoadResult:
    """Stage the landed pages of the loaded pairs, quarantine bad ones, then write marks.

    ``replace="pair"`` replaces each loaded (ds, feed_id) wholly (pages a shorter
    rerun lacks disappear); ``replace="page"`` replaces only the valid pages of the
    new load, as a per-file rewrite does, and keeps the others where they are. With ``strict``, a
    pair with any bad page keeps its earlier records; its bad pages are in quarantine.
    """
    prepare(spark)
    wanted = result.pairs.select(*PAIR, F.col("raw_id").alias("load_id"))
    loads = [r["load_id"] for r in wanted.select("load_id").distinct().collect()]
    landed = read_landed_pages(spark, result.zones.raw, result.dates, loads).join(wanted, [*PAIR, "load_id"], "left_semi")
    judged = staging.judge_pages(landed.select(*STAGE_KEYS, "body"))
    return publish(spark, result, judged, replace, strict)


def publish(spark: SparkSession, result: LoadResult, judged: DataFrame, replace: str = "pair",
            strict: bool = False) -> LoadResult:
    """Write the records, rejects, manifest and marks of judged pages, as :func:`stage` describes.

    The judged pages are persisted for these writes, so each body is parsed once.
    """
    if replace not in ("pair", "page"):
        raise ValueError(f"replace must be 'pair' or 'page', not {replace!r}")
    zones_, load_id = result.zones, zones.new_load_id()
    judged = staging.with_records(judged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = judged.where(F.col("reason").isNotNull())
        good, pairs = judged, result.pairs
        if strict:
            held_back = saved_keys(bad.select(*PAIR).distinct(), "held-back")
            good = judged.join(held_back, PAIR, "left_anti")
            pairs = pairs.join(held_back, PAIR, "left_anti")
        zones.write_staged(staging.explode_records(good, STAGE_KEYS), zones_.stage, load_id)
        zones.write_rejects(bad, zones_.rejects, load_id)

        size = F.size("records").cast("bigint")
        pages = good.where(F.col("reason").isNull()).groupBy(*STAGE_KEYS).agg(F.sum(size).alias("records"))
        pages = pages.join(pairs.select(*PAIR, "run_id"), PAIR).withColumns(
            {"loaded_at": F.current_timestamp(), "held_by": F.lit(load_id)}
        )
        if replace == "page":
            older = page_manifest(spark, zones_, result.dates).join(pairs, PAIR, "left_semi")
            pages = pages.unionByName(older.join(pages.select(*STAGE_KEYS), STAGE_KEYS, "left_anti"))
        write_manifest(pages, zones_, load_id)
        marks = _marks(spark, result, bad, load_id)
        if strict:
            marks = marks.join(held_back.withColumn("kept_back", F.lit(True)), PAIR, "left")
            marks = marks.withColumn("published", F.col("kept_back").isNull()).drop("kept_back")
        zones.write_marks(marks, zones_.audit, "ds")
    finally:
        judged.unpersist()
    return replace_fields(result, pairs=pairs)


def write_manifest(pages: DataFrame, zones_: Zones, load_id: str) -> None:
    """Add the list of pages that readers of a load's pairs see."""
    rows = pages.select(*PAIR, "source_stem", "run_id", "records", "loaded_at", "held_by", F.lit(load_id).alias("load_id"))
    rows.write.mode("append").partitionBy("load_id").parquet(zones_.manifest)


def _marks(spark: SparkSession, result: LoadResult, bad: DataFrame, load_id: str) -> DataFrame:
    """Audit marks of the loaded pairs, with counts of what the written manifest lists."""
    pages = read_loads(spark, result.zones.manifest, MANIFEST_SCHEMA, [load_id])
    seen = pages.groupBy(*PAIR).agg(
        F.count("*").alias("seen"), F.sum("records").alias("records"), F.collect_set("held_by").alias("held_by")
    )
    # A page whose new version is bad may still be seen in its earlier one; it counts once.
    gone = bad.select(*STAGE_KEYS).distinct().join(pages, STAGE_KEYS, "left_anti").groupBy(*PAIR).agg(F.count("*").alias("gone"))
    rejected = bad.groupBy(*PAIR).agg(F.count("*").alias("rejected_pages"))
    rows = result.pairs.join(seen, PAIR, "left").join(gone, PAIR, "left").join(rejected, PAIR, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return rows.select(
        *PAIR,
        "run_id",
        (count("seen") + count("gone")).alias("pages"),
        count("rejected_pages").alias("rejected_pages"),
        count("records").alias("records"),
        F.current_timestamp().alias("loaded_at"),
        F.lit(load_id).alias("load_id"),
        "raw_id",
        F.coalesce("held_by", F.array().cast("array<string>")).alias("held_by"),
        F.lit(True).alias("published"),
    )


def load(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: Zones,
         dates: list[str] | None = None, replace: str = "pair", strict: bool = False, after: DataFrame | None = None,
         only_changed: bool = False) -> LoadResult:
    """Extract then stage the given dates (every captured date when ``dates`` is None).

    Staging reads all feeds of a date, so they land together in few files.
    """
    landed = extract(
        spark, responses, feeds, zones_, dates, replace=replace, strict=strict, after=after, only_changed=only_changed,
        by_feed=False,
    )
    if only_changed and landed.pairs.isEmpty():
        return landed
    return stage(spark, landed, replace, strict)


def salvage(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: Zones) -> DataFrame:
    """Records of the pages served before the error, for dates that no complete run covers.

    Any error quietly ends a date here, so what is salvaged may be part of a day. It stands
    beside the loaded records under a load without audit marks: readers of the staging zone
    don't see it, and the dates still count as missing. Bad pages are quarantined.
    """
    prepare(spark)
    load_id = zones.new_load_id()
    pages = Extraction(responses, feeds).salvaged_pages()
    judged = staging.with_records(staging.judge_pages(pages.select(*STAGE_KEYS, "body"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zones.write_staged(staging.explode_records(judged, STAGE_KEYS), zones_.stage, load_id)
        zones.write_rejects(judged.where(F.col("reason").isNotNull()), zones_.rejects, load_id)
    finally:
        judged.unpersist()
    return read_loads(spark, zones_.stage, STAGE_SCHEMA, [load_id], AVRO).select(*STAGE_KEYS, *SALES_FIELD_NAMES)


def adopt_staging(staged: DataFrame, zones_: Zones) -> None:
    """Take an existing staging table over into the zone, as its earliest load.

    A page keeps the latest loaded_at of its rows.
    """
    zones.write_staged(staged.select(*STAGE_KEYS, *SALES_FIELD_NAMES), zones_.stage, ADOPTED)
    describe_adopted(staged, zones_)


def describe_adopted(staged: DataFrame, zones_: Zones) -> None:
    """Write the manifest and the marks of the zone's earliest load, whose records are these.

    The marks are summed up from the manifest, so the records are read once.
    """
    pages = staged.groupBy(*STAGE_KEYS).agg(F.count("*").alias("records"), F.max("loaded_at").alias("loaded_at"))
    pages = pages.withColumns({"run_id": F.lit(None).cast("bigint"), "held_by": F.lit(ADOPTED)})
    write_manifest(pages, zones_, ADOPTED)
    listed = read_loads(staged.sparkSession, zones_.manifest, MANIFEST_SCHEMA, [ADOPTED])
    marks = listed.groupBy(*PAIR).agg(
        F.count("source_stem").alias("pages"), F.lit(0).cast("bigint").alias("rejected_pages"),
        F.sum("records").alias("records"), F.max("loaded_at").alias("loaded_at"),
    )
    load = F.lit(ADOPTED)
    marks = marks.withColumn("run_id", F.lit(None).cast("bigint"))
    marks = marks.withColumns({"load_id": load, "raw_id": load, "held_by": F.array(load), "published": F.lit(True)})
    zones.write_marks(marks, zones_.audit, "ds")


def finished_plans(spark: SparkSession, zones_: Zones, dates: list[str] | None = None) -> DataFrame:
    """The plans of the loads whose marks readers follow now."""
    plans = of_dates(read_or_empty(spark, zones_.plans, PLAN_SCHEMA), dates)
    return plans.join(read_audit(spark, zones_, dates).select(*PAIR, "raw_id"), [*PAIR, "raw_id"], "left_semi")


def latest_plans(spark: SparkSession, zones_: Zones) -> DataFrame:
    """The last plan of each feed and date, and whether its pages landed and were judged."""
    plans = read_or_empty(spark, zones_.plans, PLAN_SCHEMA)
    last = F.max_by(F.struct(*(c for c in plans.columns if c not in PAIR)), "raw_id")
    plans = plans.groupBy(*PAIR).agg(last.alias("plan")).select(*PAIR, "plan.*")
    step = lambda folder, schema, name: (
        read_or_empty(spark, folder, schema).select(*PAIR, "raw_id").distinct().withColumn(name, F.lit(True))
    )
    landed, judged = step(zones_.landed, LANDED_SCHEMA, "landed"), step(zones_.audit, MARK_SCHEMA, "judged")
    plans = plans.join(landed, [*PAIR, "raw_id"], "left").join(judged, [*PAIR, "raw_id"], "left")
    return plans.na.fill(False, ["landed", "judged"])


def resume_load(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: Zones,
                replace: str = "pair", strict: bool = False) -> None:
    """Finish a load that stopped at any point, and load what no plan mentions yet.

    Landed pages that were never judged are staged as their plan says, without a look at the
    capture or the API. Pairs that a plan names but that never landed are extracted again, and so
    are pairs with a run that began after the last landed one. A second call changes nothing.
    ``replace`` and ``strict`` hold for what is extracted, so give those of the load that stopped.
    """
    prepare(spark)
    # The plans depend on marks that the next steps add to, so they are fixed first.
    plans = latest_plans(spark, zones_).where("landed").checkpoint(eager=True)
    waiting = plans.where("not judged")
    for how in waiting.select("replace", "strict").distinct().collect():  # four kinds at most
        pairs = waiting.where((F.col("replace") == how["replace"]) & (F.col("strict") == how["strict"]))
        stage(spark, LoadResult(pairs=pairs.select(*PAIR, "run_id", "pages", "raw_id"), zones=zones_), **how.asDict())
    load(spark, responses, feeds, zones_, replace=replace, strict=strict, after=plans)


def load_pairs(spark: SparkSession, responses: DataFrame, feeds: DataFrame, zones_: Zones, pairs: DataFrame,
               failures: list[tuple[str, str]] | None = None) -> DataFrame:
    """Load the given (feed_id, ds date) pairs so that a date fails alone; return all runs seen.

    All dates are loaded in one job. If that fails, its dates are halved, the earlier ones first,
    until the failing date stands alone: every other date is published, and the failing one stays
    without a mark for the next attempt. ``failures`` gets each failed date with its error.
    """
    wanted = saved_keys(pairs.select("feed_id", F.date_format("ds", "yyyy-MM-dd").alias("ds")).distinct(), "wanted")
    scoped = responses.join(wanted, PAIR, "left_semi")
    todo = [sorted(r["ds"] for r in wanted.select("ds").distinct().collect())]
    runs: list[DataFrame] = []
    while todo:
        dates = todo.pop()
        try:
            runs.append(load(spark, scoped, feeds, zones_, dates).runs)
        except Exception as error:
            if len(dates) < 2:
                if failures is None:
                    raise
                failures += [(d, str(error).split("\n")[0]) for d in dates]
                continue
            half = len(dates) // 2
            todo += [dates[half:], dates[:half]]
    if not runs:
        return Extraction(scoped.limit(0), feeds).runs
    out = runs[0]
    for more in runs[1:]:
        out = out.unionByName(more)
    return out
