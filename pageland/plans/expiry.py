"""Expiry of loads that newer ones replaced, so that reruns don't fill the disk."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageland.plans.loads import MARK_SCHEMA, PAIR, Zones, of_dates
from pageland.sinks import zones
from pageland.sources.tables import read_or_empty


def load_states(marks: DataFrame, now: datetime, grace: timedelta) -> DataFrame:
    """Add replaced_at and state to audit marks: 'current', 'kept' or 'expired'.

    A mark is replaced when the next one of its feed and date was loaded, and expires a grace
    period later, so that readers who began before the replacement can finish.
    """
    following = F.lead("loaded_at").over(Window.partitionBy(*PAIR).orderBy("load_id"))
    marks = marks.withColumn("replaced_at", following)
    old = F.col("replaced_at") <= F.lit(now - grace)
    state = F.when(F.col("replaced_at").isNull(), "current").when(old, "expired").otherwise("kept")
    return marks.withColumn("state", state)


def unneeded(states: DataFrame, loads: str) -> DataFrame:
    """The load_id and ds of all folders that only expired marks name in the column ``loads``."""
    named = states.select(F.explode(loads).alias("load_id"), "ds", "state")
    return named.groupBy("load_id", "ds").agg(F.bool_and(F.col("state") == "expired").alias("old")).where("old").drop("old")


def expire_loads(spark: SparkSession, zones_: Zones, now: datetime, grace: timedelta = timedelta(days=30),
                 finished: DataFrame | None = None, dates: list[str] | None = None) -> DataFrame:
    """Delete raw pages and staged records that no current or kept mark names; return all marks' states.

    Only loads that this process wrote are deleted; older ones are for the owner of the storage,
    who finds them as 'expired' in the result. A second call deletes nothing more. ``finished``
    (run_id, finished_at) says when runs ended that were loaded from a capture later. With ``dates``
    only their marks and folders are looked at.
    """
    marks = of_dates(read_or_empty(spark, zones_.audit, MARK_SCHEMA), dates).where("published")
    if finished is not None:
        marks = marks.join(finished, "run_id", "left").withColumn("loaded_at", F.coalesce("finished_at", "loaded_at"))
    states = load_states(marks, now, grace).withColumn("raw", F.array("raw_id")).checkpoint(eager=True)
    for folder, loads in ((zones_.stage, "held_by"), (zones_.raw, "raw")):
        for row in unneeded(states, loads).toLocalIterator():
            zones.delete_load(spark, folder, row["load_id"], row["ds"])
    return states.select("run_id", *PAIR, "pages", "replaced_at", "state")
