"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageland.llm.tables import running_total, text_of, word_count, written

REPEATS = 3


def ranked_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A weight for each row of sources: the cycle repeats in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    weight = F.get(F.array(*[F.lit(w) for w in cycle]), place).cast("double")
    return sources.select("source", weight.alias("weight"))


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Share the words of all sources by weight; no source gets over repeats times its size.

    What a full source can't take is shared among the others by weight. With the sources in
    the order in which they fill up, a source is full if the level that the others would
    reach without it is above its own limit. sizes has a row per source: source, weight and
    source_size.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    full_first = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    from_here = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    leveled = (
        sizes.withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("taken_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("taken_before")) / F.sum("weight").over(from_here))
        .withColumn("open_level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("cap"), F.coalesce("open_level", "fills_at") * F.col("weight"))
    return leveled.select("source", "weight", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """Choose whole documents, repeated where needed, so that each source meets its target.

    Every source offers its shuffled documents, repeats times over. A document's virtual
    finish time is the number of words its source has offered by then, divided by the
    source's weight. All offers are sorted by that time and cut where the words of all
    documents, the budget, are used up. A source that runs out leaves its share to the others.

    weights has a row per source: source, weight (above 0). Without it the weights 1, 2, 3
    repeat along the sources. Returns one row per input row: doc_id, size (words),
    source_size, target and taken, the words that the mix takes of it. Null text has no
    words; null is a source like any other. A repeated row is a document of its own. Other
    columns are ignored. Rerunning gives the same mix.
    """
    sized = written(docs.select("doc_id", "source", word_count(text_of()).alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights if weights is not None else ranked_weights(per_source)
    weights = weights.select(F.col("source").alias("of"), "weight")
    sizes = per_source.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(sizes, repeats)

    # All sources in one order: the words before a source's first document are those of the
    # sources before it, and its own documents follow in shuffled order.
    shuffled = sized.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    summed = running_total(shuffled, ["source", "draw", "doc_id", "size"], "size", "words")
    sources = Window.orderBy(F.col("source").asc_nulls_first())
    starts = targets.withColumn("start", F.sum("source_size").over(sources) - F.col("source_size"))
    offered = summed.join(starts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    offers = offered.select(
        "doc_id", "draw", "source", "size", "source_size", "target", "weight",
        (F.col("words") - F.col("start")).alias("place"),
        F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"),
    ).withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("place")) / F.col("weight"))
    queue = running_total(offers, ["finish", "source", "draw", "doc_id", "turn"], "size", "served")

    budget = sized.agg(F.sum("size")).first()[0] or 0
    taken = F.sum(F.when(F.col("served") <= budget, F.col("size")).otherwise(0))
    one_row = ["doc_id", "source", "place", "size", "source_size", "target"]
    chosen = queue.groupBy(*one_row).agg(taken.alias("taken"), F.count("*").alias("offers"))
    # Repeated rows without words share a place; they come back as often as they came.
    rows = chosen.withColumn("row", F.explode(F.sequence(F.lit(1), (F.col("offers") / repeats).cast("int"))))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Rows without a doc_id can't be named by the mix; they stay once each.
    """
    named = docs.filter(F.col("doc_id").isNotNull())
    taken = mix_sources(named).filter(F.col("taken") > 0)
    turns = taken.groupBy("doc_id").agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("turns"))
    rows = named.select("doc_id", F.struct(*docs.columns).alias("row")).join(turns, "doc_id")
    mixed = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("turns"))))
    return mixed.select("row.*").unionByName(docs.filter(F.col("doc_id").isNull()))
