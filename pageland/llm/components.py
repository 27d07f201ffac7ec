"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component: node, component.

    edges has longs a and b. In each round every node is linked to the smallest of its
    neighbours, first those above it, then those below (the large-star and small-star steps),
    until each component is a star around its smallest node. Every round is a group and a
    join over the edges, so no task meets a component whole. Nodes without an edge to another
    node are left out.
    """

    def star(pairs: DataFrame) -> DataFrame:
        centre = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
        return pairs.join(centre, "a")

    def oriented(pairs: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b"), F.least("a", "b")
        return pairs.filter("a <> b").select(high.alias("a"), low.alias("b")).distinct()

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    edges = written(oriented(edges), "edges")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).filter("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
        low = star(oriented(large))
        small = low.select(F.col("b").alias("a"), F.col("centre").alias("b")).unionAll(low.select("a", F.col("centre").alias("b")))
        edges = written(oriented(small), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
