"""Mine hard negatives: rows of another label that score just below an anchor's positives.

The rows are packed into an R-tree by sorting and tiling: Spark range-partitions them by label
and leading component into tiles of bounded size, and a task sorts its tile on into leaves. Every
node has the smallest and largest value of each component, and so an interval for the inner
product with any anchor. A search opens the most promising node first and skips those that can
hold nothing inside an anchor's score window, or nothing as good as what it has found.
"""

from __future__ import annotations

import heapq
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageland.llm.tables import written

SCALE, POSITIVES, NEGATIVES, FLOOR_PERCENT = 256, 5, 5, 80
TILE_ROWS, ANCHOR_ROWS, LEAF_ROWS, SLABS, FANOUT, AT_ONCE = 65_536, 16_384, 256, 4, 16, 1024
HIGHEST = np.iinfo(np.int64).max
LOWEST = -HIGHEST


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that take part, one for each vec_id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def tiled(rows: DataFrame, tile_rows: int, name: str) -> tuple[DataFrame, int]:
    """The rows in a table, with the number of their tile, and how many tiles there may be.

    Neighbours by label and first component share a tile. The vec_id ends the order, so a label
    or vector that many rows share fills several tiles.
    """
    count = rows.count()
    least = min(rows.sparkSession.sparkContext.defaultParallelism, count // LEAF_ROWS)
    tiles = max(count // tile_rows + 1, least)
    ordered = rows.repartitionByRange(tiles, "label", F.get("embedding", F.lit(0)), "vec_id")
    return written(ordered.withColumn(name, F.spark_partition_id()), name), tiles


class PackedTree:
    """An R-tree over the rows of one tile, packed full by sorting and tiling.

    ``levels[0]`` are the leaves, the last level is one root; each level holds (lo, hi), the
    boxes of its nodes, and node i of a level has the nodes from i * FANOUT on below it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = self.tiling(labels, vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [tuple(f.reduceat(self.vectors, starts, axis=0) for f in (np.minimum, np.maximum))]
        while len(self.levels[-1][0]) > 1:
            lo, hi = self.levels[-1]
            starts = np.arange(0, len(lo), FANOUT)
            self.levels.append((np.minimum.reduceat(lo, starts, axis=0), np.maximum.reduceat(hi, starts, axis=0)))

    @staticmethod
    def tiling(labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sort by label and cut into slabs, then sort each slab by the next component, and so on."""
        order, slab = np.arange(len(labels)), len(labels)
        for values in (labels, *vectors.T):
            for start in range(0, len(order), slab):
                part = order[start : start + slab]
                order[start : start + slab] = part[np.argsort(values[part], kind="stable")]
            if slab <= LEAF_ROWS:
                break
            slab = -(-slab // (SLABS * LEAF_ROWS)) * LEAF_ROWS
        return order

    def rows(self, leaf: int) -> slice:
        return slice(leaf * LEAF_ROWS, (leaf + 1) * LEAF_ROWS)


class Search:
    """The best k rows of a tree for each anchor and score window.

    ``low`` and ``high`` have a row per anchor and a column per window, both ends included.
    """

    def __init__(self, tree: PackedTree, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.tree, self.ids, self.labels, self.k, self.same_label = tree, ids, labels, k, same_label
        # Sums of whole numbers are exact in a float while they stay below its precision.
        peak = float(np.abs(anchors).max(initial=0)) * float(np.abs(tree.vectors).max(initial=0)) * anchors.shape[1]
        self.kind = np.float32 if peak < 2**24 else np.float64 if peak < 2**53 else np.int64
        self.anchors = anchors.astype(self.kind)
        self.low, self.high = low, high
        self.best = np.full((*low.shape, k), LOWEST, dtype=np.int64)
        self.found = np.full((*low.shape, k), HIGHEST, dtype=np.int64)

    def intervals(self, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """For each node and anchor, the smallest and largest inner product that the box allows."""
        lo, hi = (side[nodes] for side in self.tree.levels[level])
        if self.kind is np.int64:  # such sums could overflow, so nothing is ruled out
            shape = (len(lo), len(self.anchors))
            return np.full(shape, LOWEST), np.full(shape, HIGHEST)
        up, down = np.maximum(self.anchors, 0).T, np.minimum(self.anchors, 0).T
        lo, hi = lo.astype(self.kind), hi.astype(self.kind)
        return lo @ up + hi @ down, hi @ up + lo @ down

    def wanted(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The anchors for which a box may hold a row that belongs in some window's best k.

        A row that ties with the kth may still win by its smaller id.
        """
        bar = np.maximum(self.low, self.best[:, :, -1])
        return ((most[:, None] >= bar) & (least[:, None] <= self.high)).any(axis=1)

    def run(self) -> None:
        order = itertools.count()
        top = len(self.tree.levels) - 1
        least, most = self.intervals(top, slice(0, 1))
        queue = [(-most[0].max(), next(order), top, 0, least[0], most[0])]
        while queue:
            _, _, level, node, least, most = heapq.heappop(queue)
            wanted = self.wanted(least, most)
            if not wanted.any():
                continue
            if level == 0:
                self.score(node, np.flatnonzero(wanted))
                continue
            below = slice(node * FANOUT, min((node + 1) * FANOUT, len(self.tree.levels[level - 1][0])))
            for child, lo, hi in zip(range(below.start, below.stop), *self.intervals(level - 1, below)):
                heapq.heappush(queue, (-hi.max(), next(order), level - 1, child, lo, hi))

    def score(self, leaf: int, wanted: np.ndarray) -> None:
        """Score a leaf's rows for the anchors that want it, and keep the best."""
        rows = self.tree.rows(leaf)
        ids, labels = self.tree.ids[rows], self.tree.labels[rows]
        allowed = (self.labels[wanted, None] == labels) == self.same_label
        allowed &= self.ids[wanted, None] != ids
        if not allowed.any():
            return
        scores = (self.anchors[wanted] @ self.tree.vectors[rows].astype(self.kind).T).astype(np.int64)
        for window in range(self.low.shape[1]):
            bar = np.maximum(self.low[wanted, window], self.best[wanted, window, -1])
            hit = allowed & (scores >= bar[:, None]) & (scores <= self.high[wanted, window, None])
            anchor, row = np.nonzero(hit)
            if len(anchor):
                self.keep(wanted[anchor], window, scores[anchor, row], ids[row])

    def keep(self, anchor: np.ndarray, window: int, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(anchor)
        anchor = np.concatenate([anchor, np.repeat(touched, self.k)])
        score = np.concatenate([score, self.best[touched, window].ravel()])
        ids = np.concatenate([ids, self.found[touched, window].ravel()])
        order = np.lexsort((ids, -score, anchor))
        first = np.searchsorted(anchor[order], touched)
        chosen = order[first[:, None] + np.arange(self.k)]
        self.best[touched, window], self.found[touched, window] = score[chosen], ids[chosen]


def matrix(column: pa.ChunkedArray, dimensions: int, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * component), with zeros after a shorter vector's end."""
    column = column.combine_chunks()
    out = np.zeros((len(column), dimensions))
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # What no long can hold becomes the largest one, as in a cast.
    return np.clip(np.floor(out * scale), LOWEST, float(2**63 - 1024)).astype(np.int64)


def best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int, floor_percent: int | None = None) -> DataFrame:
    """The best k rows of the same label, or of other labels, for each anchor and score window.

    ``anchors`` has vec_id, label, embedding and high, the highest score of each window; a window
    begins at floor_percent of it, or has no lower end. A task searches the rows of one tile for
    the anchors of one block; both tables have the two columns. Returns anchor_id, window (from
    0), row_id, score and rank.
    """

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = [(np.array([], dtype=np.int64),) * 4]
        if len(left) and len(right):
            dimensions = max(1, *(pa.compute.max(pa.compute.list_value_length(t["embedding"])).as_py() for t in (left, right)))
            facts = lambda t: (t["vec_id"].to_numpy(), t["label"].to_numpy(), matrix(t["embedding"], dimensions, scale))
            tree = PackedTree(*facts(right))
            ids, labels, vectors = facts(left)
            high = np.array(left["high"].to_pylist(), dtype=np.int64)
            low = np.full_like(high, LOWEST) if floor_percent is None else -(-floor_percent * high // 100)
            order = np.argsort(labels, kind="stable")
            for part in np.split(order, range(AT_ONCE, len(order), AT_ONCE)):
                found = Search(tree, ids[part], labels[part], vectors[part], low[part], high[part], k, same_label)
                found.run()
                at = anchor, window, _ = np.nonzero(found.best != LOWEST)
                out.append((ids[part][anchor], window, found.found[at], found.best[at]))
        return pa.table(dict(zip(["anchor_id", "window", "row_id", "score"], map(np.concatenate, zip(*out)))))

    schema = "anchor_id long, window long, row_id long, score long"
    # Both sides come from one table; new names for its columns keep Spark from mixing them up.
    pairs = [df.toDF(*df.columns).groupBy("tile", "block") for df in (anchors, rows)]
    found = pairs[0].cogroup(pairs[1]).applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    floor_percent: int = FLOOR_PERCENT, scale: int = SCALE, tile_rows: int = TILE_ROWS, anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score no higher than it.

    ``anchor`` is a condition on vec_id. A row's score is its inner product with the anchor, over
    the integers floor(scale * component). An anchor's positives are its best other rows of the
    same label; a negative scores at least floor_percent of the positive's score. Ties go to the
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without such rows gives none.

    A row without a vec_id, label or embedding, or with a null, infinite or NaN component, takes
    no part. Of rows that share a vec_id one counts, the smallest by label, then embedding. A
    shorter embedding counts as having zeros at its end. Other columns are ignored.
    """
    rows, tiles = tiled(written(usable_rows(vectors), "usable-rows"), tile_rows, "tile")
    asked, blocks = tiled(rows.where(anchor).drop("tile"), anchor_rows, "block")

    # Rows of an anchor's label lie in a few tiles; only those are searched for positives.
    near = asked.join(rows.select("tile", "label").distinct(), "label").withColumn("high", F.array(F.lit(int(HIGHEST))))
    held = rows.join(asked.select("block", "label").distinct(), "label")
    found = best_rows(near, held, positives, True, scale).select(
        "anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")
    )
    found = written(found, "positives")

    # An anchor with fewer positives gets windows that end below zero, which nothing joins later.
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("scores"))
    high = F.array(*(F.coalesce(F.try_element_at("scores", F.lit(w)), F.lit(-1).cast("long")) for w in range(positives)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.join(scores, "vec_id").withColumn("high", high).drop("scores").withColumn("tile", every(tiles))
    below = best_rows(asked, rows.withColumn("block", every(blocks)), negatives, False, scale, floor_percent)
    return below.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
