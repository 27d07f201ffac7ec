"""Hard negatives and clusters of vectors, against brute force on invented rows with odd ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageland.llm import hard_negatives
from pageland.llm.hard_negatives import mine_negatives
from pageland.llm.subvector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, tile string, cluster int, rank string"
WIDTH = 6


def rounded(vector: list[float], scale: int = 256) -> np.ndarray:
    return np.floor(np.array(vector, dtype=np.float32).astype(float) * scale).astype(np.int64)


@pytest.fixture(scope="module")
def rows():
    """Random vectors in four labels, one of them hot; copies, ties and rows that take no part."""
    draw = random.Random(3)
    out = [(i, [draw.gauss(0, 1) for _ in range(WIDTH)], draw.choice([1, 1, 1, 2, 3, 4])) for i in range(900)]
    out += [(i, [0.5] * WIDTH, 1 + i % 2) for i in range(900, 960)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    odd = [(None, [0.1] * WIDTH, 1), (2000, None, 1), (2010, [0.1] * WIDTH, None), (2020, [float("nan")] * WIDTH, 1)]
    odd += [(2030, [0.1, None, *[0.1] * (WIDTH - 2)], 1), (2040, [float("inf")] * WIDTH, 2), (None, None, None)]
    return spark.createDataFrame([(*r, "t", 7, "r") for r in [*rows, *odd]], SCHEMA).repartition(5)


def negatives_by_hand(rows, every, k, percent):
    table = {i: (rounded(v), label) for i, v, label in rows}
    for anchor in (i for i in table if i % every == 0):
        scores = sorted((-int(table[anchor][0] @ v), i) for i, (v, _) in table.items() if i != anchor)
        same = [(-s, i) for s, i in scores if table[i][1] == table[anchor][1]][:k]
        for high, positive in same:
            inside = [(-s, i) for s, i in scores if table[i][1] != table[anchor][1] and percent * high <= -100 * s <= 100 * high]
            for rank, (score, i) in enumerate(inside[:k], start=1):
                yield anchor, positive, rank, i, high, score


@pytest.mark.parametrize(("tile_rows", "leaf_rows"), [(65_536, 256), (200, 8)])
def test_hard_negatives(vectors, rows, monkeypatch, tile_rows, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    found = mine_negatives(vectors, F.col("vec_id") % 10 == 0, 4, 4, 80, tile_rows=tile_rows, anchor_rows=30)
    assert sorted(map(tuple, found.collect())) == sorted(negatives_by_hand(rows, 10, 4, 80))


def test_hard_negatives_of_odd_tables(spark, vectors):
    anchor = F.col("vec_id") % 2 == 0
    assert mine_negatives(vectors.limit(0), anchor).count() == 0
    assert mine_negatives(vectors.where("vec_id is null or embedding is null"), anchor).count() == 0
    assert mine_negatives(vectors, F.lit(False)).count() == 0
    # Vectors of several lengths, a repeated row, and components beyond a float's whole numbers.
    few = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (3, [1.0, -1e9], 2), (5, [0.9, 0.0, 9.0], 2), (5, [0.9, 0.0, 9.0], 2)]
    table = spark.createDataFrame(few, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in mine_negatives(table, anchor).collect()] == [(0, 1, 1, 5, 256 * 256, 230 * 256)]


def test_a_search_skips_boxes_that_cannot_hold_a_result(monkeypatch):
    draw = np.random.default_rng(1)
    centres = np.repeat(draw.integers(-200, 200, (40, 8)), 256, axis=0)
    tree = hard_negatives.PackedTree(np.arange(len(centres)), np.zeros(len(centres)), centres + draw.integers(-3, 4, centres.shape))
    opened = []
    score = hard_negatives.Search.score
    monkeypatch.setattr(hard_negatives.Search, "score", lambda self, leaf, wanted: (opened.append(leaf), score(self, leaf, wanted)))
    window = np.array([[hard_negatives.HIGHEST]])
    search = hard_negatives.Search(tree, np.array([-1]), np.array([0]), centres[:1], -window, window, 5, True)
    search.run()
    assert search.best[0, 0].tolist() == sorted((tree.vectors @ centres[0]).tolist())[: -6 : -1]
    assert len(opened) < 10


def clusters_by_hand(rows, clusters, rounds, seed):
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    table = np.array([rounded(v) for _, v, _ in rows])
    centroids = table[:clusters]
    for left in reversed(range(rounds + 1)):
        apart = ((table[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = apart.argmin(axis=1), apart.min(axis=1)
        if left:
            means = [table[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) for c in range(len(centroids))]
            centroids = np.array([m if (nearest == c).any() else centroids[c] for c, m in enumerate(means)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    for (i, _, _), c, d in zip(rows, nearest.tolist(), distance.tolist()):
        yield i, c, d, int(distance[nearest == c].sum()), int(distance.sum()), digest[c]


@pytest.mark.parametrize(("block", "chunk_rows"), [(1, 100), (2, 32_768), (4, 64)])
def test_clusters(vectors, rows, block, chunk_rows):
    named = vectors.where("vec_id < 2000 or embedding is null or vec_id in (2020, 2030, 2040)")
    found = cluster_vectors(named, 12, 3, 5, WIDTH, block=block, chunk_rows=chunk_rows)
    assert sorted(map(tuple, found.collect())) == sorted(clusters_by_hand(rows, 12, 3, 5))


def test_clusters_of_odd_tables(vectors):
    assert cluster_vectors(vectors.limit(0), dimensions=WIDTH).count() == 0
    assert cluster_vectors(vectors, dimensions=WIDTH + 1).count() == 0
    assert cluster_vectors(vectors.where("vec_id is null"), dimensions=WIDTH).count() == 0
    # Two rows without a vec_id or label still count; four rows are fewer than there are clusters.
    few = vectors.where("vec_id in (1, 2) or vec_id is null or vec_id = 2010").unionAll(vectors.where("vec_id = 1"))
    found = cluster_vectors(few, 40, 2, dimensions=WIDTH).collect()
    assert sorted((r["vec_id"] or 0) for r in found) == [0, 1, 1, 2, 2010]
