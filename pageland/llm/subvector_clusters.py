"""Cluster vectors around centroids, on dictionary-encoded blocks of their dimensions.

Vectors are turned into integers, and each block of neighbouring dimensions into a code for one
of the distinct subvectors that a chunk of rows has there. This loses nothing. A round then
works out the distance between a subvector and every centroid once, however many rows share it,
and a row's distance is the sum of what its codes stand for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.tables import written

DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 256, 40, 5
BLOCK, CHUNK_ROWS = 2, 32_768
CHUNK = "vec_ids array<long>, codes binary, words binary, offsets array<int>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Rows whose embedding has exactly so many components, none of them null, infinite or NaN."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & sound)


def integer_components(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix of floor(scale * component)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose ids, after the seed, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    named = vectors.where(F.col("vec_id").isNotNull()).select("embedding", digest.alias("digest"))
    first = named.orderBy("digest", "embedding").limit(clusters).collect()
    return np.floor(np.array([r["embedding"] for r in first], dtype=np.float64) * scale).astype(np.int64)


def encoded(vectors: DataFrame, dimensions: int, scale: int, block: int, chunk_rows: int) -> DataFrame:
    """Chunks of rows: their ids, a code for each row and block, and the subvectors of the codes.

    ``words`` holds the distinct subvectors of all blocks in a row; block b has those from
    ``offsets[b]`` up to ``offsets[b + 1]``.
    """

    def chunk(ids: list, rows: np.ndarray) -> pa.RecordBatch:
        codes, words, offsets = [], [], [0]
        for at in range(0, dimensions, block):
            distinct, code = np.unique(rows[:, at : at + block], axis=0, return_inverse=True)
            codes.append(code.reshape(-1).astype(np.uint32))
            words.append(distinct.tobytes())
            offsets.append(offsets[-1] + len(distinct))
        cells = [[ids], [np.array(codes).tobytes()], [b"".join(words)], [offsets]]
        kinds = [pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds)], names=["vec_ids", "codes", "words", "offsets"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        rows: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, len(batch), chunk_rows):
                part = batch.slice(at, chunk_rows)
                if ids and len(ids) + len(part) > chunk_rows:
                    yield chunk(ids, np.concatenate(rows))
                    ids, rows = [], []
                ids += part.column("vec_id").to_pylist()
                rows.append(integer_components(part.column("embedding"), dimensions, scale))
        if ids:
            yield chunk(ids, np.concatenate(rows))

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(encode, CHUNK)


class Chunk:
    """One encoded chunk, as a round sees it."""

    def __init__(self, row: dict, dimensions: int, block: int):
        self.ids = row["vec_ids"]
        self.codes = np.frombuffer(row["codes"], dtype=np.uint32).reshape(-1, len(self.ids))
        values = np.frombuffer(row["words"], dtype=np.int64)
        self.blocks = []
        used = 0
        for b, at in enumerate(range(0, dimensions, block)):
            width, count = min(block, dimensions - at), row["offsets"][b + 1] - row["offsets"][b]
            self.blocks.append((at, values[used : used + width * count].reshape(count, width)))
            used += width * count

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid, the smaller number on a tie, and the squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), dtype=np.int64)
        for codes, (at, words) in zip(self.codes, self.blocks):
            apart = words[:, None, :] - centroids[None, :, at : at + words.shape[1]]
            total += (apart * apart).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """For each cluster, the sum of its rows' components, from how often each code occurs."""
        out = []
        for codes, (_, words) in zip(self.codes, self.blocks):
            times = np.bincount(cluster * len(words) + codes, minlength=clusters * len(words))
            out.append(times.reshape(clusters, len(words)) @ words)
        return np.concatenate(out, axis=1)


def moved(chunks: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """The centroids after one round: the floor of their rows' mean, or as before without rows.

    Each task sends one row per cluster; Spark adds them up, and the driver gets the totals.
    """
    clusters, dimensions = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 1), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                part = Chunk(row, dimensions, block)
                cluster, _ = part.nearest(centroids)
                totals[:, :-1] += part.sums(cluster, clusters)
                totals[:, -1] += np.bincount(cluster, minlength=clusters)
        cluster, at = np.divmod(np.arange(totals.size), dimensions + 1)
        columns = [pa.array(cluster, pa.int32()), pa.array(at, pa.int32()), pa.array(totals.ravel(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "at", "total"])

    sums = chunks.mapInArrow(partial, "cluster int, at int, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total"))
    totals = np.zeros((clusters, dimensions + 1), dtype=np.int64)
    for row in sums.collect():
        totals[row["cluster"], row["at"]] = row["total"]
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, dimensions: int = DIMENSIONS,
    scale: int = SCALE, block: int = BLOCK, chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Assign every vector to the nearest of so many centroids after some rounds of k-means.

    All arithmetic is on the integers floor(scale * component), so results are the same however
    the rows are spread. Returns one row per vector: vec_id, cluster, distance (squared, to its
    centroid), cluster_inertia and inertia (distance summed over the cluster and over all
    vectors) and centroid_sha256, the digest of the centroid's components joined by commas.

    Vectors with another number of components, or with a null, infinite or NaN component, are
    left out. A repeated row counts as often as it occurs. A row without a vec_id is assigned,
    but never is a first centroid; if no row has one, the result is empty. With fewer vectors
    than clusters, each is a centroid. Other columns are ignored. Sums must fit 64 bits.
    """
    kept = whole_vectors(vectors, dimensions)
    centroids = first_centroids(kept, clusters, seed, scale)
    chunks = written(encoded(kept, dimensions, scale, block, chunk_rows), "encoded-vectors")
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(chunks, centroids, block)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist() if len(centroids) else []:
                part = Chunk(row, dimensions, block)
                cluster, distance = part.nearest(centroids)
                columns = [pa.array(part.ids, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = written(chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    # One row per cluster, at most as many as there are centroids.
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(facts), "cluster").select(*columns)
