"""Join documents whose sets of word n-grams are similar, with Bayesian pruning of candidates.

Documents that agree on any band of four MinHash values are candidates. Most are dropped after
a few more MinHash values have been compared; the rest are verified on their n-grams. A group
of similar texts is compared in blocks of bounded size, and a task returns sums and a spanning
forest for its block, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.batches import text_slices, whole_groups
from pageland.llm.components import connected_components
from pageland.llm.tables import without_copies, written
from pageland.llm.words import mix, word_hashes

NGRAM = 5
THRESHOLD = 0.8
# 25 bands of 4 values: of two texts at the threshold, 2 in a million share no band.
BANDS = 25
HASHES = 4 * BANDS
BAND_BITS = np.uint64(31)
# Compared at once before the posterior is looked at again; and the chance below which a pair goes.
STEP = 20
TOLERANCE = 1e-6
BLOCK = 1024

rng = np.random.default_rng(7)
ODD = rng.integers(0, 2**63, size=NGRAM, dtype=np.uint64) | np.uint64(1)
SCALE = rng.integers(0, 2**32, size=HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
SHIFT = rng.integers(0, 2**32, size=HASHES, dtype=np.uint64).astype(np.uint32)


def ngrams(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, and their text; a shorter text is one n-gram."""
    n = len(words)
    code = words * ODD[0]
    same = np.ones(n, dtype=bool)
    for k in range(1, NGRAM):
        same = np.zeros(n, dtype=bool)
        same[: n - k] = text[k:] == text[: n - k]
        code[: n - k] += np.where(same[: n - k], words[k:] * ODD[k], np.uint64(0))
    first = np.ones(n, dtype=bool)
    first[1:] = text[1:] != text[:-1]
    valid = same | (first & (np.bincount(text, minlength=1)[text] < NGRAM) if n else same)
    return mix(code[valid]), text[valid]


def signatures(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each text with n-grams, its bands: four 16-bit MinHash values each, and the band's number."""
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), HASHES), dtype=np.uint16)
    for k in range(HASHES):
        least[:, k] = np.minimum.reduceat(values * SCALE[k] + SHIFT[k], starts).astype(np.uint16)
    return least.view(np.uint64) & ~BAND_BITS | np.arange(BANDS, dtype=np.uint64)


def copy_keys(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each text's words in their order."""
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    place = np.arange(len(words)) - np.repeat(starts, np.diff([*starts, len(words)]))
    placed = mix(words + place.astype(np.uint64) * ODD[1])
    return np.column_stack([np.add.reduceat(placed, starts), np.add.reduceat(mix(placed ^ ODD[2]), starts)])


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the matches below which a pair is dropped.

    With any similarity equally likely beforehand, the posterior probability that it reaches
    the threshold, given m matches among n values, is that of at most m successes in n + 1
    draws with the threshold as chance.
    """
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        reach, m = 0.0, -1
        while reach < tolerance:
            m += 1
            reach += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


def likely_pairs(
    bands: np.ndarray, band: int, left: np.ndarray, limits: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of a block, each with the other rows that may be similar to it.

    A pair that shares several bands counts in the first of them only. Where the block joins
    two parts of a bucket, only pairs of a left row and another row count.
    """
    values = bands.view(np.uint16)
    two_parts = not left.all()
    right = np.flatnonzero(~left)
    for i in np.flatnonzero(left):
        js = right if two_parts else np.arange(i + 1, len(bands))
        js = js[~(bands[js, :band] == bands[i, :band]).any(axis=1)]
        matches = np.zeros(len(js), dtype=np.int64)
        for step, limit in enumerate(limits):
            if not len(js):
                break
            seen = slice(step * STEP, (step + 1) * STEP)
            matches += (values[js, seen] == values[i, seen]).sum(axis=1)
            likely = matches >= limit
            js, matches = js[likely], matches[likely]
        if len(js):
            yield i, js


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, int, np.ndarray]]:
    """Each block of a bucket: its batch, offset, bands, band number and left rows."""
    for rows, bounds in whole_groups(batches, ["bucket", "low", "high"]):
        bands = rows.column("bands").flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)
        left = rows.column("left").to_numpy(zero_copy_only=False)
        numbers = rows.column("bucket").to_numpy().view(np.uint64) & BAND_BITS
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield rows, start, bands[start:end], int(numbers[start]), left[start:end]


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, the key that copies share, and the MinHash bands of each text with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words, text = word_hashes(texts)
            if not len(words):
                continue
            copies, bands = copy_keys(words, text), signatures(*ngrams(words, text))
            offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(np.unique(text))),
                    *(pa.array(copies[:, k].view(np.int64)) for k in (0, 1)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "copy_a", "copy_b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, copy_a long, copy_b long, bands array<long>")


def bucket_blocks(texts: DataFrame, block: int) -> DataFrame:
    """The rows of every band value that two texts or more share, in blocks of bounded size.

    A bucket of many texts is cut into parts, and every two parts meet in a block of their own.
    """
    members = texts.select("rep", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / block)
    return (
        members.join(shared, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("rep"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(
            "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") <= F.col("other")).alias("left"), "rep", "size",
        )
        .join(texts.select("rep", "bands"), "rep")
    )


def in_blocks(rows: DataFrame) -> DataFrame:
    keys = ["bucket", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "rep")


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, block: int = BLOCK
) -> DataFrame:
    """Link all documents whose sets of five-word n-grams have a Jaccard similarity of threshold.

    Returns doc_id, class_id and links for each row: the smallest doc_id that links lead to,
    and the number of other documents that this one is similar to. Texts with the same words in
    the same order are compared once and counted as often as they occur. Every link found is
    verified exactly; a pair at the threshold is missed with a chance of a few in a million,
    by sharing no band or by the tolerance of the pruning.

    A text of one to four words is a single n-gram. Null, empty and blank texts have no links.
    Rows without a doc_id are left out. A repeated row is a copy of itself. Other columns are
    ignored.
    """
    limits = least_matches(threshold, tolerance)
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    sketched = written(sketches(docs), "sketches")
    copy = ["copy_a", "copy_b"]
    texts = written(
        sketched.groupBy(*copy).agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("size"), F.first("bands").alias("bands")
        ),
        "texts",
    )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, last = np.zeros(0, dtype=bool), None
        for rows, start, bands, band, left in blocks(batches):
            if rows is not last:
                if kept.any():
                    yield last.filter(pa.array(kept))
                kept, last = np.zeros(len(rows), dtype=bool), rows
            for i, js in likely_pairs(bands, band, left, limits):
                kept[start + i] = kept[start + js] = True
        if kept.any():
            yield last.filter(pa.array(kept))

    candidates = in_blocks(bucket_blocks(texts, block))
    likely = written(candidates.mapInArrow(prune, candidates.schema), "likely")

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_texts in text_slices(batches):
            grams, text = ngrams(*word_hashes(slice_texts))
            cuts = np.searchsorted(text, np.arange(1, len(slice_texts)))
            sets = [np.unique(g).tobytes() for g in np.split(grams, cuts)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], names=["rep", "grams"])

    wanted = docs.join(likely.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    grams = wanted.dropDuplicates(["doc_id"]).mapInArrow(gram_sets, "rep long, grams binary")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, start, bands, band, left in blocks(batches):
            part = rows.slice(start, len(bands))
            reps, sizes = part.column("rep").to_numpy(), part.column("size").to_numpy()
            sets = [np.frombuffer(g, dtype=np.uint64) for g in part.column("grams").to_pylist()]
            counts = np.array([len(s) for s in sets])
            links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
            for i, js in likely_pairs(bands, band, left, limits):
                others = np.concatenate([sets[j] for j in js])
                at = np.searchsorted(sets[i], others).clip(max=counts[i] - 1)
                ends = np.cumsum(counts[js])
                both = np.add.reduceat(sets[i][at] == others, ends - counts[js], dtype=np.int64)
                js = js[both >= threshold * (counts[i] + counts[js] - both) - 1e-9]
                if len(js):
                    links[i] += sizes[js].sum()
                    links[js] += sizes[i]
                    joined = np.isin(root, root[[i, *js]])
                    root[joined] = root[joined].min()
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reps[linked]), pa.array(links[linked]), pa.array(reps[root[linked]])],
                    names=["rep", "links", "root"],
                )

    checked = in_blocks(likely.join(grams, "rep"))
    found = written(checked.mapInArrow(verify, "rep long, links long, root long"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    judged = (
        texts.select(*copy, "rep", "size")
        .join(links, "rep", "left")
        .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            *copy,
            F.coalesce("component", "rep").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"),
        )
    )
    with_words = sketched.select("doc_id", *copy).join(judged, copy).select("doc_id", "class_id", "links")
    blank = docs.filter(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return with_words.unionAll(blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of similar ones, that with the smallest doc_id, and all others.

    Different texts that share a doc_id, or have none, are judged one by one. Texts without a word
    all stay.
    """
    return without_copies(docs, lambda rows: similar_documents(rows).filter("doc_id <> class_id"))
