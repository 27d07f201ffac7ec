"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times its share in
the class. The class comes from a softmax over hashed n-gram and skip features; the share from
smoothed counts of all training words. Words belong to classes by hash. The table of feature
weights grows with the square root of the number of distinct words, up to a size that fits the
memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.batches import text_slices
from pageland.llm.language_id import fold
from pageland.llm.tables import written
from pageland.llm.words import mix, word_hashes

CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
# Rows of the weight table: one feature of each kind for each bucket, then the class priors.
KINDS = 4
LEAST_BUCKETS = 4096
BUCKETS_PER_ROOT = 16
# Every task holds four tables of this size at most while it trains.
MODEL_BYTES = 128 << 20
ROUNDS = 3
RATE = 0.2
BATCH = 1 << 15
BLOCKS = 16
# Words whose counts every task holds; those of all rarer words are joined.
FREQUENT_WORDS = 1 << 20

END, START = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text and an end token, and their text."""
    words, text = word_hashes(texts, lower=True)
    every = np.full(len(words) + len(texts), END, dtype=np.uint64)
    of = np.empty(len(every), dtype=np.int64)
    at = np.arange(len(words)) + text
    every[at], of[at] = words, text
    ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1) - 1
    of[ends] = np.arange(len(texts))
    return every, of


def word_class(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def bucket_count(distinct: int, model_bytes: int = MODEL_BYTES) -> int:
    """Buckets for each kind of feature, a power of two, given the number of distinct words."""
    wanted = max(LEAST_BUCKETS, int(BUCKETS_PER_ROOT * distinct**0.5))
    fitting = max(model_bytes // (KINDS * CLASSES * np.dtype(np.float32).itemsize), 1)
    return min(1 << (wanted - 1).bit_length(), 1 << (fitting.bit_length() - 1))


def features(words: np.ndarray, text: np.ndarray, buckets: int) -> np.ndarray:
    """Rows of the weight table for each token: the last three words and the last two together."""
    before = []
    for back in range(1, 4):
        word = np.full(len(words), START, dtype=np.uint64)
        same = text[back:] == text[:-back]
        word[back:][same] = words[:-back][same]
        before.append(word)
    both = mix(before[0] * START + before[1])
    return np.stack([(w % np.uint64(buckets)).astype(np.int32) + k * buckets for k, w in enumerate([*before, both])])


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax over classes for each column of feature rows."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    scores += weights[-1]
    # The largest score of each row, by halves: reducing short rows one by one is slower.
    top = scores
    while top.shape[1] > 1:
        half = top.shape[1] // 2
        top = np.maximum(top[:, :half], top[:, half:])
    scores -= top
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(CLASSES, dtype=np.float32))[:, None]
    return scores


def learn(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a batch, scaled by each weight's past gradients."""
    error = class_chances(weights, rows)
    error[np.arange(len(classes)), classes] -= 1
    by_class = np.ascontiguousarray(error.T)
    buckets = len(weights) // KINDS
    # As 16-bit numbers the buckets are sorted by counting.
    number = np.uint16 if buckets <= 1 << 16 else np.uint32
    for row in rows:
        order = np.argsort((row % buckets).astype(number), kind="stable")
        ordered = row[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        touched = ordered[starts]
        gradient = np.add.reduceat(by_class.take(order, axis=1), starts, axis=1).T
        squares[touched] += gradient**2
        weights[touched] -= RATE * gradient / np.sqrt(squares[touched])


def trained_round(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Let every task improve the weights on its texts, and average the results by tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = "block int, tokens double, weights binary"
    width, buckets = -(-len(weights) // BLOCKS), len(weights) // KINDS

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.float64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["block", "tokens", "weights"])

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = shared.value.copy(), np.ones_like(shared.value), 0
        for _, texts in text_slices(batches):
            words, text = tokens(texts)
            rows, classes = features(words, text, buckets), word_class(words)
            for at in range(0, len(words), BATCH):
                learn(own, squares, rows[:, at : at + BATCH], classes[at : at + BATCH])
            seen += len(words)
        if seen:
            # Half precision is enough for a step and halves what is shuffled.
            change = (own - shared.value).astype(np.float16)
            yield to_batch([(b, float(seen), change[b * width : (b + 1) * width].tobytes()) for b in range(BLOCKS)])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, seen, change in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(block, [0.0, 0.0])
                total[0] += seen
                total[1] = total[1] + seen * np.frombuffer(change, dtype=np.float16).astype(np.float32)
        if sums:
            yield to_batch([(b, seen, (change / seen).astype(np.float16).tobytes()) for b, (seen, change) in sums.items()])

    changes = docs.select("text").mapInArrow(improve, schema).repartition(BLOCKS, "block").mapInArrow(average, schema)
    improved = weights.copy()
    for row in changes.collect():
        block = slice(row["block"] * width, (row["block"] + 1) * width)
        improved[block] += np.frombuffer(row["weights"], dtype=np.float16).reshape(-1, CLASSES)
    return improved


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: word (its hash) and count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            words, counts = np.unique(tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    parts = docs.select("text").mapInArrow(count, "word long, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words, limit at most."""
    least, held = None, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toLocalIterator():
        held += row["words"]
        if held > limit:
            break
        least = row["count"]
    chosen = counts.filter(F.col("count") >= least) if least else counts.limit(0)
    table = chosen.toArrow()
    words, times = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(words)
    return words[order], times[order]


def score_texts(
    docs: DataFrame, folds: int = 7, held_out: int = 2, frequent: int = FREQUENT_WORDS, model_bytes: int = MODEL_BYTES
) -> DataFrame:
    """Train on the documents outside one fold and score every document's whole text.

    A text's tokens are its lower-cased words and one end token. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score, the log10
    probability under smoothed word counts alone, and score, that under the model.

    Null text is empty and has the end token only. A row without a doc_id is trained on. Every
    row gets a score of its own, repeated rows too. Without training texts all scores are those of an
    untrained model. Other columns are ignored. ``model_bytes`` bounds the weight table, which every
    task holds; contexts share more buckets where a corpus would need a larger one.
    """
    out = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    training = docs.filter(~out)
    counts = written(word_counts(training), "word-counts")
    of_class = F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")
    classes = counts.groupBy(of_class).agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect()
    total, distinct = sum(r["n"] for r in classes), sum(r["words"] for r in classes)
    # Every class has one place for words that training never saw.
    sizes = np.ones(CLASSES)
    for row in classes:
        sizes[row["class"]] += row["n"] + row["words"]

    weights = np.zeros((KINDS * bucket_count(distinct, model_bytes) + 1, CLASSES), dtype=np.float32)
    weights[-1] = np.log(sizes / sizes.sum())
    for part in range(ROUNDS):
        weights = trained_round(training.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part), weights)

    shared = docs.sparkSession.sparkContext.broadcast((weights, np.log10(sizes), *frequent_words(counts, frequent)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, log_sizes, known, times = shared.value
        buckets = len(weights) // KINDS
        for rows, texts in text_slices(batches):
            words, text = tokens(texts)
            context, own = features(words, text, buckets), word_class(words)
            chance = np.empty(len(words), dtype=np.float64)
            for at in range(0, len(words), BATCH):
                part = slice(at, at + BATCH)
                chances = class_chances(weights, context[:, part])
                chance[part] = chances[np.arange(len(chances)), own[part]]
            by_class = np.log10(chance) - log_sizes[own]
            place = np.searchsorted(known, words).clip(max=max(len(known) - 1, 0))
            hit = known[place] == words if len(known) else np.zeros(len(words), dtype=bool)
            by_count = np.zeros(len(words))
            by_count[hit] = np.log10(times[place[hit]] + 1)
            sums = lambda values: np.bincount(text, weights=values, minlength=len(texts))
            rare = np.concatenate([[0], np.cumsum(np.bincount(text[~hit], minlength=len(texts)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.bincount(text, minlength=len(texts))),
                    pa.array(sums(hit).astype(np.int64)),
                    pa.array(sums(by_class)),
                    pa.array(sums(by_count)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~hit].view(np.int64))),
                ],
                names=["doc_id", "n_tokens", "n_frequent", "by_class", "by_count", "rare"],
            )

    schema = "doc_id long, n_tokens long, n_frequent long, by_class double, by_count double, rare array<long>"
    scored = written(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    looked_up = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("by_rare"))
    )
    counted = F.col("by_count") + F.coalesce("by_rare", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        out.alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (counted + F.col("by_class")).alias("score"),
    )
