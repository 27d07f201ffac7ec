"""Cut documents into power-of-two lengths and keep sequences of one length together.

A document of 2,740 tokens becomes sequences of 2,048, 512, 128, 32, 16 and 4 tokens: its length
in binary. No sequence holds text of two documents, and none is padded. A trainer reads one
bucket at a time, so all sequences of a batch have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.batches import text_slices
from pageland.llm.best_fit_pack import END_ID, WordIds

LONGEST = 2048
SEQUENCE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, length int"


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The longest length as often as it fits, then a power of two for each bit of the rest."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def binary_sequences(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids, closed by end_id, in sequences of power-of-two lengths.

    Returns doc_id, start (tokens of the document before the sequence), doc_tokens, ids (little-
    endian unsigned 32-bit) and length, which is at most ``longest``, a power of two. Null text
    is empty and gives one sequence with end_id alone. A repeated row, or another row with the
    same doc_id, gives its own sequences. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest length must be a power of two, not {longest}")
    with open(tokenizer_path, encoding="utf-8") as file:
        words = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))
    end = np.array([end_id], dtype="<u4").tobytes()
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32()]
    names = ["doc_id", "start", "doc_tokens", "ids", "length"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out: list[tuple] = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                ids = words.value.of(text) + end
                tokens, start = len(ids) // 4, 0
                for length in binary_lengths(tokens, longest):
                    out.append((doc_id, start, tokens, ids[4 * start : 4 * (start + length)], length))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SEQUENCE_SCHEMA)


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the sequences as Parquet, a folder for each length, and number them.

    The rows of a length are brought together first, and Spark splits the lengths that hold
    most of the text, so there are few files of even size whatever the number of documents.
    """
    numbered = sequences.hint("rebalance", "length").withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.write.partitionBy("length").parquet(folder)


def read_buckets(spark, folder: str, lengths: list[int] | None = None) -> DataFrame:
    """Written sequences, of all lengths or of the given ones alone; only their folders are read."""
    rows = spark.read.schema(f"{SEQUENCE_SCHEMA}, sequence_id long").parquet(folder)
    return rows if lengths is None else rows.where(F.col("length").isin(lengths))
