"""Tokenize documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageland.llm.batches import text_slices
from pageland.llm.tables import written

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_BINS = 1024
ROWS_PER_TASK = 250_000

# Byte-level vocabularies write a byte as the character of the same number where that is
# printable; the other bytes get the characters from 256 on, in their order.
UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARS = {b: 256 + n for n, b in enumerate(UNPRINTABLE)}


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    White space always ends a token of the vocabularies this serves, so the ids of a text are
    those of its words in a row. A worker keeps the words it has met; a full table starts anew.
    Words in plain lower-case Latin letters go straight to the vocabulary's merge rules, for
    which normalising and splitting them would change nothing.
    """

    LIMIT = 600_000
    LETTERS = re.compile(r"([a-zß-öø-ÿ]+)([,.;:!?$%&*#]*)")

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer_json = tokenizer_json
        self.tokenizer = None

    def __reduce__(self):
        return WordIds, (self.tokenizer_json,)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self.LETTERS.fullmatch(text.lower())
        if plain and unicodedata.is_normalized("NFC", text):
            letters = plain[1].encode().decode("latin-1").translate(BYTE_CHARS)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], dtype="<u4").tobytes()
            if plain[2]:
                ids += self[plain[2].encode()]
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        if len(self) > self.LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, piece_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Cut each document's token ids, closed by end_id, into pieces of at most piece_tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids, the little-endian
    unsigned 32-bit ids. Null text is empty and gives one piece with end_id alone. A repeated
    row gives repeated pieces. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        words = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * piece_tokens
    names = ["doc_id", "piece", "start", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out: list[tuple] = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                ids = words.value.of(text) + end
                out += [(doc_id, i // step, i // 4, ids[i : i + step]) for i in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, ids binary")
    return pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long"))


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit f of an integer is set while some open sequence has f tokens of free space, so the
    tightest fit is the lowest set bit from the wanted length on. When too many are open, the
    fullest one, the lowest set bit of all, closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.levels = self.count = self.made = 0
        self.by_free: dict[int, list[int]] = {}

    def take(self, free: int) -> int:
        level = self.by_free[free]
        sequence = level.pop()
        if not level:
            self.levels ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset in it."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            if self.count >= self.limit:
                self.take((self.levels & -self.levels).bit_length() - 1)
            free, sequence = self.capacity, self.made
            self.made += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.levels |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add sequence_id and offset, the place of each piece in a sequence of sequence_tokens.

    pieces has doc_id, piece and length (1 to sequence_tokens); other columns are kept. Tasks
    pack shuffled shares of the pieces on their own; only a task's last open sequences stay
    partly empty. The shares and their order depend on the rows alone, so a task that runs
    again packs alike.
    """
    pieces = written(pieces, "pieces")
    tasks = pieces.count() // rows_per_task + 1
    draw = F.xxhash64("doc_id", "piece")
    shuffled = pieces.repartition(tasks, draw).sortWithinPartitions(draw, "doc_id", "piece", "length")
    schema = T.StructType([*shuffled.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        bins = OpenSequences(sequence_tokens, open_bins)
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    return shuffled.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    The ids themselves aren't carried along; tokenized_pieces gives them for the same keys.
    """
    pieces = tokenized_pieces(docs, tokenizer_path, sequence_tokens)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), sequence_tokens)
