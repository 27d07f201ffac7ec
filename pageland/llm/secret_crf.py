"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field beside them."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageland.llm.batches import text_slices
from pageland.llm.words import joined_texts, located_words

# Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
KEYWORDS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
HEX_DIGITS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

OUTSIDE, BEGIN, INSIDE = range(3)
LOWER, UPPER, DIGIT, QUOTE, JOINER, OTHER = (1 << k for k in range(6))
BYTE_KIND = np.full(256, OTHER, dtype=np.uint8)
for kind, chars in ((LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (QUOTE, b"\"'`"), (JOINER, b"=:_-+/.")):
    BYTE_KIND[list(chars)] = kind
LENGTHS = np.array([4, 8, 16, 24, 32, 64])
SHAPES = 64 * (len(LENGTHS) + 1)
WORDS = 4096
LONGEST_WORD = 16
# Feature groups: shape of a token and its neighbours, the words themselves, the whole text, and
# what shapes have in common: the kinds of characters, and how often these change within the token.
CHANGES = np.array([1, 2, 3, 5, 8, 13])
SIZES = [SHAPES, SHAPES, SHAPES, WORDS, WORDS, WORDS, 8, 64, (len(CHANGES) + 1) * (len(LENGTHS) + 1)]
OFFSETS = np.cumsum([0, *SIZES[:-1]])

# Made-up secrets to learn from: names before the value, and the characters of a value.
NAMES = ["", "", "", "key=", "auth:", "cred=", "pin=", "login:", "Bearer ", "pw "]
ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
]

SAMPLE_TEXTS = 20_000
WINDOWS_PER_TEXT, DISGUISES = 4, 4
WINDOW = 8
ROUNDS = 80


def base_spans(text: bytes) -> list[tuple[int, int, str]]:
    """Start, end and kind of all pattern matches, in bytes."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"x" * 32 in text.translate(HEX_DIGITS):
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def token_features(joined: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every token, its start and end in bytes, and its text."""
    hashes, starts, ends = located_words(joined, lower=True)
    text = np.searchsorted(text_ends, starts, side="right")
    features = np.empty((len(starts), len(SIZES)), dtype=np.int32)
    if not len(starts):
        return features, starts, ends, text
    # The byte after a token is white space, so it adds no more than a fixed bit to its kinds.
    of_byte = BYTE_KIND[joined] * (joined > 32)
    kinds = np.bitwise_or.reduceat(of_byte, starts).astype(np.int32)
    length = np.searchsorted(LENGTHS, ends - starts)
    shape = kinds + 64 * length
    turns = np.concatenate([[False], (of_byte[1:] != of_byte[:-1]) & (of_byte[1:] > 0) & (of_byte[:-1] > 0)])
    changes = np.searchsorted(CHANGES, np.add.reduceat(turns, starts, dtype=np.int32), side="right")
    features[:, 7], features[:, 8] = kinds, changes * (len(LENGTHS) + 1) + length
    # A token with digits, or a very long one, is no word to learn by heart; its shape must do.
    unique = (kinds & DIGIT > 0) | (ends - starts > LONGEST_WORD)
    word = np.where(unique, 0, hashes % np.uint64(WORDS)).astype(np.int32)
    same = text[1:] == text[:-1]
    for column, values in ((0, shape), (3, word)):
        features[:, column] = values
        features[0, column + 1] = features[-1, column + 2] = 0
        features[1:, column + 1] = np.where(same, values[:-1], 0)
        features[:-1, column + 2] = np.where(same, values[1:], 0)
    coded = np.bincount(text, weights=(kinds & (DIGIT | JOINER)) > 0) / np.maximum(np.bincount(text), 1)
    features[:, 6] = np.minimum(coded * 16, 7).astype(np.int32)[text]
    return features + OFFSETS.astype(np.int32), starts, ends, text


@dataclass
class ChainModel:
    """Weights of each feature for each tag, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def tag_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features[:, 0]]
        for column in features.T[1:]:
            scores += self.weights[column]
        return scores

    def best_tags(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The most probable tags of all texts, by the Viterbi algorithm.

        Another tag changes a path's score by the token's own scores and two steps. Where
        'outside' leads by more than two steps can ever make up, it is on the best path, and
        the chain falls apart into pieces that are decoded by themselves.
        """
        scores = self.tag_scores(features)
        lead = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1)
        open_tokens = np.flatnonzero(lead <= 2 * np.ptp(self.steps))
        tags = np.zeros(len(scores), dtype=np.int8)
        breaks = np.flatnonzero((np.diff(open_tokens) > 1) | (np.diff(text[open_tokens]) > 0)) + 1
        for run in np.split(open_tokens, breaks) if len(open_tokens) else []:
            begins = run[0] == 0 or text[run[0] - 1] != text[run[0]]
            closes = run[-1] + 1 == len(text) or text[run[-1] + 1] != text[run[-1]]
            tags[run] = self.decode(scores[run].tolist(), begins, closes)
        return tags

    def decode(self, scores: list[list[float]], begins: bool, closes: bool) -> list[int]:
        """Best tags of a piece between two outside tokens, or the ends of the text."""
        steps = self.steps.tolist()
        best = [s + (0 if begins else steps[OUTSIDE][t]) for t, s in enumerate(scores[0])]
        came_from = []
        for own in scores[1:]:
            origins = [max(range(3), key=lambda a: best[a] + steps[a][b]) for b in range(3)]
            best = [best[a] + steps[a][b] + own[b] for b, a in enumerate(origins)]
            came_from.append(origins)
        tag = max(range(3), key=lambda a: best[a] + (0 if closes else steps[a][OUTSIDE]))
        tags = [tag]
        for origins in reversed(came_from):
            tag = origins[tag]
            tags.append(tag)
        return tags[::-1]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit(features: np.ndarray, tags: np.ndarray, rounds: int = ROUNDS, penalty: float = 1e-4) -> ChainModel:
    """Maximise the conditional likelihood of the tags of equally long windows of tokens.

    features has windows x tokens x feature groups. The gradient is the difference between the
    observed features and those that the forward-backward algorithm expects.
    """
    windows, length, _ = features.shape
    weights, steps = np.zeros((sum(SIZES), 3)), np.zeros((3, 3))
    seen = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    observed = np.eye(3)[tags]
    observed_steps = np.einsum("nta,ntb->ab", observed[:, :-1], observed[:, 1:])
    flat = features.reshape(windows * length, -1)
    for _ in range(rounds):
        scores = weights[flat].sum(axis=1).reshape(windows, length, 3)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = scores[:, t] + log_sum(forward[:, t - 1, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = log_sum(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = log_sum(forward[:, -1], 1)[:, None, None]
        excess = (observed - np.exp(forward + backward - total)).reshape(-1, 3)
        pairs = forward[:, :-1, :, None] + steps + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[..., None]
        up = [np.empty_like(weights), (observed_steps - np.exp(pairs).sum(axis=(0, 1))) / windows]
        for tag in range(3):
            repeated = np.repeat(excess[:, tag], flat.shape[1])
            up[0][:, tag] = np.bincount(flat.ravel(), weights=repeated, minlength=len(weights)) / windows
        for values, gradient, squares in zip((weights, steps), up, seen):
            gradient -= penalty * values
            squares += gradient**2
            values += 0.3 * gradient / np.sqrt(squares)
    return ChainModel(weights.astype(np.float32), steps)


def disguised(text: bytes, spans: list[tuple[int, int]], draw: random.Random) -> tuple[bytes, list[tuple[int, int]]]:
    """The text with made-up secrets of other forms in place of its matches, and where they are.

    No pattern knows their names, and their values mix letters, digits and joiners in other ways.
    So the field has to learn from shape and surroundings what the patterns read off a keyword.
    """
    out, found, used, size = [], [], 0, 0
    for start, end in sorted(spans):
        if start < used:
            continue
        chars = draw.choice(ALPHABETS)
        value = "".join(draw.choices(chars, k=draw.randrange(12, 48)))
        if draw.random() < 0.3:
            value = "-".join(value[i : i + 6] for i in range(0, len(value), 6))
        value = draw.choice(["{}", "{}", '"{}"', "{}.", "({})"]).format(draw.choice(NAMES) + value).encode()
        out += [text[used:start], value]
        size += start - used
        found.append((size, size + len(value)))
        # A quote that closed the value goes with it.
        size, used = size + len(value), end + (text[end : end + 1] in (b'"', b"'"))
    return b"".join([*out, text[used:]]), found


def training_windows(docs: DataFrame, sample_texts: int) -> DataFrame:
    """Windows of tokens around pattern matches, and others without a secret.

    Each text with matches is used DISGUISES times more with its secrets disguised, and gives
    WINDOWS_PER_TEXT windows at most each time. Every fourth text gives its middle, and two tokens that look like code but
    match nothing, such as addresses, dates and numbers.
    """
    share = min(1.0, sample_texts / max(docs.count(), 1))
    length = 2 * WINDOW + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, plain in text_slices(batches):
            texts, marked = list(plain), [[s[:2] for s in sorted(base_spans(raw))] for raw in plain]
            for raw, spans in zip(plain, list(marked)):
                for turn in range(DISGUISES if spans else 0):
                    changed, places = disguised(raw, spans, random.Random(zlib.crc32(raw, turn)))
                    texts.append(changed)
                    marked.append(places)
            joined, text_ends = joined_texts(texts)
            features, starts, ends, text = token_features(joined, text_ends)
            tags = np.zeros(len(starts), dtype=np.int64)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            coded = (features[:, 0] % 64 & (DIGIT | JOINER)) > 0
            middles: list[int] = []
            for n, (raw, spans) in enumerate(zip(texts, marked)):
                low, high = bounds[n], bounds[n + 1]
                own = []
                for start, end in spans:
                    first = np.searchsorted(ends, text_ends[n] - len(raw) - 1 + start, side="right")
                    last = np.searchsorted(starts, text_ends[n] - len(raw) - 1 + end)
                    if last > first and not tags[first]:
                        tags[first:last] = INSIDE
                        tags[first] = BEGIN
                        own.append((first + last) // 2)
                middles += own[:: -(-len(own) // WINDOWS_PER_TEXT) or 1]
                if n % 4 == 0 and n < len(plain):
                    like = low + np.flatnonzero(coded[low:high] & (tags[low:high] == OUTSIDE))
                    middles += [(low + high) // 2, *like[:: max(1, len(like) // 2)][:2].tolist()]
            at = [m - WINDOW for m in middles if m >= WINDOW and m + WINDOW < len(tags)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features[i : i + length].tobytes() for i in at], pa.binary()), pa.array([tags[i : i + length].tobytes() for i in at], pa.binary())],
                names=["features", "tags"],
            )

    return docs.select("text").sample(share, seed=1).mapInArrow(cut, "features binary, tags binary")


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ChainModel | None:
    """Fit the field on about sample_texts texts, with the pattern matches as labels, also disguised.

    Without a match in the sample there is nothing to learn from, and the result is None.
    """
    rows = training_windows(docs, sample_texts).collect()
    if not rows:
        return None
    length = 2 * WINDOW + 1
    features = np.frombuffer(b"".join(r["features"] for r in rows), dtype=np.int32).reshape(len(rows), length, -1)
    tags = np.frombuffer(b"".join(r["tags"] for r in rows), dtype=np.int64).reshape(len(rows), length)
    return fit(features, tags) if tags.any() else None


def model_spans(model: ChainModel | None, texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
    """Spans of begin and inside tags in each text, without quotes and commas around them."""
    spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    if model is None:
        return spans
    joined, text_ends = joined_texts(texts)
    features, starts, ends, text = token_features(joined, text_ends)
    tags = model.best_tags(features, text)
    tagged = np.flatnonzero(tags)
    joins = (np.diff(tagged) == 1) & (tags[tagged[1:]] == INSIDE) & (np.diff(text[tagged]) == 0)
    for run in np.split(tagged, np.flatnonzero(~joins) + 1) if len(tagged) else []:
        n = text[run[0]]
        before = text_ends[n] - len(texts[n]) - 1
        start, end = starts[run[0]] - before, ends[run[-1]] - before
        kept = texts[n][start:end]
        start += len(kept) - len(kept.lstrip(b"\"'`([{<"))
        end -= len(kept) - len(kept.rstrip(b"\"'`,.;)]}>"))
        if start < end:
            spans[n].append((int(start), int(end), "model"))
    return spans


def listed(text: bytes, spans: list[tuple[int, int, str]]) -> list[str]:
    """kind:start:end of each span in code points, by start and then kind."""
    if not spans:
        return []
    marks = np.frombuffer(text, dtype=np.uint8)
    chars = np.concatenate([[0], np.cumsum((marks & 0xC0) != 0x80)])
    return [f"{kind}:{chars[start]}:{chars[end]}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))]


def find_secrets(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """All secrets of each whole text.

    Returns doc_id, n_assign, n_access and n_hex, the numbers of pattern matches; base_sha256,
    a digest of their list; and spans, the list with the model's spans added, as
    kind:start:end in code points, comma-joined by start. A model span that overlaps a pattern
    match isn't added. Null text is empty. A repeated row gives a repeated result. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out = []
            for text, extra in zip(texts, model_spans(shared.value, texts)):
                base = base_spans(text)
                extra = [s for s in extra if not any(s[0] < end and start < s[1] for start, end, _ in base)]
                kinds = [kind for _, _, kind in base]
                digest = hashlib.sha256(",".join(listed(text, base)).encode()).hexdigest()
                out.append((*(kinds.count(k) for k in KINDS[:3]), digest, ",".join(listed(text, base + extra))))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
