"""Words of many texts as 64-bit hashes, computed with whole-array steps."""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UPPER_A, UPPER_Z, CASE = 65, 90, 32

rng = np.random.default_rng(2024)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_HASH = rng.integers(1, 2**63, size=256, dtype=np.uint64)
LOWER_BYTE_HASH = BYTE_HASH.copy()
LOWER_BYTE_HASH[UPPER_A : UPPER_Z + 1] = BYTE_HASH[UPPER_A + CASE : UPPER_Z + CASE + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, dtype=np.uint64)]), dtype=np.uint64)


PLACE = powers(MULTIPLIER, SEGMENT)
# The inverse of the multiplier modulo 2^64 undoes a word's place in its segment.
UNPLACE = powers(np.uint64(pow(int(MULTIPLIER), -1, 2**64)), SEGMENT)


def segment_hashes(data: np.ndarray, byte_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in at most SEGMENT bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(byte_hash[data] * PLACE[: len(data)], dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * UNPLACE[starts], starts, ends


def located_words(joined: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all white-space separated words in bytes that end with white space.

    lower treats A-Z as a-z. Work goes in segments that end at white space; the parts of a
    word longer than a segment are hashed one after the other and joined.
    """
    byte_hash = LOWER_BYTE_HASH if lower else BYTE_HASH
    found, at = [], 0
    while at < len(joined):
        part = joined[at : at + SEGMENT]
        gaps = np.flatnonzero(IS_SPACE[part])
        if len(gaps):
            used = gaps[-1] + 1
            hashes, starts, ends = segment_hashes(part[:used], byte_hash)
        else:
            whole, used = np.zeros(1, dtype=np.uint64), 0
            while len(part) and not IS_SPACE[part[0]]:
                gaps = np.flatnonzero(IS_SPACE[part])
                part = part[: gaps[0]] if len(gaps) else part
                whole = mix(whole) ^ segment_hashes(part, byte_hash)[0]
                used += len(part)
                part = joined[at + used : at + used + SEGMENT]
            hashes, starts, ends = whole, np.zeros(1, dtype=np.int64), np.array([used])
        found.append((hashes, starts + at, ends + at))
        at += used
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, starts, ends = map(np.concatenate, zip(*found))
    return mix(hashes), starts, ends


def joined_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a newline after each, and the offsets behind them."""
    return np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8), np.cumsum([len(t) + 1 for t in texts])


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every white-space separated word, and the index of its text."""
    joined, ends = joined_texts(texts)
    hashes, starts, _ = located_words(joined, lower)
    return hashes, np.searchsorted(ends, starts, side="right")
