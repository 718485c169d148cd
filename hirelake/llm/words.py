"""Words and their hashes, shared by the text operators.

A word is a run of characters other than the space and U+0009 to U+000D.
No byte of a multi-byte UTF-8 character can be mistaken for one of those
separators, so words are found in the encoded bytes, whole arrays at a time.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20

# Texts reach Python in batches of this many rows, so a worker holds at most
# so many texts at once.
BATCH_ROWS = 500


def word_count(text) -> Column:
    """Number of words in a text column; NULL counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(spark: SparkSession) -> None:
    """Bound the rows that one Arrow batch carries to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def encoded(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 bytes of a text; None is empty. lower: A-Z become a-z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.translate(LOWER) if lower else data


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, modulo 2**64."""
    up, down = (np.full(size, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _blocks(data: bytes):
    """Cut the bytes into blocks of about a megabyte, between words only."""
    at = 0
    while len(data) - at > _BLOCK:
        end = at + _BLOCK
        while end < len(data) and not _GAP[data[end]]:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:]


def _block_words(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(block, dtype=np.uint8)
    padded = np.ones(len(codes) + 2, dtype=bool)
    padded[1:-1] = _GAP[codes]
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(4096, 1 << len(codes).bit_length()))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[codes] * up[: len(codes)], out=total[1:])
    chars = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum((codes & 0xC0) != 0x80, out=chars[1:])
    return mixed((total[ends] - total[starts]) * down[starts]), chars[ends] - chars[starts]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and length in code points of every word, in order."""
    parts = [_block_words(b) for b in _blocks(data) if b]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(parts) == 1:
        return parts[0]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    rolled = words[:size].copy()
    for k in range(1, n):
        rolled *= np.uint64(_BASE)
        rolled += words[k : k + size]
    return mixed(rolled)
