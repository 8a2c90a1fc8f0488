"""Hashed words and character n-grams of a text, computed in arrays.

Texts are worked on as UTF-8 bytes.  A long text comes in blocks, so memory
does not grow with it; no word or n-gram spans two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
#: Bytes of text handed to a Python worker at a time.
BATCH_BYTES = 8 << 20
_ROOT = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_GRAM_MIX = np.uint32(0x9E3779B1)
#: True for bytes that belong to a word: ASCII letters and digits, and all of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: True for all bytes but ASCII white space.
VISIBLE_BYTES = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])


def _powers(root: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES + 1, root, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's root and of its inverse, made once per process."""
    if not _tables:
        _tables["up"], _tables["down"] = _powers(_ROOT), _powers(pow(_ROOT, -1, 1 << 64))
    return _tables["up"], _tables["down"]


def limit_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ``BATCH_BYTES``: words and ids take several times the memory of their text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Arrow batches of ``BATCH_BYTES`` for the actions inside; the caller's setting returns afterwards."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    limit_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def byte_blocks(text: str | None, lower: bool = False) -> Iterator[np.ndarray]:
    """``text`` as arrays of at most ``BLOCK_BYTES`` bytes; nothing for null or empty."""
    if text:
        data = np.frombuffer((text.lower() if lower else text).encode("utf-8", "surrogatepass"), dtype=np.uint8)
        for at in range(0, len(data), BLOCK_BYTES):
            yield data[at:at + BLOCK_BYTES]


def gram_buckets(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket (0 to 2**bits - 1) of every run of ``size`` bytes, four at most."""
    wide = data.astype(np.uint32)
    total = max(0, len(data) - size + 1)
    packed = np.full(total, size, dtype=np.uint32)
    for k in range(size):
        packed = packed * np.uint32(257) + wide[k:k + total]
    return (packed * _GRAM_MIX) >> np.uint32(32 - bits)


def word_spans(data: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that ``members`` marks."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = members[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


class SpanHasher:
    """Hashes of any byte ranges of one block, after one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts] * _MIX


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
