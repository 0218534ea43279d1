"""Words of whole Arrow batches of texts, found and hashed on their UTF-8 bytes with numpy.

A word is a maximal run of word bytes, with A-Z lower-cased first. Every class
used here treats all non-ASCII characters alike, so working on bytes gives the
same words as working on characters. Hashes depend on the word alone, never on
the process, batch or position, so they compare across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

GROUP_BYTES = 1 << 20  # texts are worked on in groups of about this size, or one text if it is longer
TRANSFER_BYTES = 1 << 23  # texts that go to Python at once where transfers are kept small
PIECE_BYTES = 1 << 18  # bytes hashed at a time, so that the working arrays stay in the processor's cache

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Letters a-z, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False


def unused_name(columns: list[str]) -> str:
    """A column name that none of the given ones equals."""
    return "_" + max(columns, key=len, default="")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            steps = np.full(2 * n, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _INVERSE
            cls.down = np.cumprod(steps, dtype=np.uint64)


@dataclass
class WordGroup:
    """The words of the texts ``first`` to ``first + len(counts)`` of a batch, in order."""

    first: int
    data: np.ndarray  # the bytes of these texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray  # words of each text

    @property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to, counted from ``first``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def words(self, i: int, j: int) -> list[str]:
        """Words i to j, lower-cased."""
        return [
            self.data[a:b].tobytes().lower().decode("utf-8", "replace")
            for a, b in zip(self.start[i:j].tolist(), self.end[i:j].tolist(), strict=True)
        ]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that little is held for each of them at once.

    Workers outlive their tasks, so what the batches took is given back at the end.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark hands tables to Python in pieces of TRANSFER_BYTES.

    Both sides hold whole pieces, and their buffers can be twice as large.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, TRANSFER_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def text_groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold GROUP_BYTES together, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + GROUP_BYTES, "right")) - 1)
        yield i, min(j, n)
        i = j


def word_groups(column: pa.Array, word_bytes: np.ndarray) -> Iterator[WordGroup]:
    """All words of a batch of texts, group after group."""
    data, offsets = text_bytes(column)
    for i, j in text_groups(offsets):
        ends = offsets[i : j + 1] - offsets[i]
        part = _FOLD[data[offsets[i] : offsets[j]]]
        start, end, hashes = _find(part, ends, word_bytes)
        counts = np.diff(np.searchsorted(start, ends, "left"))
        yield WordGroup(i, part, start, end, hashes, counts)


def _find(data: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray):
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]  # neighbouring texts never share a word
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE_BYTES, "right")))
        at, upto = start[i], end[j - 1]
        _Powers.reach(upto - at + 1)
        sums = np.zeros(upto - at + 1, np.uint64)
        np.cumsum((data[at:upto].astype(np.uint64) + np.uint64(1)) * _Powers.up[: upto - at], out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - at] - sums[start[i:j] - at]) * _Powers.down[start[i:j] - at]
        i = j
    return start, end, mix(hashes)


def runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; there are ``len(hashes) - length + 1``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, 2 * seed + 1, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def winnow(group: WordGroup, k: int, window: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the smallest k-word hash of every window of words, and all k-word hashes.

    Windows lie within one text. Two texts that share a whole window keep the same hash of it.
    """
    grams = runs(group.hash, k, seed)
    text = group.text_of
    windows = len(text) - window + 1
    if windows <= 0:
        return np.zeros(0, np.int64), grams
    whole = text[:windows] == text[window - 1 :]
    slots = window - k + 1
    least = grams[:windows].copy()
    for j in range(1, slots):
        np.minimum(least, grams[j : j + windows], out=least)
    kept = np.zeros(len(grams), bool)
    for j in range(slots):
        kept[j : j + windows] |= whole & (grams[j : j + windows] == least)
    return np.flatnonzero(kept), grams
