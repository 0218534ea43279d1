"""A filter of bounded size that knows a set of 64-bit hashes.

It passes every hash of the set and few others, so a scan can drop most rows
that a later join would drop. Its size is bounded whatever the set holds: a
larger set makes it pass more rows, never fewer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 26  # log2 of the bits: 8 MB at most


class Sieve:
    """One bit for each leading part of a hash."""

    def __init__(self, hashes: DataFrame, column: str):
        known = hashes.select(F.col(column).alias("hash"))
        self.size = min(LARGEST, max(16, (16 * known.count()).bit_length()))
        slot = F.shiftrightunsigned("hash", 64 - self.size)
        words = (
            known.select(F.shiftright(slot, 5).alias("word"), slot.bitwiseAND(31).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
            .where("word is not null")
            .toArrow()  # a row for each 32 bits at most
        )
        self.bits = np.zeros(1 << (self.size - 5), np.uint32)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.astype(np.uint64) >> np.uint64(64 - self.size)
        return (self.bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & 1 == 1
