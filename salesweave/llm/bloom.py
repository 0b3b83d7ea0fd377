"""A Bloom filter built with Spark and probed with NumPy. Its size is bounded regardless of the number of keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. A key's high bits select a 64-bit cell, where its three lowest 6-bit groups each set a bit."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = 32 << 20) -> BloomFilter:
        """Build from a `key` column of hashes, at about one cell per key. Past `max_bytes`, only false positives grow."""
        index_bits = min(
            max(keys.count().bit_length(), 10), (max_bytes // 8).bit_length() - 1
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        cell_masks = (
            keys.groupBy(shiftrightunsigned("key", 64 - index_bits))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        cells = self.cells[(keys >> 65 - len(self.cells).bit_length()).view(np.int64)]
        return (
            cells >> (keys & 63)
            & cells >> (keys >> 6 & 63)
            & cells >> (keys >> 12 & 63)
            & 1
        ).astype(bool)
