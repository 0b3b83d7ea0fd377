"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from salesweave.llm.arrays import mix, lengths_to_offsets

PACKED_BYTES = 16
_EIGHT_SPACES = np.uint64(0x2020202020202020)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Texts split on ASCII whitespace (space and 0x09-0x0D). Text i contains words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], fold_case: bool = False) -> None:
        """Split `texts` into words. `fold_case` lowercases ASCII letters only."""
        joined = b" ".join([b"", *texts, b" " * PACKED_BYTES])
        self.joined = joined.lower() if fold_case else joined
        self.data = np.frombuffer(self.joined, np.uint8)
        is_whitespace = (self.data == 0x20) | (self.data - 0x09 < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word packed into two 64-bit integers, lossless up to PACKED_BYTES. No byte of a word packs to zero."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.joined, strides=(1,))
        low = (uint64_view[self.starts] ^ _EIGHT_SPACES) & _BYTE_PREFIX_MASKS.take(
            self.lengths, mode="clip"
        )
        high = (uint64_view[self.starts + 8] ^ _EIGHT_SPACES) & _BYTE_PREFIX_MASKS.take(
            self.lengths - 8, mode="clip"
        )
        return low, high

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        low, high = self.packed
        hashes = mix(mix(low) + high)
        long_idx = np.flatnonzero(self.lengths > PACKED_BYTES)
        hashes[long_idx] = np.fromiter(
            map(xxh3_64_intdigest, self.spell(long_idx)), np.uint64, len(long_idx)
        )
        return hashes

    @cached_property
    def endings(self) -> np.ndarray:
        """The two-byte suffix of each word, packed into an integer."""
        return (
            self.data[self.ends - 2].astype(np.int32) * (self.lengths > 1) << 8
            | self.data[self.ends - 1]
        )

    def spell(self, indices: np.ndarray) -> list[bytes]:
        return [
            self.joined[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]
