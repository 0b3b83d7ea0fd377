"""NumPy helpers for ragged arrays and hashing, shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of every run of equal values."""
    boundaries = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=boundaries[1:-1])
    boundaries = np.flatnonzero(boundaries)
    return boundaries[:-1], np.diff(boundaries)


def slice_by_size(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed `limit`, but by less than the size of its last item."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def list_array(offsets: np.ndarray, values: ArrayLike) -> pa.ListArray:
    """Build an Arrow list array whose row i holds `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each row."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
