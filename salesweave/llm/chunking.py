"""Content-defined chunking: split texts at the local minima of a gear rolling hash.

A cut point depends only on the few dozen bytes around it, so an insertion only moves the adjacent cut points.
Using local minima instead of a hash bitmask keeps chunks close to their mean length without making a cut point
depend on the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from salesweave.llm.arrays import mix, lengths_to_offsets, concat_ranges

HASH_BITS = 16
GEAR_TABLE = mix(np.arange(1, 257)).astype(np.uint16)


class Chunks(NamedTuple):
    """Each chunk's text index, byte offset in that text, length and digest. Chunks cover each text without overlap."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte. Each step doubles the window, up to HASH_BITS bytes."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_local_minima(hashes: np.ndarray, radius: int) -> np.ndarray:
    rolling_min, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    # Ties go to the leftmost hash, so that a repetitive region still gets a cut point at its start.
    centers = hashes[radius:-radius]
    return (
        np.flatnonzero(
            (centers < rolling_min[: -radius - 1])
            & (centers <= rolling_min[radius + 1 :])
        )
        + radius
    )


def _snap_to_boundaries(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Move each cut point back to the start of its word if nearby, otherwise to the start of its UTF-8 character."""
    lookback = data[cuts[:, None] - np.arange(HASH_BITS + 1)]
    is_word_start = lookback[:, 1:] <= 0x20
    is_char_start = lookback[:, :4] & 0xC0 != 0x80
    return cuts - np.where(
        is_word_start.any(axis=1),
        is_word_start.argmax(axis=1),
        is_char_start.argmax(axis=1),
    )


def chunk_texts(texts: Sequence[bytes], radius: int = 16) -> Chunks:
    """Split texts into chunks averaging `2 * radius + 1` bytes. Spans over 3x that are split about every `radius` bytes."""
    # Padding keeps each text's cut points independent of the adjacent texts.
    padding = bytes(2 * (HASH_BITS + radius) + 1)
    joined = padding.join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = lengths_to_offsets(sizes + len(padding))[:-1] + len(padding)
    text_ends = text_starts + sizes

    cuts = _snap_to_boundaries(data, _find_local_minima(gear_hashes(data), radius))
    # Snapping can leave a single-word chunk, which would recur by chance, so merge it into the next chunk.
    cuts = np.unique(
        np.concatenate(
            [text_starts, text_ends, cuts[np.diff(cuts, prepend=-radius) >= radius]]
        )
    )
    # Long spans without a minimum are usually repetitive. Short chunks let them match earlier spans of any length,
    # except at the ends.
    span_lengths = np.diff(cuts)
    num_forced_cuts = np.where(
        span_lengths > 3 * (2 * radius + 1), (span_lengths - 1) // radius, 0
    )
    cuts = np.union1d(
        cuts,
        _snap_to_boundaries(
            data,
            np.repeat(cuts[:-1], num_forced_cuts)
            + radius * concat_ranges(1, num_forced_cuts),
        ),
    )

    text_indices = np.searchsorted(text_starts, cuts[:-1], "right") - 1
    valid_indices = np.flatnonzero(
        (text_indices >= 0) & (cuts[:-1] < text_ends[text_indices])
    )
    text_indices = text_indices[valid_indices]
    starts = cuts[valid_indices]
    stops = cuts[valid_indices + 1]
    digests = [
        xxh3_64_intdigest(joined[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return Chunks(
        text_indices,
        starts - text_starts[text_indices],
        stops - starts,
        np.array(digests, np.uint64).view(np.int64),
    )
