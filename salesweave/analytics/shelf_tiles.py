"""Executor-side cannibalization logic that processes one shelf tile as product-by-week matrices."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_RESULT_SCHEMA = (
    "category string, promoted_upc string, affected_upc string, "
    "exposed_weeks bigint, exposed_units double, expected_units double"
)


def _sum_masked_units(week_mask: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Sum each row of `units` over the weeks selected by each row of the 0/1 `week_mask`, avoiding NaN from 0 * inf."""
    is_infinite = np.isinf(units)
    return np.where(
        week_mask @ is_infinite.T > 0,
        np.inf,
        week_mask @ np.where(is_infinite, 0, units).T,
    )


def compare_tile(tile: pa.Table, min_weeks: int) -> pa.Table:
    """Compare a tile's promoted products (`draws` is true) with its affected products.

    Return the pairs with at least `min_weeks` exposed weeks and `min_weeks` baseline weeks.
    """
    weeks = tile["weeks"].combine_chunks()
    week_labels, weekly_units, promo_flags = weeks.flatten().flatten()
    week_labels = week_labels.dictionary_encode()
    cell_idx = weeks.value_parent_indices().to_numpy(), week_labels.indices.to_numpy()
    is_promoted = promo_flags.to_numpy(zero_copy_only=False)
    promo_mask, non_promo_mask, units = np.zeros(
        (3, len(weeks), len(week_labels.dictionary))
    )
    promo_mask[cell_idx], non_promo_mask[cell_idx] = is_promoted, ~is_promoted
    units[cell_idx] = np.where(is_promoted, 0, weekly_units.to_numpy())

    has_promoted_role = tile["draws"].to_numpy()
    promoted_idx = np.flatnonzero(has_promoted_role)
    affected_idx = np.flatnonzero(~has_promoted_role)
    exposed_weeks = promo_mask[promoted_idx] @ non_promo_mask[affected_idx].T
    baseline_weeks = non_promo_mask[promoted_idx] @ non_promo_mask[affected_idx].T
    # A product paired with itself has no exposed weeks, so self-pairs never qualify.
    pair_idx = np.nonzero((exposed_weeks >= min_weeks) & (baseline_weeks >= min_weeks))
    baseline_mean = (
        _sum_masked_units(non_promo_mask[promoted_idx], units[affected_idx])[pair_idx]
        / baseline_weeks[pair_idx]
    )
    return pa.table(
        {
            "category": tile["category"].take(promoted_idx[pair_idx[0]]),
            "promoted_upc": tile["upc"].take(promoted_idx[pair_idx[0]]),
            "affected_upc": tile["upc"].take(affected_idx[pair_idx[1]]),
            "exposed_weeks": exposed_weeks[pair_idx].astype(np.int64),
            "exposed_units": _sum_masked_units(
                promo_mask[promoted_idx], units[affected_idx]
            )[pair_idx],
            "expected_units": baseline_mean * exposed_weeks[pair_idx],
        }
    )
