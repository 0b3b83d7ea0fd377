"""Deduplicate rows by key.

These operators use aggregations rather than window functions. Partial aggregation means that even a heavily skewed
key shuffles only one row per task, and aggregates that include the dropped rows need no extra pass.
For a materialised table, `reduce_duplicate_keys` shuffles only the rows that may have a duplicate key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, xxhash64

from salesweave.functions.columns import ColumnOrName, column, quoted
from salesweave.operators.joins import BloomFilter, key_hash


def _keep_one_per_key(
    select_by: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    key_names = [quoted(key) for key in keys]
    payload = expr(
        f"struct({', '.join(quoted(c) for c in rows.columns if c not in keys and c not in aggregates)})"
    )
    selected_row = select_by(payload, struct(*map(column, order))).alias("_kept")
    # Spark sorts by the grouping columns; a leading hash resolves almost every comparison on the 8-byte sort prefix.
    grouped = rows.groupBy(xxhash64(*key_names), *key_names)
    deduped = grouped.agg(
        selected_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return deduped.selectExpr(*key_names, "_kept.*", *aggregates)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key by `order` (nulls first). `aggregates` are computed over all rows of the key."""
    return _keep_one_per_key(min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key by `order` (nulls first). `aggregates` are computed over all rows of the key."""
    return _keep_one_per_key(max_by, rows, keys, order, aggregates)


def keep_most_units(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the row with the most units per key, ranking null units last. Ties go to the first row by `order`."""
    units = col("units")
    return keep_first(rows, keys, [units.isNull(), -units, *order], **aggregates)


def distinct_rows(
    rows: DataFrame, ignoring: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Group by all columns except `ignoring`, adding the row count as `copies` and any other `aggregates`."""
    group_cols = [quoted(name) for name in rows.columns if name not in ignoring]
    return rows.groupBy(*group_cols).agg(
        count("*").alias("copies"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], cell_bits: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a definitely unique key and duplicate candidates, including a few false positives.

    Only key hashes are shuffled. `rows` is scanned once for that and once per output, so it should be materialised.
    The duplicate hashes are broadcast as a BloomFilter of at most 2 ** `cell_bits` rows.
    """
    duplicate_hashes = (
        rows.groupBy(key_hash(keys).alias("_hash")).count().filter("count > 1")
    )
    bloom_filter = BloomFilter.sized_for(duplicate_hashes, col("_hash"), cell_bits)
    return bloom_filter.join(rows, key_hash(keys), "left_anti"), bloom_filter.join(
        rows, key_hash(keys), "left_semi"
    )


def reduce_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    /,
    **defaults: Column,
) -> DataFrame:
    """Apply `reducer` to the duplicate candidates in materialised `rows`, and pass other rows through unshuffled.

    `reducer` must return one row per key. `defaults` supplies its aggregate columns for the rows that bypass it.
    """
    unique_rows, candidates = split_duplicate_candidates(rows, keys)
    deduped = reducer(candidates)
    return unique_rows.select(
        *(defaults.get(name, column(name)).alias(name) for name in deduped.columns)
    ).union(deduped)


def dedupe(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate a table, choosing the strategy from the available columns.

    Key columns missing from the table are ignored. Keeps the row with the most units, or the last row by `order`
    if there is no units column. If no key columns are present, only exact duplicates are dropped.
    """
    available_keys = [key for key in keys if key in rows.columns]
    if not available_keys:
        return rows.distinct()
    strategy = keep_most_units if "units" in rows.columns else keep_last
    return strategy(rows, available_keys, order).select(*map(quoted, rows.columns))
