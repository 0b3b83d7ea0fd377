"""Totals and market shares for sales stored in splits (buckets) by `scratch_table`, without shuffling the sales rows.

Each split is pre-aggregated locally. One shuffle groups the partial aggregates by both market and output partition,
and a second distributes each market's total to the splits that contain its sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    row_number,
    spark_partition_id,
    when,
)

from salesweave.functions.columns import quoted, safe_divide, sum_columns
from salesweave.operators.joins import KeySkewProfile, Lookup, key_hash
from salesweave.operators.slices import SLICE
from salesweave.storage import ORIGIN, checkpoint

# Maximum keys in a task's hash table, which cannot spill to disk.
_TASK_KEYS = 2_500_000
# Sales rows per range partition, sized so that a task can sort their aggregates in memory.
_RANGE_ROWS = 1_200_000
# Below this row count, shuffling is cheaper than storing the data in splits.
_MIN_ROWS_TO_SPLIT = 20_000


def choose_split_count(stored_df: DataFrame) -> int:
    """Return the number of splits for a scratch table built from `stored_df`, or 0 if the input is small."""
    return (
        stored_df.rdd.getNumPartitions()
        if stored_df.count() >= _MIN_ROWS_TO_SPLIT
        else 0
    )


def lookup_fits_in_tasks(facts: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every task can hold one lookup row for each distinct key in its splits."""
    split_keys = facts.select(ORIGIN, key_hash(keys)).distinct()
    return (
        split_keys.groupBy(spark_partition_id())
        .count()
        .filter(col("count") > _TASK_KEYS)
        .isEmpty()
    )


@dataclass(frozen=True)
class SplitAlignedLookup(Lookup):
    """A lookup whose first join key is ORIGIN, with each row replicated once per split that needs it."""

    def join(
        self, facts: DataFrame, how: str = "left", profile: KeySkewProfile | None = None
    ) -> DataFrame:
        """Join like `Lookup.join`. Hot keys stay distributed across their splits, so `profile` is ignored."""
        key_aliases = {
            name: f"_right_key_{position}" for position, name in enumerate(self.keys)
        }
        # Spark preserves the fact table's bucketing only if ORIGIN is compared with `=` rather than `<=>`.
        conditions = (
            f"{quoted(name)} {'=' if name == ORIGIN else '<=>'} {alias}"
            for name, alias in key_aliases.items()
        )
        build_side = self.rows.withColumnsRenamed(key_aliases).hint("shuffle_hash")
        return facts.join(build_side, expr(" AND ".join(conditions)), how).drop(
            *key_aliases.values()
        )


def summarize_splits(
    sales: DataFrame,
    keys: Sequence[str],
    market_keys: Sequence[str],
    partition_col: str,
) -> tuple[DataFrame, Lookup]:
    """Return units, sales, `_rows` and share by `keys`, sliced by output partition, and a totals lookup for `sales`.

    `partition_col` must be in `market_keys`, which must be a subset of `keys`.
    """
    measures = sum_columns("units", "net_sales")
    num_partitions = sales.count() // _RANGE_ROWS + 1
    partial_sums = sales.groupBy(ORIGIN, *map(quoted, keys)).agg(
        *measures, count("*").alias("_rows")
    )
    sliced = partial_sums.withColumn(SLICE, key_hash(market_keys).bitwiseAND(0xFFFF))
    aggregated = (
        sliced.repartitionByRange(num_partitions, quoted(partition_col), SLICE)
        .groupBy(SLICE, *map(quoted, keys))
        .agg(
            *measures,
            F.sum("_rows").alias("_rows"),
            collect_list(ORIGIN).alias("_pieces"),
        )
    )
    # A window is safe here: after aggregation, each market has only one row per brand.
    market_window = Window.partitionBy(SLICE, *map(quoted, market_keys))
    is_first = row_number().over(market_window.orderBy(SLICE)) == 1
    split_ids = when(
        is_first, array_distinct(flatten(collect_list("_pieces").over(market_window)))
    )
    total = F.sum("net_sales").over(market_window).cast("double")
    summary = checkpoint(
        aggregated.withColumns({"bucket_total_sales": total, "_pieces": split_ids})
    )
    totals = summary.select(
        explode("_pieces").alias(ORIGIN),
        *map(quoted, market_keys),
        "bucket_total_sales",
    )
    shares = summary.drop("_pieces").withColumn(
        "market_share", safe_divide("net_sales", "bucket_total_sales")
    )
    return shares, SplitAlignedLookup.of(totals, [ORIGIN, *market_keys])
