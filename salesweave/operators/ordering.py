"""Exact order statistics over groups too large for one task: running totals and medians."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    spark_partition_id,
)

from salesweave.functions.columns import ColumnOrName
from salesweave.operators.joins import lookup_join
from salesweave.storage import checkpoint, checkpoint_with_metrics


def with_running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an inclusive running total for each of `values`. `order` must have no ties. Summing 1 gives a rank.

    A plain window would sort a whole group in one task. Instead, the table is range-partitioned, running totals
    are computed within each partition, and each is offset by the group's total from the preceding partitions.
    """
    group_keys = [*partition_by] or ["_whole_table"]
    partitioned = rows.repartitionByRange(*partition_by, *order)
    # Range boundaries come from sampling, so checkpoint to keep partition IDs stable for downstream steps.
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_whole_table": lit(True)}
        )
    )

    totals = partitioned.groupBy(*group_keys, "_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        f"_carried_{name}": F.sum(name).over(offset_window) for name in values
    }
    offsets = (
        totals.withColumns(offset_cols)
        .drop(*values)
        .dropna("all", subset=list(offset_cols))
    )

    window = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(v).over(window) + coalesce(f"_carried_{name}", lit(0))
        for name, v in values.items()
    }
    joined = lookup_join(partitioned, offsets, [*group_keys, "_range"])
    return joined.withColumns(running_totals).drop(
        "_range", "_whole_table", *offset_cols
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, group_limit: int = 1_000_000
) -> DataFrame:
    """Return the `row_count` and exact `median` of a non-null column for each key.

    Spark's median holds a group's distinct values in one task. For groups over `group_limit` rows, a quantile
    sketch first bounds the median and all values are clamped to those bounds. This leaves the median unchanged
    and reduces the number of distinct values to O(sqrt(group size)).
    """
    values = rows.select(*keys, value_col)
    large_groups = values.groupBy(*keys).count().filter(col("count") > group_limit)
    large_groups, metrics = checkpoint_with_metrics(
        large_groups, largest=F.max("count")
    )
    if metrics["largest"]:
        accuracy = isqrt(metrics["largest"])
        margin = min(3 / accuracy + 2 / group_limit, 0.5)
        bounds_expr = percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], accuracy
        ).alias("_bracket")
        bounds = (
            lookup_join(values, large_groups, keys, "left_semi")
            .groupBy(*keys)
            .agg(bounds_expr)
        )
        clamped = least(greatest(value_col, col("_bracket")[0]), col("_bracket")[1])
        values = lookup_join(values, bounds, keys).withColumn(value_col, clamped)
    return values.groupBy(*keys).agg(
        count("*").alias("row_count"), median(value_col).alias("median")
    )
