"""Unit price, market share, weekly sums and the promotion split."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesweave.functions.columns import (
    as_double,
    quoted,
    safe_divide,
    sum_where,
    sum_columns,
)
from salesweave.operators.joins import Lookup
from salesweave.operators.slices import WEIGHT, SlicedLookup
from salesweave.schema import DEFAULT_DIMENSIONS
from salesweave.storage import checkpoint

log = logging.getLogger(__name__)


def summary_keys(
    columns: Sequence[str], dimensions: Sequence[str] = DEFAULT_DIMENSIONS
) -> list[str]:
    """The fiscal week followed by each dimension once. Dimensions not among `columns` are skipped with a warning."""
    unknown = [name for name in dict.fromkeys(dimensions) if name not in columns]
    if unknown:
        log.warning("Ignoring unknown dimensions: %s", ", ".join(unknown))
    return [
        name
        for name in dict.fromkeys(("fiscal_week", *dimensions))
        if name not in unknown
    ]


def market_keys(keys: Sequence[str]) -> list[str]:
    """The keys of the market bucket within which brands compete."""
    return [name for name in keys if name != "brand"]


def sum_sales(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Units and sales per combination of `keys`. Nulls form groups."""
    return rows.groupBy(*map(quoted, keys)).agg(*sum_columns("units", "net_sales"))


def with_unit_price(rows: DataFrame) -> DataFrame:
    """Add `avg_price_per_unit`, null unless units are positive. A table without both inputs is left as it is."""
    if "units" not in rows.columns or "net_sales" not in rows.columns:
        return rows
    return rows.withColumn("avg_price_per_unit", safe_divide("net_sales", "units"))


def bucket_totals(rows: DataFrame, bucket: Sequence[str], *tallies: Column) -> Lookup:
    """The sales of each market bucket."""
    total = F.sum("net_sales").cast("double").alias("bucket_total_sales")
    return Lookup.of(rows.groupBy(*map(quoted, bucket)).agg(total, *tallies), bucket)


def totals_by_partition(
    rows: DataFrame,
    bucket: Sequence[str],
    folder_column: str,
    weight: str | None = None,
) -> Lookup:
    """As `bucket_totals`, for rows on their way into folders. `weight` says how many each of `rows` stands for."""
    weights = F.sum(weight) if weight else count("*")
    return SlicedLookup.around(
        bucket_totals(rows, bucket, weights.alias(WEIGHT)), folder_column
    )


def with_share_of_totals(rows: DataFrame, totals: Lookup) -> DataFrame:
    """Add `bucket_total_sales` and each row's own `market_share` of it.

    A bucket can be a whole week, so its total is joined back; a window would gather the bucket in one task.
    """
    totalled = totals.join(rows.drop("bucket_total_sales"))
    return totalled.withColumn(
        "market_share", safe_divide("net_sales", "bucket_total_sales")
    )


def with_market_share(rows: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Each row's share of the sales that `rows` have in its bucket. A table without sales is left as it is."""
    return (
        with_share_of_totals(rows, bucket_totals(rows, bucket))
        if "net_sales" in rows.columns
        else rows
    )


def with_brand_share(brand_sales: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """As `with_market_share`, for sums that are too dear to compute twice. Sales come out as doubles."""
    return with_market_share(checkpoint(brand_sales), bucket).withColumn(
        "net_sales", as_double("net_sales")
    )


def weekly_summary(
    rows: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS
) -> DataFrame:
    """Units, sales, price and brand share per fiscal week and `dimensions`."""
    keys = summary_keys(rows.columns, dimensions)
    return with_brand_share(with_unit_price(sum_sales(rows, keys)), market_keys(keys))


def empty_summary(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A frame with the schema that `weekly_summary` would have, without running anything."""
    measures = (
        "units",
        "net_sales",
        "avg_price_per_unit",
        "bucket_total_sales",
        "market_share",
    )
    return rows.selectExpr(
        *map(quoted, keys), *(f"double(null) AS {name}" for name in measures)
    )


def promotion_split(
    rows: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS
) -> DataFrame:
    """Weekly units and sales on and off promotion. An unknown flag counts as off, so the sides add up."""
    promoted = col("promo_flag").eqNullSafe(True)
    sides = rows.groupBy(*map(quoted, summary_keys(rows.columns, dimensions))).agg(
        sum_where(promoted, "units").alias("promo_units"),
        sum_where(~promoted, "units").alias("non_promo_units"),
        sum_where(promoted, "net_sales").alias("promo_sales"),
        sum_where(~promoted, "net_sales").alias("non_promo_sales"),
    )
    return sides.withColumn(
        "promo_sales_share",
        safe_divide("promo_sales", col("promo_sales") + col("non_promo_sales")),
    )
