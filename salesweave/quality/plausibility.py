"""Plausibility checks on validated rows: price outlier detection and sampling for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from salesweave.functions.columns import quoted, safe_divide
from salesweave.operators.dedupe import distinct_rows
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.ordering import exact_medians
from salesweave.schema import OUTLET
from salesweave.sources.tables import read_history


def priced_rows(history: DataFrame) -> DataFrame:
    """Return rows with positive units and net sales, for which a unit price is meaningful."""
    return history.filter("units > 0 AND net_sales > 0")


def with_price_outlier_flag(
    history: DataFrame, factor: float = 3, min_rows: int = 10
) -> DataFrame:
    """Return priced rows with `unit_price`, the product's `median_price` and an outlier `direction`.

    `direction` is null unless the price is above or below the median by more than a factor of `factor`.
    Products with fewer than `min_rows` priced rows have no median and no outliers.
    """
    priced = priced_rows(history).withColumn(
        "unit_price", safe_divide("net_sales", "units")
    )
    medians = exact_medians(priced, ["upc"], "unit_price").filter(
        col("row_count") >= min_rows
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    joined = lookup_join(
        priced, medians.selectExpr("upc", "median AS median_price"), ["upc"]
    )
    return joined.withColumn("direction", direction)


def drop_price_outliers(history: DataFrame) -> DataFrame:
    """Return priced rows with outliers removed, as input for price models."""
    return with_price_outlier_flag(history).filter("direction IS NULL")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history rows whose unit price is over three times, or under a third of, the product's median price."""
    columns = (
        "provider",
        "source_file",
        "fiscal_week",
        "upc",
        *OUTLET,
        "units",
        "net_sales",
    )
    return with_price_outlier_flag(
        read_history(spark, data_dir).select(*columns)
    ).filter("direction IS NOT NULL")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, and add `stratum_rows` and a sampling `weight`.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are selected. Keys are
    derived from a hash of the row's values, so the sample is independent of the table's physical layout. Duplicate
    rows need separate keys, which are generated as order statistics: for n copies, the k-th smallest is the previous
    key plus an exponential variate divided by (n - k + 1). At most `size` keys are generated per distinct row.
    """
    columns = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
    spacing_sql = "-ln((shiftrightunsigned(xxhash64(row_hash, k), 11) + 0.5D) / pow(2, 53)) / (copies - k + 1)"
    candidates = (
        distinct_rows(df)
        .withColumns(
            {
                "row_hash": row_hash,
                "copy": expr(f"explode(sequence(1, least(copies, {size})))"),
            }
        )
        .withColumn(
            "wait",
            expr(
                f"aggregate(sequence(1, copy), 0D, (so_far, k) -> so_far + {spacing_sql})"
            ),
        )
    )
    # Filtering on rank lets each task keep only its smallest keys per stratum before the shuffle.
    rank = row_number().over(Window.partitionBy(*strata).orderBy("wait", "row_hash"))
    sampled = candidates.withColumn("rank", rank).filter(col("rank") <= size)
    with_counts = null_safe_join(
        sampled, df.groupBy(*strata).agg(count("*").alias("stratum_rows")), strata
    )
    return with_counts.selectExpr(
        *columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) AS weight",
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 history rows per provider and week."""
    columns = (
        "provider",
        "fiscal_week",
        "source_file",
        "upc",
        *OUTLET,
        "units",
        "net_sales",
    )
    return stratified_sample(
        read_history(spark, data_dir).select(*columns), ["provider", "fiscal_week"], 25
    )
