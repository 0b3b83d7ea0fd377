"""Pricing reports: competitor and category price indexes, unit prices and price-volume-mix analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnull, percentile_approx

from salesweave.functions.columns import as_double, safe_divide, sum_where, sum_columns
from salesweave.functions.packs import parse_pack
from salesweave.functions.weeks import iso_year, monday_of
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.leave_one_out import with_leave_one_out_sum
from salesweave.operators.scaling import fit_scaling_factors
from salesweave.quality.plausibility import drop_price_outliers, priced_rows
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_competitor_price_index(history: DataFrame) -> DataFrame:
    """Compute the ratio of each retailer's weekly sales to the value of the same units at competitor prices."""
    product_keys = ["fiscal_week", "upc"]
    units = col("units")
    retailer_sales = checkpoint(
        priced_rows(history)
        .groupBy(*product_keys, "retailer")
        .agg(*sum_columns("units", "net_sales"))
    )
    market_totals = retailer_sales.groupBy(*product_keys).agg(
        F.sum("net_sales").alias("all_sales"), count("*").alias("sellers")
    )
    # Leave-one-out sums give the competitor totals without a pairwise self-join of retailers.
    retailer_sales = with_leave_one_out_sum(
        retailer_sales, product_keys, "units", "rival_units"
    )
    competitor_price = safe_divide(col("all_sales") - col("net_sales"), "rival_units")
    baskets = lookup_join(
        retailer_sales, market_totals.filter("sellers > 1"), product_keys, "inner"
    ).groupBy("fiscal_week", "retailer")
    baskets = baskets.agg(
        count("*").alias("product_count"),
        F.sum("net_sales").cast("double").alias("net_sales"),
        F.sum(units * competitor_price).alias("sales_at_rival_prices"),
    )
    return baskets.withColumn(
        "price_index", safe_divide("net_sales", "sales_at_rival_prices")
    )


def retailer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's weekly prices with what all other retailers charged for the same products."""
    return compute_competitor_price_index(read_history(spark, data_dir))


def compute_price_per_measure(history: DataFrame) -> DataFrame:
    """Compute volume, price per measure and volume share by week, category, measure and brand.

    Volume is null for pack sizes that cannot be parsed.
    """
    market_keys = ["fiscal_week", "category", "measure"]
    measure, pack_quantity = parse_pack("packsize")
    pack_sales = history.groupBy("fiscal_week", "category", "brand", "packsize").agg(
        *sum_columns("units", "net_sales")
    )
    volumes = pack_sales.withColumns(
        {"measure": measure, "volume": col("units") * pack_quantity}
    )
    brand_sales = checkpoint(
        volumes.groupBy(*market_keys, "brand").agg(*sum_columns("net_sales", "volume"))
    )
    return lookup_join(
        brand_sales,
        brand_sales.groupBy(*market_keys).agg(F.sum("volume").alias("market_volume")),
        market_keys,
    ).select(
        *market_keys,
        "brand",
        as_double("net_sales"),
        "volume",
        safe_divide("net_sales", "volume").alias("price_per_measure"),
        safe_divide("volume", "market_volume").alias("volume_share"),
    )


def price_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand volume, price and volume share with pack sizes normalized to kilograms, litres or pieces."""
    return compute_price_per_measure(read_history(spark, data_dir))


def compute_sales_bridge(history: DataFrame) -> DataFrame:
    """Decompose each retailer's yearly sales change into volume, mix and price indexes, plus new and lost sales."""
    yearly = priced_rows(history).groupBy(
        "retailer", "upc", iso_year("retail_week_start").alias("year")
    )
    yearly = yearly.agg(
        *sum_columns("units"), F.sum("net_sales").cast("double").alias("sales")
    )
    # Emit each year as its own current period (q1, s1) and the next year's base period (q0, s0) to avoid a self-join.
    stacked = yearly.selectExpr(
        "retailer",
        "upc",
        "stack(2, year, units, sales, null, null, year + 1, null, null, units, sales) AS (sales_year, q1, s1, q0, s0)",
    )
    product_sales = stacked.groupBy("retailer", "sales_year", "upc").agg(
        *sum_columns("q1", "s1", "q0", "s0")
    )

    def sum_continuing(sql_expr: str) -> Column:
        return F.sum(expr(f"if(q0 IS NOT NULL AND q1 IS NOT NULL, {sql_expr}, null)"))

    volume_index = safe_divide(sum_continuing("q1"), sum_continuing("q0"))
    sales_at_prior_prices = sum_continuing("q1 * (s0 / q0)")
    bridge = product_sales.groupBy("retailer", "sales_year").agg(
        F.sum("s1").alias("net_sales"),
        F.sum("s0").alias("prior_sales"),
        sum_where(isnull("s0"), "s1").alias("new_sales"),
        sum_where(isnull("s1"), "s0").alias("lost_sales"),
        volume_index.alias("volume_index"),
        safe_divide(
            safe_divide(sales_at_prior_prices, sum_continuing("s0")), volume_index
        ).alias("mix_index"),
        safe_divide(sum_continuing("s1"), sales_at_prior_prices).alias("price_index"),
    )
    return bridge.dropna(subset=["net_sales", "prior_sales"])


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each retailer's yearly sales change by volume, product mix, price, and new and lost products."""
    return compute_sales_bridge(read_history(spark, data_dir))


def compute_like_for_like_index(history: DataFrame, passes: int = 20) -> DataFrame:
    """Compute a weekly Geary-Khamis price index per category, rebased to 1 in its first week and excluding outliers.

    Product base prices and weekly price levels are fitted alternately, so the product set can change between weeks.
    """
    filtered = drop_price_outliers(history).dropna(subset=["category"])
    weekly_sales = filtered.groupBy("category", "upc", monday_of().alias("week"))
    weekly_sales = checkpoint(
        weekly_sales.agg(
            *sum_columns("units"), F.sum("net_sales").cast("double").alias("sales")
        )
    )
    _, price_levels = fit_scaling_factors(
        weekly_sales,
        row_keys=["category", "upc"],
        column_keys=["category", "week"],
        row_ratio=("try_divide(sales, column_factor)", "units"),
        column_ratio=("sales", "units * row_factor"),
        passes=passes,
    )
    base_level = first("column_factor").over(
        Window.partitionBy("category").orderBy("week")
    )
    index = price_levels.select(
        "category",
        "week",
        safe_divide("column_factor", base_level).alias("price_index"),
    )
    product_counts = weekly_sales.groupBy("category", "week").agg(
        count("*").alias("product_count")
    )
    return null_safe_join(index, product_counts, ["category", "week"])


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a weekly like-for-like price index for each category."""
    return compute_like_for_like_index(read_history(spark, data_dir))


def compute_price_quantiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate unit price quantiles by category, channel and promotion, with relative rank error 1 / `accuracy`."""
    is_promoted = col("promo_flag").eqNullSafe(True).alias("promoted")
    quantiles = percentile_approx(
        safe_divide("net_sales", "units"), list(PRICE_QUANTILES.values()), accuracy
    )
    return (
        history.filter("units > 0")
        .groupBy("category", "channel", is_promoted)
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate unit price quantiles for each category and channel, on and off promotion."""
    return compute_price_quantiles(read_history(spark, data_dir))
