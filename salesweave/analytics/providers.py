"""Reconcile and deduplicate sales from overlapping providers, and calibrate the panels against the ERP."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from salesweave.functions.columns import (
    provider_rank,
    safe_divide,
    sum_where,
    sum_columns,
)
from salesweave.functions.weeks import nearest_monday
from salesweave.operators.dedupe import keep_last, reduce_duplicate_keys
from salesweave.operators.joins import KeySkewProfile, null_safe_join
from salesweave.operators.metrics import with_brand_share
from salesweave.operators.scaling import fit_scaling_factors
from salesweave.plans.curation import read_curated
from salesweave.schema import OUTLET, PROVIDERS
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint

ERP, *PANELS = PROVIDERS


def _sum_provider_sales(provider: str, provider_column: str) -> Column:
    return F.sum(when(col(provider_column) == provider, col("net_sales")))


def reconcile(curated: DataFrame) -> DataFrame:
    """Return each provider's latest sell-out figures and their max-to-min ratio per week, retailer and product."""
    dedupe_keys = ["__source", "week", "upc", *OUTLET]
    sell_out = curated.filter(~col("flow_type").eqNullSafe("sell_in")).withColumn(
        "week", nearest_monday()
    )
    latest = keep_last(
        sell_out.select(*dedupe_keys, "net_sales", "arrived_at", "row_id"),
        dedupe_keys,
        ["arrived_at", "row_id"],
    )
    provider_sales = {
        f"{provider}_sales": _sum_provider_sales(provider, "__source")
        for provider in PROVIDERS
    }
    pivoted = latest.groupBy("week", "retailer", "upc").agg(
        *(sales.alias(name) for name, sales in provider_sales.items())
    )
    max_to_min_ratio = when(
        col("provider_count") > 1,
        safe_divide(greatest(*provider_sales), least(*provider_sales)),
    )
    provider_count = sum(col(name).isNotNull().cast("int") for name in provider_sales)
    return pivoted.withColumn("provider_count", provider_count).withColumn(
        "max_to_min_ratio", max_to_min_ratio
    )


def reconcile_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ERP sell-out with both panels for each week, retailer and product."""
    return reconcile(read_curated(spark, data_dir, ["arrived_at", "flow_type"]))


def blend(history: DataFrame) -> DataFrame:
    """Compute weekly brand share by category from each listing's highest-priority provider and latest records."""
    listing_keys = ["fiscal_week", "retailer", "upc"]
    dedupe_keys = ["provider", "fiscal_week", "upc", *OUTLET]
    order_columns = [
        "loaded_at",
        "source_file",
        "net_sales",
        "units",
        "category",
        "brand",
    ]
    latest = reduce_duplicate_keys(
        history.select(*dedupe_keys, *order_columns),
        dedupe_keys,
        partial(keep_last, keys=dedupe_keys, order=order_columns),
    )
    # Pre-aggregate hot listing keys across outlets to avoid skewed partitions in the window below.
    group_keys = [*listing_keys, "provider", "category", "brand"]
    is_hot = KeySkewProfile(history, listing_keys).is_hot(listing_keys)
    hot_key_totals = (
        latest.filter(is_hot)
        .groupBy(*group_keys)
        .agg(*sum_columns("units", "net_sales"))
    )
    ranked = (
        latest.filter(~is_hot)
        .select(hot_key_totals.columns)
        .union(hot_key_totals)
        .withColumn("rank", provider_rank("provider"))
    )
    top_ranked = ranked.withColumn(
        "best", F.min("rank").over(Window.partitionBy(*listing_keys))
    ).filter("rank = best")
    brand_sales = top_ranked.groupBy("fiscal_week", "category", "brand").agg(
        *sum_columns("units", "net_sales"),
        sum_where(col("provider") == ERP, "net_sales")
        .cast("double")
        .alias("internal_sales"),
    )
    return with_brand_share(brand_sales, ["fiscal_week", "category"]).drop(
        "bucket_total_sales"
    )


def blend_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly brand share by category, deduplicated across overlapping providers and reloads."""
    return blend(read_history(spark, data_dir))


def calibrate(history: DataFrame, passes: int = 20) -> DataFrame:
    """Scale each panel's sales by a retailer factor times a category factor, fitted where it overlaps the ERP.

    Uses iterative proportional fitting on overlapping sales aggregated by retailer and category, so the history is
    scanned only once regardless of `passes`.
    """
    cell_keys = ["provider", "retailer", "category"]
    product_sales = history.groupBy("fiscal_week", "retailer", "category", "upc").agg(
        *(
            _sum_provider_sales(provider, "provider").cast("double").alias(provider)
            for provider in PROVIDERS
        )
    )
    panel_sales = product_sales.unpivot(
        ["retailer", "category", ERP], PANELS, "provider", "panel"
    ).dropna(subset=["panel"])
    has_overlap = (col("panel") > 0) & (col(ERP) > 0)
    cells = panel_sales.groupBy(*cell_keys).agg(
        F.sum("panel").alias("panel_sales"),
        count_if(has_overlap).alias("overlap_count"),
        sum_where(has_overlap, "panel").alias("seen"),
        sum_where(has_overlap, ERP).alias("actual"),
    )
    cells = checkpoint(cells)
    retailer_factors, category_factors = fit_scaling_factors(
        cells.filter("overlap_count > 0").select(*cell_keys, "seen", "actual"),
        row_keys=["provider", "retailer"],
        column_keys=["provider", "category"],
        row_ratio=("actual", "seen * column_factor"),
        column_ratio=("actual", "seen * row_factor"),
        passes=passes,
    )
    with_factors = null_safe_join(
        cells, retailer_factors, ["provider", "retailer"], "left"
    )
    with_factors = null_safe_join(
        with_factors, category_factors, ["provider", "category"], "left"
    )
    factor_expr = "coalesce(row_factor, 1) * coalesce(column_factor, 1)"
    return with_factors.selectExpr(
        *cell_keys,
        "panel_sales",
        "overlap_count",
        f"{factor_expr} AS factor",
        "panel_sales * factor AS calibrated_sales",
    )


def calibrate_panel_to_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each panel's retailer and category coverage factors to all its sales, including competitor brands."""
    return calibrate(read_history(spark, data_dir))
