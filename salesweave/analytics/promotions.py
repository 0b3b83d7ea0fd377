"""Promotion reports: lift, episodes and cannibalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from salesweave.analytics.shelf_tiles import TILE_RESULT_SCHEMA, compare_tile
from salesweave.functions.columns import safe_divide, sum_columns
from salesweave.functions.weeks import monday_of, week_number
from salesweave.operators.joins import lookup_join
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint

SERIES_KEYS = ("provider", "retailer", "upc")
SHELF_KEYS = ("provider", "retailer", "category")


def _any_promoted() -> Column:
    return bool_or(col("promo_flag").eqNullSafe(True)).alias("promoted")


def _aggregate_weekly_series(history: DataFrame) -> DataFrame:
    weekly = history.groupBy(*SERIES_KEYS, monday_of().alias("week"))
    weekly = weekly.agg(
        *sum_columns("units"),
        F.sum("net_sales").cast("double").alias("net_sales"),
        _any_promoted(),
    )
    return weekly.withColumn("number", week_number())


def lift(
    history: DataFrame, lookback_weeks: int = 8, min_base_weeks: int = 3
) -> DataFrame:
    """Compare each promo week's units and price with the series' non-promo baseline over the prior `lookback_weeks`."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("number")
        .rangeBetween(-lookback_weeks, -1)
    )
    is_non_promo = ~col("promoted")
    with_baseline = _aggregate_weekly_series(history).withColumns(
        {
            "base_weeks": count_if(is_non_promo).over(lookback_window).cast("int"),
            "base_units": F.sum(when(is_non_promo, col("units"))).over(lookback_window),
            "base_sales": F.sum(when(is_non_promo, col("net_sales"))).over(
                lookback_window
            ),
        }
    )
    base_units = when(col("base_weeks") >= min_base_weeks, col("base_units"))
    baseline = safe_divide(base_units, "base_weeks")
    return with_baseline.filter("promoted").select(
        *SERIES_KEYS,
        "week",
        "units",
        "net_sales",
        "base_weeks",
        baseline.alias("baseline_units"),
        safe_divide("units", baseline).alias("lift"),
        when(
            base_units > 0,
            safe_divide(safe_divide("net_sales", "units") * base_units, "base_sales"),
        ).alias("price_ratio"),
    )


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lift and discount of each promo week relative to the product's recent non-promo weeks."""
    return lift(read_history(spark, data_dir))


def find_promo_episodes(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive promo weeks in a series, with units for the week before and after."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("number")
    adjacent_units = {
        name: F.sum("units").over(series_window.rangeBetween(n, n))
        for name, n in (("before", -1), ("after", 1))
    }
    promo_weeks = (
        _aggregate_weekly_series(history).withColumns(adjacent_units).filter("promoted")
    )
    # Gaps and islands: week number minus row number is constant within a run of consecutive weeks.
    episodes = promo_weeks.withColumn(
        "run", col("number") - row_number().over(series_window)
    ).groupBy(*SERIES_KEYS, "run")
    return episodes.agg(
        F.min("week").alias("start_week"),
        F.max("week").alias("end_week"),
        count("*").cast("int").alias("week_count"),
        *sum_columns("units", "net_sales"),
        min_by("before", "week").alias("units_before"),
        max_by("after", "week").alias("units_after"),
    ).drop("run")


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group weekly promotion flags into promotion episodes with their duration and volume."""
    return find_promo_episodes(read_history(spark, data_dir))


def compute_cannibalization(
    history: DataFrame, min_weeks: int = 3, tile_size: int = 256
) -> DataFrame:
    """Measure cannibalization for each ordered (promoted, affected) product pair in a category.

    The affected product's units in exposed weeks (only the other product is promoted) are compared with baseline
    weeks (neither is promoted). A shelf (provider, retailer, category) needs at least `min_weeks` of each for a pair.

    To avoid a self-join on weekly rows, each product's weeks are collected into one row, and products with too few
    weeks for either role are dropped. Each shelf is then split into tiles of about `tile_size` by `tile_size`
    products. A tile is processed within one task using matrix multiplication and emits only qualifying pairs.
    """
    weekly = history.dropna(subset=["category"]).groupBy(
        *SHELF_KEYS, "upc", "fiscal_week"
    )
    weekly = weekly.agg(*sum_columns("units"), _any_promoted())
    non_promo_weeks = count_if(~col("promoted"))
    products = weekly.groupBy(*SHELF_KEYS, "upc").agg(
        collect_list(struct("fiscal_week", "units", "promoted")).alias("weeks"),
        (least(count_if("promoted"), non_promo_weeks) >= min_weeks).alias("can_draw"),
        (non_promo_weeks >= 2 * min_weeks).alias("can_suffer"),
    )
    products = checkpoint(products.filter("can_draw OR can_suffer"))
    shelf_sizes = products.groupBy(*SHELF_KEYS).count().filter("count > 1")
    band_counts = shelf_sizes.select(
        *SHELF_KEYS, ceil(col("count") / tile_size).alias("bands")
    )
    banded = lookup_join(products, band_counts, SHELF_KEYS, "inner").selectExpr(
        "*",
        "pmod(xxhash64(upc), bands) AS own_band",
        "explode(sequence(0, bands - 1)) AS other_band",
    )
    tile_assignments = banded.selectExpr(
        *SHELF_KEYS,
        "upc",
        "weeks",
        """stack(2, true, can_draw, own_band, other_band, false, can_suffer, other_band, own_band)
           AS (draws, fits_role, tile_row, tile_column)""",
    )
    tiles = tile_assignments.filter("fits_role").groupBy(
        *SHELF_KEYS, "tile_row", "tile_column"
    )
    pairs = tiles.applyInArrow(
        lambda tile: compare_tile(tile, min_weeks), TILE_RESULT_SCHEMA
    )
    totals = pairs.groupBy("category", "promoted_upc", "affected_upc").agg(
        count("*").alias("shelf_count"),
        *sum_columns("exposed_weeks", "exposed_units", "expected_units"),
    )
    return totals.withColumn(
        "volume_ratio", safe_divide("exposed_units", "expected_units")
    )


def promo_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's non-promo volume with and without a promotion on another product in its category."""
    return compute_cannibalization(read_history(spark, data_dir))
