"""Market share reports: fiscal period summaries, the share cube, trends and market concentration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from salesweave.functions.columns import as_double, safe_divide, sum_columns
from salesweave.functions.weeks import monday_of, week_number
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.metrics import sum_sales, with_brand_share, with_unit_price
from salesweave.sinks.partitioned import publish
from salesweave.sources.tables import read_history, read_table
from salesweave.storage import checkpoint, new_scratch_path

FISCAL_PERIOD_COLUMNS = ("fiscal_year", "fiscal_quarter", "fiscal_period")


def with_fiscal_period(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the fiscal period columns for each row's date, or nulls for dates outside the calendar.

    The calendar is exploded to one row per day, which turns a range join into an equi-join.
    """
    day = explode(sequence("start_date", "end_date")).alias("retail_week_start")
    return lookup_join(
        df,
        calendar.filter("start_date <= end_date").select(day, *FISCAL_PERIOD_COLUMNS),
        ["retail_week_start"],
    )


def summarize_fiscal_periods(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute sales, channel share and fiscal year-to-date sales per fiscal period, channel and brand."""
    brand_sales = sum_sales(
        with_fiscal_period(history, calendar),
        [*FISCAL_PERIOD_COLUMNS, "channel", "brand"],
    )
    ytd_window = Window.partitionBy("fiscal_year", "channel", "brand").orderBy(
        "fiscal_period"
    )
    ytd_sales = F.sum("net_sales").over(ytd_window)
    shares = with_brand_share(brand_sales, [*FISCAL_PERIOD_COLUMNS, "channel"]).drop(
        "bucket_total_sales"
    )
    return shares.withColumn(
        "year_to_date_sales", when(col("fiscal_year").isNotNull(), ytd_sales)
    )


def fiscal_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand sales, share and year-to-date sales using the fiscal calendar table."""
    return summarize_fiscal_periods(
        read_history(spark, data_dir), read_table(spark, data_dir, "fiscal_calendar")
    )


def build_share_cube(history: DataFrame) -> DataFrame:
    """Cube each provider's weekly brand share over channel and region; `level` identifies the grouping set."""
    week_keys = ["provider", "fiscal_week"]
    # Pre-aggregate to the finest grain so the 4x row expansion is not applied to raw rows.
    brand_sales = sum_sales(history, [*week_keys, "channel", "region", "brand"])
    stacked = brand_sales.selectExpr(
        *week_keys,
        """stack(4, 'channel_region', channel, region, 'channel', channel, null, 'region', null, region,
                    'total', null, null) AS (level, channel, region)""",
        "brand",
        "units",
        "net_sales",
    )
    bucket_keys = [*week_keys, "level", "channel", "region"]
    return with_brand_share(
        with_unit_price(sum_sales(stacked, [*bucket_keys, "brand"])), bucket_keys
    )


def brand_share_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of brand shares at four aggregation levels, partitioned by week."""
    return publish(
        build_share_cube(read_history(spark, data_dir)),
        new_scratch_path(spark, "brand-share-cube"),
    )


def _sales_weeks_ago(keys: Sequence[str], weeks: int) -> Column:
    """Return a series' sales exactly `weeks` calendar weeks earlier, or null if that week has no rows."""
    return F.sum("net_sales").over(
        Window.partitionBy(*keys).orderBy("week_number").rangeBetween(-weeks, -weeks)
    )


def _aggregate_weekly_sales(
    df: DataFrame, keys: Sequence[str], week: Column
) -> DataFrame:
    return (
        df.groupBy(*keys, week.alias("week"))
        .agg(*sum_columns("net_sales"))
        .withColumn("week_number", week_number())
    )


def compute_share_change(history: DataFrame) -> DataFrame:
    """Compute each brand's weekly share of its channel and category, along with its share 1 and 52 weeks earlier."""
    market_keys = ["channel", "category"]
    lags = {"market_share": 0, "prior_week_share": 1, "prior_year_share": 52}
    brand_sales = _aggregate_weekly_sales(history, [*market_keys, "brand"], monday_of())
    market_sales = _aggregate_weekly_sales(brand_sales, market_keys, col("week"))
    brand_lagged = brand_sales.withColumns(
        {
            f"own_{lag}": _sales_weeks_ago([*market_keys, "brand"], lag)
            for lag in lags.values()
        }
    )
    market_lagged = market_sales.select(
        *market_keys,
        "week",
        *(_sales_weeks_ago(market_keys, n).alias(f"all_{n}") for n in lags.values()),
    )
    return null_safe_join(brand_lagged, market_lagged, [*market_keys, "week"]).select(
        "week",
        *market_keys,
        "brand",
        as_double("net_sales"),
        *(
            safe_divide(coalesce(f"own_{lag}", lit(0)), f"all_{lag}").alias(name)
            for name, lag in lags.items()
        ),
        safe_divide("net_sales", "own_52").alias("year_sales_ratio"),
    )


def brand_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's weekly category share week over week and year over year."""
    return compute_share_change(read_history(spark, data_dir))


def _compute_trailing_sales(
    weekly: DataFrame, keys: Sequence[str], window_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute trailing sales per series and week for each entry in `window_sizes` (column name -> calendar weeks)."""
    series_window = Window.partitionBy(*keys).orderBy("week_number")
    sales = F.sum("net_sales")

    def sum_trailing(weeks: int) -> Column:
        if not isinstance(weekly.schema["net_sales"].dataType, DecimalType):
            return sales.over(series_window.rangeBetween(1 - weeks, 0))
        # Decimal subtraction is exact, so subtract two running totals: O(1) per row regardless of window size.
        return sales.over(series_window) - zeroifnull(
            sales.over(series_window.rangeBetween(Window.unboundedPreceding, -weeks))
        )

    return weekly.select(
        *keys,
        "week",
        *(
            sum_trailing(weeks).cast("double").alias(name)
            for name, weeks in window_sizes.items()
        ),
    )


def compute_rolling_share(
    history: DataFrame, window_sizes: Sequence[int] = (4, 13, 52)
) -> DataFrame:
    """Compute rolling sales and share per retailer, brand and week for each of `window_sizes`, in calendar weeks."""
    brand_sales = _aggregate_weekly_sales(history, ["retailer", "brand"], monday_of())
    retailer_sales = _aggregate_weekly_sales(brand_sales, ["retailer"], col("week"))
    brand_trailing = _compute_trailing_sales(
        brand_sales, ["retailer", "brand"], {f"sales_{n}w": n for n in window_sizes}
    )
    retailer_trailing = _compute_trailing_sales(
        retailer_sales, ["retailer"], {f"all_{n}": n for n in window_sizes}
    )
    shares = (
        safe_divide(f"sales_{n}w", f"all_{n}").alias(f"share_{n}w")
        for n in window_sizes
    )
    return null_safe_join(
        brand_trailing, retailer_trailing, ["retailer", "week"]
    ).select(*brand_trailing.columns, *shares)


def rolling_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand sales and share at each retailer over the trailing 4, 13 and 52 weeks."""
    return compute_rolling_share(read_history(spark, data_dir))


def compute_market_concentration(history: DataFrame) -> DataFrame:
    """Compute the leading brand, top-three share and Herfindahl index for each weekly market bucket with sales."""
    bucket_keys = ["fiscal_week", "retailer", "channel", "region"]
    brand_sales = checkpoint(
        history.groupBy(*bucket_keys, "brand")
        .agg(*sum_columns("net_sales"))
        .filter("net_sales > 0")
    )
    totals = brand_sales.groupBy(*bucket_keys).agg(
        F.sum("net_sales").cast("double").alias("total"),
        count("*").alias("brand_count"),
        F.sum(F.pow("net_sales", 2)).alias("squares"),
    )
    # Filtering on the rank lets each task prune to its local top three before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(
            desc("net_sales"), asc_nulls_last("brand")
        )
    )
    top_brands = (
        brand_sales.withColumn("place", rank)
        .filter("place <= 3")
        .groupBy(*bucket_keys)
        .agg(
            min_by("brand", "place").alias("leader_brand"),
            F.max("net_sales").alias("best"),
            *sum_columns("net_sales"),
        )
    )
    return null_safe_join(totals, top_brands, bucket_keys).select(
        *bucket_keys,
        col("total").alias("bucket_total_sales"),
        "brand_count",
        "leader_brand",
        safe_divide("best", "total").alias("leader_share"),
        safe_divide("net_sales", "total").alias("top3_share"),
        safe_divide("squares", F.pow("total", 2)).alias("hhi"),
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading brand and brand share concentration for each weekly market bucket."""
    return compute_market_concentration(read_history(spark, data_dir))
