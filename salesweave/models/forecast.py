"""Forecast weekly units per retailer and product.

Sales for a retailer-product pair are the sum of its time series, one per provider and outlet, which start and end
independently. In log space, each series is its recent baseline plus annual seasonality fitted per category. The
forecast targets a typical week rather than the mean, since promotions and duplicate loads are unpredictable and
the evaluation metric is absolute error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    ln,
    posexplode,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from salesweave.functions.columns import sum_where, sum_columns
from salesweave.functions.weeks import monday_of
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.schema import OUTLET
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint

PAIR_KEYS = ("retailer", "upc")

_SINE, _COSINE = (
    f"{trig_func}(2 * pi() * step * 7 / 365.25D)" for trig_func in ("sin", "cos")
)
# Products of s (the sine), c (the cosine) and y (log units).
_MOMENT_COLUMNS = ("ss", "cc", "sc", "sy", "cy")
_HALF_LIFE_WEEKS = 8
_PROMOTED_WEIGHT = 0.05
# Shrinks a category's seasonal coefficients towards zero when it has only a few weeks of data.
_RIDGE_PENALTY = 5
# A series is active if it had sales in the last N weeks, and in at least two of the last 2N weeks.
_RECENT_SALES_WEEKS = 4


def _compute_series_moments(history: DataFrame) -> DataFrame:
    """Compute each series' recency-weighted means and the centred moments used to fit category seasonality."""
    series_keys = ["provider", "upc", *OUTLET]
    weekly = history.filter("units > 0 AND units < double('inf')").groupBy(
        *series_keys, "step"
    )
    # Average the units so that a week loaded twice is not double-counted. Hash the category, because aggregating
    # a string would force Spark to use a sort-based aggregation.
    weekly = weekly.agg(
        ln(avg("units")).alias("y"),
        bool_or(col("promo_flag").eqNullSafe(True)).alias("promoted"),
        F.max(when(col("category").isNotNull(), xxhash64("category"))).alias(
            "category"
        ),
    )
    weight = f"pow(2, step / {_HALF_LIFE_WEEKS}) * if(promoted, {_PROMOTED_WEIGHT}, 1) AS weight"
    weekly = weekly.selectExpr("*", f"{_SINE} AS s", f"{_COSINE} AS c", weight)
    means = (
        expr(f"try_divide(sum(weight * {name}), sum(weight)) AS {name}")
        for name in "ysc"
    )
    moments = (
        expr(f"regr_sxy({a}, {b}) FILTER (WHERE NOT promoted) AS {a}{b}")
        for a, b in _MOMENT_COLUMNS
    )
    is_active = expr(
        f"max(step) >= -{_RECENT_SALES_WEEKS} AND count_if(step >= -2 * {_RECENT_SALES_WEEKS}) >= 2 AS is_alive"
    )
    return weekly.groupBy(*series_keys).agg(
        F.max("category").alias("category"), is_active, *means, *moments
    )


def _fit_seasonality(series_moments: DataFrame) -> DataFrame:
    """Fit annual sine and cosine coefficients for each category by ridge regression."""
    pooled = (
        series_moments.groupBy("category")
        .agg(*sum_columns(*_MOMENT_COLUMNS))
        .fillna(0, _MOMENT_COLUMNS)
    )
    determinant = f"((ss + {_RIDGE_PENALTY}) * (cc + {_RIDGE_PENALTY}) - sc * sc)"
    return pooled.selectExpr(
        "category",
        f"(sy * (cc + {_RIDGE_PENALTY}) - cy * sc) / {determinant} AS sine",
        f"(cy * (ss + {_RIDGE_PENALTY}) - sy * sc) / {determinant} AS cosine",
    )


def _with_week_offset(history: DataFrame, first_week: Column) -> DataFrame:
    return history.withColumn(
        "step", (datediff(monday_of(), first_week) / 7).cast("int")
    )


def forecast(
    history: DataFrame, first_week: Column, horizon_weeks: int = 8
) -> DataFrame:
    """Return (retailer, upc, week, forecast_units) for `horizon_weeks` weeks starting on the Monday `first_week`.

    Only rows before `first_week` are used for training. Pairs that have stopped selling are omitted.
    """
    series_moments = checkpoint(
        _compute_series_moments(
            _with_week_offset(history, first_week).filter("step < 0")
        )
    )
    future = lookup_join(
        series_moments.filter("is_alive"),
        _fit_seasonality(series_moments),
        ["category"],
    )
    future = future.withColumn(
        "step", explode(sequence(lit(0), lit(horizon_weeks - 1)))
    )
    units = expr(f"exp(y + sine * ({_SINE} - s) + cosine * ({_COSINE} - c))")
    # Round to hide differences in floating-point summation order. Six decimals far exceed the model's accuracy.
    total_units = F.round(F.sum(units), 6).alias("forecast_units")
    return future.groupBy(
        *PAIR_KEYS, date_add(first_week, col("step") * 7).alias("week")
    ).agg(total_units)


def backtest(
    history: DataFrame, test_weeks: int = 8, active_weeks: int = 13
) -> DataFrame:
    """Forecast the last `test_weeks` of history and return the results with actuals and a naive baseline.

    The baseline repeats the last week before the test period. Covers every pair with a row in the `active_weeks`
    before that period.
    """
    last_day = history.agg(F.max(unix_date(monday_of()))).first()[0]
    first_week = date_from_unix_date(lit(last_day).cast("int") - 7 * (test_weeks - 1))
    step = col("step")
    is_recent = col("retail_week_start") >= date_sub(first_week, 7 * active_weeks)
    recent = _with_week_offset(history.filter(is_recent), first_week)
    pairs = recent.groupBy(*PAIR_KEYS).agg(
        array(
            *(sum_where(step == offset, "units") for offset in range(test_weeks))
        ).alias("actuals"),
        sum_where(step == -1, "units").alias("naive_units"),
        (F.min(step) < 0).alias("is_active"),
    )
    actuals = pairs.filter("is_active").select(
        *PAIR_KEYS, posexplode("actuals").alias("step", "actual_units"), "naive_units"
    )
    actuals = actuals.select(
        *PAIR_KEYS,
        date_add(first_week, step * 7).alias("week"),
        "actual_units",
        "naive_units",
    )
    return null_safe_join(
        actuals, forecast(history, first_week, test_weeks), [*PAIR_KEYS, "week"], "left"
    ).fillna({"forecast_units": 0.0})


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the unit forecast on the latest eight weeks for every active retailer-product pair."""
    return backtest(read_history(spark, data_dir))
