"""Detect promotion weeks from prices below and volumes above the series median."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    median,
    nanvl,
    rint,
    unix_date,
)

from salesweave.analytics.promotions import SERIES_KEYS
from salesweave.functions.columns import safe_divide
from salesweave.functions.weeks import monday_of
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint_with_metrics

# Feature -> maximum absolute log deviation from the series median. Larger deviations are clipped.
_FEATURE_LIMITS = {"price": 0.4, "volume": 1.2}
# Number of bins on each side of zero for each feature.
_GRID_STEPS = 20


def _build_weekly_features(history: DataFrame) -> DataFrame:
    """Return the label and features per series and week, binned to integers from -_GRID_STEPS to _GRID_STEPS."""
    weekly = history.groupBy(*SERIES_KEYS, monday_of().alias("week")).agg(
        bool_or("promo_flag").alias("known_promo"),
        ln(safe_divide(F.sum("net_sales"), F.sum("units"))).alias("price"),
        log1p(avg("units")).alias("volume"),
    )
    features = {}
    for name, limit in _FEATURE_LIMITS.items():
        deviation = col(name) - median(name).over(Window.partitionBy(*SERIES_KEYS))
        bin_index = coalesce(
            nanvl(rint(deviation * (_GRID_STEPS / limit)), lit(0.0)), lit(0.0)
        )
        features[name] = least(
            greatest(bin_index, lit(-_GRID_STEPS)), lit(_GRID_STEPS)
        ).cast("int")
    return weekly.withColumns(features)


def _fit_logistic(training_data: DataFrame) -> list[float]:
    """Fit an L2-regularised logistic regression and return the intercept and feature weights.

    Spark aggregates the data to counts on the fixed feature grid, at most 41 by 41 rows. The counts are sufficient
    statistics, so Newton's method needs no further pass over the data. They are integers, so the fit is reproducible.
    """
    grid = training_data.groupBy(*_FEATURE_LIMITS).agg(
        count_if("known_promo"), count("known_promo")
    )
    counts = np.array(sorted(grid.collect()), dtype=float).reshape(
        -1, len(_FEATURE_LIMITS) + 2
    )
    design = np.insert(counts[:, :-2] / _GRID_STEPS, 0, 1, axis=1)
    positives = counts[:, -2]
    totals = counts[:, -1]
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (
            design * (totals * probability * (1 - probability))[:, None]
        ) + np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design.T @ (positives - totals * probability) - weights
        )
    return weights.tolist()


def predict_promo_probabilities(history: DataFrame, test_weeks: int = 13) -> DataFrame:
    """Predict the promotion probability per series and week. Labels for the last `test_weeks` are held out."""
    weekly, metrics = checkpoint_with_metrics(
        _build_weekly_features(history), last_day=F.max(unix_date("week"))
    )
    weekly = weekly.withColumn(
        "is_test", unix_date("week") + 7 * test_weeks > lit(metrics["last_day"])
    )
    intercept, *weights = _fit_logistic(weekly.filter("NOT is_test"))
    log_odds = sum(
        (
            col(name) * (weight / _GRID_STEPS)
            for name, weight in zip(_FEATURE_LIMITS, weights)
        ),
        lit(intercept),
    )
    probability = 1 / (1 + exp(-log_odds))
    return weekly.select(
        *SERIES_KEYS,
        "week",
        "known_promo",
        "is_test",
        probability.alias("promo_probability"),
    )


def infer_promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly promotion probabilities for imputing flags that providers omit."""
    return predict_promo_probabilities(read_history(spark, data_dir))
