"""Estimate the price elasticity of demand for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, ln, regr_sxx, regr_sxy, regr_syy

from salesweave.functions.columns import sum_columns
from salesweave.quality.plausibility import drop_price_outliers
from salesweave.schema import OUTLET
from salesweave.sources.tables import read_history


def estimate_elasticities(
    history: DataFrame, min_observations: int = 30, min_variation: float = 0.001
) -> DataFrame:
    """Regress log units on log price per product, with a fixed effect per (provider, outlet, promotion flag).

    The fit needs only each group's centred sums of squares, which Spark merges across tasks in a numerically stable way.
    """
    log_price = ln("unit_price")
    log_units = ln("units")
    groups = drop_price_outliers(history).groupBy(
        "upc", "provider", *OUTLET, "promo_flag"
    )
    groups = groups.agg(
        count("*").alias("observations"),
        regr_sxx(log_units, log_price).alias("sxx"),
        regr_sxy(log_units, log_price).alias("sxy"),
        regr_syy(log_units, log_price).alias("syy"),
    )
    products = groups.groupBy("upc").agg(
        count("*").alias("cell_count"),
        *sum_columns("observations", "sxx", "sxy", "syy"),
    )
    return products.filter(
        (col("observations") >= min_observations) & (col("sxx") > min_variation)
    ).selectExpr(
        "upc",
        "observations",
        "cell_count",
        "if(abs(sxy) < 1e-9, 0, sxy / sxx) AS elasticity",
        "if(abs(sxy) < 1e-9, 0, sxy * sxy / (sxx * syy)) AS r_squared",
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity, controlling for retailer, provider and promotions."""
    return estimate_elasticities(read_history(spark, data_dir))
