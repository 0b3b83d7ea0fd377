"""Cluster retailers by the category mix of their sales, using MLlib's k-means on sparse vectors."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from salesweave.functions.columns import sum_columns
from salesweave.operators.joins import lookup_join
from salesweave.operators.ordering import with_running_totals
from salesweave.session import run_concurrently
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint, checkpoint_with_metrics, empty_table

_RESULT_SCHEMA = (
    "retailer string, net_sales double, segment_id int, squared_distance double"
)
_ENTRIES_PER_TASK = 1_000_000
# Decimal sums do not depend on summation order, so results are exactly reproducible.
_EXACT_DECIMAL_TYPE = "decimal(28,18)"


def compute_category_shares(history: DataFrame) -> DataFrame:
    """Return (retailer, net_sales, slot, share): each category's share of a retailer's sales, indexed by `slot`."""
    sales = (
        history.dropna(subset=["category"])
        .groupBy("retailer", "category")
        .agg(F.sum("net_sales").alias("sold"))
    )
    sales = checkpoint(sales.filter("sold > 0"))
    category_indices = with_running_totals(
        sales.select("category").distinct(), ["category"], slot=lit(1)
    )
    totals = sales.groupBy("retailer").agg(
        F.sum("sold").cast("double").alias("net_sales")
    )
    # Round to twelve decimals so that identical category mixes compare equal regardless of total sales.
    return lookup_join(
        lookup_join(sales, category_indices, ["category"]), totals, ["retailer"]
    ).selectExpr(
        "retailer",
        "net_sales",
        "int(slot - 1) AS slot",
        "round(double(sold) / net_sales, 12) AS share",
    )


def build_sparse_features(shares: DataFrame, num_categories: int) -> DataFrame:
    """Return (retailer, features). The sparse vectors are parsed from JSON because no SQL function builds them."""
    mixes = shares.groupBy("retailer").agg(
        sort_array(collect_list(struct("slot", "share"))).alias("mix")
    )
    vector = expr(
        f"struct(struct(0 AS type, {num_categories} AS size, mix.slot AS indices, mix.share AS values) AS v)"
    )
    parsed = from_json(to_json(vector), StructType().add("v", VectorUDT()))
    return mixes.select("retailer", parsed["v"].alias("features"))


def _assign_segments(
    features: DataFrame, num_segments: int, num_restarts: int
) -> DataFrame:
    """Return (retailer, segment_id) from the best of several seeded fits, as one may reach a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, tol=1e-6, maxIter=100
        ).fit(features)

    models = run_concurrently(
        features.sparkSession, *(partial(fit, seed) for seed in range(num_restarts))
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    centroids = [
        centroid.round(12).tolist() for centroid in best_model.clusterCenters()
    ]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    return best_model.transform(features).select(
        "retailer", segment_ids[col("prediction")].alias("segment_id")
    )


def segment_retailers(
    history: DataFrame, num_segments: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Return each retailer's segment and the squared distance from its category mix to the segment centroid."""
    shares, metrics = checkpoint_with_metrics(
        compute_category_shares(history), entries=count("*"), last_slot=F.max("slot")
    )
    if not metrics["entries"]:
        return empty_table(history.sparkSession, _RESULT_SCHEMA)
    # Seeded initialisation depends on partitioning and row order, so fix both for reproducibility.
    repartitioned = shares.repartition(
        metrics["entries"] // _ENTRIES_PER_TASK + 2, "retailer"
    )
    features = checkpoint(
        build_sparse_features(
            repartitioned, metrics["last_slot"] + 1
        ).sortWithinPartitions("retailer")
    )
    assignments = checkpoint(_assign_segments(features, num_segments, num_restarts))
    shares = lookup_join(shares, assignments, ["retailer"])

    # A fit may stop just short of convergence, so measure distances to the segments' actual means.
    means = (
        shares.withColumn("share", col("share").cast(_EXACT_DECIMAL_TYPE))
        .groupBy("segment_id", "slot")
        .agg(*sum_columns("share"))
    )
    means = lookup_join(
        means, assignments.groupBy("segment_id").count(), ["segment_id"]
    )
    means = checkpoint(
        means.selectExpr("segment_id", "slot", "double(share) / count AS mean")
    )
    # Start from the centroid's squared norm, then correct for the categories that the retailer sells.
    squared_mean = F.pow("mean", 2).cast(_EXACT_DECIMAL_TYPE)
    squared_diff = F.pow(col("share") - col("mean"), 2).cast(_EXACT_DECIMAL_TYPE)
    retailers = lookup_join(shares, means, ["segment_id", "slot"]).groupBy(
        "retailer", "net_sales", "segment_id"
    )
    corrections = retailers.agg(F.sum(squared_diff - squared_mean).alias("correction"))
    squared_norms = means.groupBy("segment_id").agg(F.sum(squared_mean).alias("empty"))
    return lookup_join(corrections, squared_norms, ["segment_id"]).select(
        "retailer",
        "net_sales",
        "segment_id",
        expr("double(empty + correction) AS squared_distance"),
    )


def retailer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into five segments by category mix."""
    return segment_retailers(read_history(spark, data_dir))
