"""Retail account reports: ownership hierarchy and assortment similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from salesweave.functions.parsing import clean_text
from salesweave.operators.enrich import clean_master
from salesweave.operators.graphs import resolve_hierarchy
from salesweave.operators.joins import null_safe_join
from salesweave.operators.similarity import find_similar_sets
from salesweave.schema import CUSTOMER
from salesweave.sources.tables import read_history, read_table


def compute_ownership_rollup(
    history: DataFrame, customer_master: DataFrame
) -> DataFrame:
    """Return the root owner, hierarchy depth, own sales and subtree sales of each account in the master.

    An account is a root if its parent is null, unknown or itself. Accounts in a cycle have no root.
    """
    cleaned_master = clean_master(customer_master, CUSTOMER).dropna(subset=["retailer"])
    accounts = cleaned_master.groupBy("retailer").agg(
        min_by(clean_text("parent_customer"), "row_id").alias("parent")
    )
    known_parents = accounts.selectExpr("retailer AS parent", "true AS parent_is_known")
    sales = history.groupBy("retailer").agg(
        F.sum("net_sales").cast("double").alias("sales")
    )
    nodes = null_safe_join(
        null_safe_join(accounts, known_parents, ["parent"], "left"),
        sales,
        ["retailer"],
        "left",
    ).selectExpr(
        "retailer AS node",
        "if(parent_is_known AND parent != retailer, parent, null) AS parent",
        "coalesce(sales, 0) AS amount",
    )
    return resolve_hierarchy(nodes).selectExpr(
        "node AS retailer",
        "root AS top_owner",
        "depth",
        "amount AS own_sales",
        "subtree_amount AS tree_sales",
    )


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retailer's root owner and roll sales up the ownership hierarchy."""
    return compute_ownership_rollup(
        read_history(spark, data_dir), read_table(spark, data_dir, "customer_master")
    )


def find_peer_retailers(
    history: DataFrame, min_similarity: float = 0.5, min_products: int = 3
) -> DataFrame:
    """Return all retailer pairs whose product sets have a Jaccard similarity of at least `min_similarity`."""
    pairs = find_similar_sets(
        history.filter("units > 0").select("retailer", "upc"),
        min_similarity,
        min_products,
    )
    return pairs.toDF("retailer_a", "retailer_b", "shared_products", "similarity")


def similar_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of retailers with similar assortments for peer benchmarking."""
    return find_peer_retailers(read_history(spark, data_dir))
