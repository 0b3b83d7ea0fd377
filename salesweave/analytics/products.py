"""Product reports: best sellers, ABC classification, launch cohorts and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from salesweave.functions.columns import as_double, safe_divide, sum_columns
from salesweave.functions.parsing import clean_text
from salesweave.functions.weeks import monday_of
from salesweave.operators.enrich import clean_master
from salesweave.operators.graphs import connected_components
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.ordering import with_running_totals
from salesweave.schema import PRODUCT
from salesweave.sources.tables import read_history, read_table
from salesweave.storage import checkpoint, checkpoint_with_metrics


def best_sellers(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by sales per week, region and category, with their share of the group's sales."""
    group_keys = ["fiscal_week", "region", "category"]
    product_sales = history.groupBy(*group_keys, "upc").agg(
        *sum_columns("units", "net_sales")
    )
    # Rank in a dedicated window so each task can prune to its local top N before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("net_sales"), "upc")
    )
    top_ranked = product_sales.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    totals = history.groupBy(*group_keys).agg(F.sum("net_sales").alias("total"))
    share = safe_divide("net_sales", "total").alias("category_share")
    return null_safe_join(top_ranked, totals, group_keys).select(
        *group_keys, "sales_rank", "upc", "units", as_double("net_sales"), share
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products per category, region and week."""
    return best_sellers(read_history(spark, data_dir))


def assign_abc_classes(
    history: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by sales and assign ABC classes.

    A product is class A if higher-ranked products total less than `a_percent` of sales, class B if they total less
    than `b_percent`, and class C otherwise.
    """
    product_sales, metrics = checkpoint_with_metrics(
        history.groupBy("upc").agg(*sum_columns("net_sales")), total=F.sum("net_sales")
    )
    sales = col("net_sales")
    total = lit(metrics["total"])
    ranked = with_running_totals(
        product_sales, [sales.desc(), "upc"], sales_rank=lit(1), sales_so_far=sales
    )
    preceding_sales_x100 = (col("sales_so_far") - sales) * 100
    abc_class = (
        when(preceding_sales_x100 < total * a_percent, "A")
        .when(preceding_sales_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "upc",
        as_double("net_sales"),
        "sales_rank",
        safe_divide("sales_so_far", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative share of sales for assortment planning."""
    return assign_abc_classes(read_history(spark, data_dir))


def build_launch_cohorts(history: DataFrame, burn_in_weeks: int = 13) -> DataFrame:
    """Aggregate active product counts, listings and sales by launch quarter and weeks since launch.

    Products first seen in the initial `burn_in_weeks` are excluded because their launch may predate the history.
    """
    weekly = history.filter("units > 0").groupBy("upc", monday_of().alias("week"))
    weekly = weekly.agg(
        count_distinct("retailer").alias("listings"), *sum_columns("net_sales")
    )
    with_launch = weekly.withColumn(
        "launch", F.min("week").over(Window.partitionBy("upc"))
    )
    with_launch, metrics = checkpoint_with_metrics(
        with_launch, first_day=F.min(unix_date("week"))
    )
    new_products = with_launch.filter(
        unix_date("launch") >= lit(metrics["first_day"]) + 7 * burn_in_weeks
    )
    cohort_weeks = new_products.groupBy(
        trunc("launch", "quarter").alias("cohort"),
        (datediff("week", "launch") / 7).cast("int").alias("age_weeks"),
    ).agg(count("*").alias("selling_products"), *sum_columns("listings", "net_sales"))
    # Every product sells in its launch week, so the cohort size equals its maximum weekly product count.
    cohort_size = (
        F.max("selling_products")
        .over(Window.partitionBy("cohort"))
        .alias("cohort_size")
    )
    return cohort_weeks.select(
        "cohort",
        "age_weeks",
        cohort_size,
        "selling_products",
        "listings",
        as_double("net_sales"),
    )


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retailer distribution and sales of new products from their first sale, by launch quarter."""
    return build_launch_cohorts(read_history(spark, data_dir))


def resolve_product_identities(
    history: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Group UPCs transitively linked by shared GTINs, and return each UPC with its group's ID, size and sales."""
    master_codes = clean_master(product_master, PRODUCT).filter("upc IS NOT NULL")
    master_codes = master_codes.select("upc", clean_text("gtin").alias("gtin"))
    combined = history.select("upc", "gtin", "net_sales").unionByName(
        master_codes, allowMissingColumns=True
    )
    code_sales = checkpoint(
        combined.groupBy("upc", "gtin").agg(*sum_columns("net_sales"))
    )

    # Link each UPC to one hub UPC per GTIN, which connects the group without generating all pairwise edges.
    with_gtin = code_sales.dropna(subset=["gtin"])
    hubs = (
        with_gtin.groupBy("gtin")
        .agg(F.min("upc").alias("hub"), count("*").alias("products"))
        .filter("products > 1")
    )
    edges = lookup_join(with_gtin, hubs, ["gtin"], "inner").selectExpr(
        "hub AS a", "upc AS b"
    )
    components = connected_components(edges)

    products = null_safe_join(
        code_sales.groupBy("upc").agg(*sum_columns("net_sales")),
        components.toDF("upc", "line"),
        ["upc"],
        "left",
    )
    products = checkpoint(products.withColumn("line", coalesce("line", "upc")))
    group_totals = products.groupBy("line").agg(
        F.min("upc").alias("group_upc"),
        count("*").alias("group_size"),
        coalesce(F.sum("net_sales").cast("double"), lit(0.0)).alias("group_sales"),
    )
    return lookup_join(products, group_totals, ["line"]).select(
        "upc", "group_upc", "group_size", "group_sales"
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link UPCs through shared case GTINs so that a repackaged product's sales roll up to one product line."""
    return resolve_product_identities(
        read_history(spark, data_dir), read_table(spark, data_dir, "product_master")
    )
