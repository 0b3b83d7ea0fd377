"""Recommend products that a retailer does not carry, based on sales at retailers with similar assortments.

MinHash bucketing avoids pairwise comparison. Each retailer is assigned to several peer groups, and the more two
assortments overlap, the more likely the retailers are to share a group. Sales are aggregated per group, and each
retailer is recommended its groups' top products. The cost is linear in the number of listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from salesweave.functions.columns import safe_divide
from salesweave.functions.weeks import monday_of
from salesweave.operators.dedupe import keep_last
from salesweave.operators.joins import Lookup, null_safe_join, lookup_join
from salesweave.operators.ordering import with_running_totals
from salesweave.sources.tables import read_history
from salesweave.storage import checkpoint

RECOMMENDATION_STRATEGIES = (
    "similar_retailers",
    "co_listing_retailer",
    "category_best_sellers",
    "best_sellers",
)

# Number of hashes in each LSH band, one entry per peer group. Wider bands match more similar retailers.
_GROUP_WIDTHS = (1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3)


def _assign_peer_groups(listings: DataFrame) -> DataFrame:
    """Return (retailer, peer_group, width, members) for MinHash peer groups with at least two members."""
    hashes = array(
        *(F.min(xxhash64(lit(seed), "upc")) for seed in range(sum(_GROUP_WIDTHS)))
    )
    bands = [
        f"struct(xxhash64(slice(hashes, {sum(_GROUP_WIDTHS[:i]) + 1}, {width})) AS peer_group, {width} AS width)"
        for i, width in enumerate(_GROUP_WIDTHS)
    ]
    signatures = listings.groupBy("retailer").agg(hashes.alias("hashes"))
    memberships = signatures.selectExpr(
        "retailer", f"inline(array({', '.join(bands)}))"
    )
    group_sizes = (
        memberships.groupBy("peer_group")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return checkpoint(lookup_join(memberships, group_sizes, ["peer_group"], "inner"))


def _score_group_products(group_listings: DataFrame, similarity: Column) -> DataFrame:
    """Score each product in each peer group from the members' listings."""
    stats = group_listings.groupBy(
        "peer_group", similarity.alias("closeness"), "members", "upc"
    )
    stats = stats.agg(
        F.count("*").alias("peer_count"),
        F.round(avg("weekly_sales"), 4).alias("peer_weekly_sales"),
    )
    score = expr("closeness * peer_weekly_sales * peer_count / (members + 1)").alias(
        "score"
    )
    return stats.select("peer_group", "upc", score, "peer_count", "peer_weekly_sales")


def _build_fallbacks(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (retailer, peer_group, tier) and scored products for the three fallback RECOMMENDATION_STRATEGIES.

    A retailer's co-listing peer has the largest assortment among the others that carry its rarest shared product.
    """
    main_category = max_by("category", struct("weekly_sales", "upc")).alias("main")
    assortments = listings.groupBy("retailer").agg(
        F.count("*").alias("range"), main_category
    )
    carriers = lookup_join(listings, assortments, ["retailer"]).selectExpr(
        "upc", "struct(range, retailer) AS carrier"
    )
    largest_carriers = carriers.groupBy("upc").agg(
        F.max("carrier").alias("widest"), F.count("*").alias("carriers")
    )
    co_listings = checkpoint(
        lookup_join(carriers, largest_carriers, ["upc"]).filter("carrier != widest")
    )
    pairs = co_listings.selectExpr(
        "carriers", "stack(2, carrier, widest, widest, carrier) AS (own, peer)"
    )
    peers = pairs.groupBy("own.retailer").agg(
        expr("max(struct(-carriers, peer)).peer.retailer AS peer")
    )

    def build_group_ids(peer_col: str, category_col: str) -> Column:
        return array(
            *(
                xxhash64(lit(strategy), key)
                for strategy, key in zip(
                    RECOMMENDATION_STRATEGIES[1:], (peer_col, category_col, lit(0))
                )
            )
        )

    memberships = null_safe_join(assortments, peers, ["retailer"], "left").select(
        "retailer", posexplode(build_group_ids("peer", "main"))
    )
    group_listings = listings.withColumn(
        "peer_group", explode(build_group_ids("retailer", "category"))
    )
    group_sizes = group_listings.groupBy("peer_group").agg(
        count_distinct("retailer").alias("members")
    )
    scored = _score_group_products(
        lookup_join(group_listings, group_sizes, ["peer_group"]),
        lit(max(_GROUP_WIDTHS) ** -2),
    )
    return (
        memberships.selectExpr("retailer", "col AS peer_group", "pos + 1 AS tier"),
        scored,
    )


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Recommend up to `count` products per retailer, ranked by `score`, the expected weekly sales if listed.

    The score is the average weekly sales among peers that carry the product, times the share of peers that do,
    discounted for small or low-similarity groups. Each product takes its highest score across groups. `basis` is
    the first of RECOMMENDATION_STRATEGIES that yields candidates, so a retailer gets no recommendations only if it
    already carries every product.
    """
    weekly_sales = safe_divide(F.sum("net_sales"), count_distinct(monday_of())).alias(
        "weekly_sales"
    )
    listings = history.filter("units > 0").groupBy("retailer", "upc")
    listings = listings.agg(weekly_sales, F.max("category").alias("category"))
    listings = checkpoint(
        with_running_totals(listings, ["upc"], ["retailer"], number=lit(1))
    )
    peer_groups = _assign_peer_groups(listings)
    similarity = F.pow(col("width") / max(_GROUP_WIDTHS), 2)
    fallbacks, scored = _build_fallbacks(listings)
    scored = scored.union(
        _score_group_products(
            lookup_join(listings, peer_groups, ["retailer"], "inner"), similarity
        )
    )
    ranked = with_running_totals(
        scored, [desc("score"), "upc"], ["peer_group"], place=lit(1)
    )
    memberships = Lookup.of(
        fallbacks.union(peer_groups.select("retailer", "peer_group", lit(0))),
        ["retailer"],
    )

    # If a retailer already carries N products, a group's top `count` new products rank within its top `count` + N.
    candidate_ranks = memberships.rows.withColumn(
        "place", expr(f"explode(sequence(1L, {count}))")
    )
    candidate_ranks = candidate_ranks.union(
        memberships.join(listings).select(
            *memberships.rows.columns, col("number") + count
        )
    )
    candidates = lookup_join(candidate_ranks, ranked, ["peer_group", "place"], "inner")
    candidates = null_safe_join(
        candidates, listings.select("retailer", "upc"), ["retailer", "upc"], "left_anti"
    )
    metric_cols = ["score", "peer_count", "peer_weekly_sales"]
    deduped = keep_last(
        candidates.drop("peer_group", "place"),
        ["retailer", "upc"],
        [-col("tier"), *metric_cols],
    )
    rank_window = Window.partitionBy("retailer").orderBy("tier", desc("score"), "upc")
    top_n = deduped.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= count
    )
    top_n = top_n.withColumn("first_tier", first("tier").over(rank_window)).filter(
        "tier = first_tier"
    )
    return top_n.select(
        "retailer",
        "rank",
        "upc",
        *metric_cols,
        lit(list(RECOMMENDATION_STRATEGIES))[col("tier")].alias("basis"),
    )


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten products per retailer that it does not carry but that its peers sell well."""
    return recommend(read_history(spark, data_dir))
