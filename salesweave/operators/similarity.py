"""Exact set similarity join that avoids an all-pairs comparison.

Sets are represented as (owner, item) rows throughout, so no set has to fit in a single row or task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from salesweave.functions.fingerprints import content_fingerprint, row_digest
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.ordering import with_running_totals
from salesweave.storage import checkpoint

# Fan-out joins salt each key into buckets of about this many owners.
_OWNERS_PER_SHARE = 1000


def _group_identical_sets(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size`, plus the representative (`leader`) and count (`twins`) of that set's owners."""
    sets = owner_items.withColumn("digest", row_digest("item")).groupBy("owner")
    sets = sets.agg(
        count("*").alias("size"), content_fingerprint("digest").alias("content")
    )
    sets = sets.filter(col("size") >= min_size)
    representatives = sets.groupBy("content").agg(
        F.min("owner").alias("leader"), count("*").alias("twins")
    )
    return checkpoint(
        null_safe_join(sets, representatives, ["content"]).drop("content")
    )


def _join_salted_by_frequency(
    left: DataFrame, right: DataFrame, key: str, owner_col: str, frequency_col: str
) -> DataFrame:
    """Join on `key`, salting `left` and replicating `right`. Both need `frequency_col`, the owner count per key."""
    num_salts = f"ceil({frequency_col} / {_OWNERS_PER_SHARE})"
    left = left.withColumn("share", expr(f"pmod(xxhash64({owner_col}), {num_salts})"))
    right = right.withColumn(
        "share", expr(f"explode(sequence(0, {num_salts} - 1))")
    ).drop(frequency_col)
    return null_safe_join(left, right, [key, "share"]).drop("share")


def _candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidates by prefix filtering: with items sorted rarest first, similar sets must share a prefix item.

    Frequent items sort last, so they are rarely joined on. All bounds are cross-multiplied to use integer arithmetic.
    """
    p, q = threshold.numerator, threshold.denominator
    with_frequency = lookup_join(
        items, items.groupBy("item").agg(count("*").alias("holders")), ["item"]
    )
    ranked = with_running_totals(
        with_frequency, ["holders", "item"], ["owner"], position=lit(1)
    ).filter("holders > 1")
    ranked = ranked.selectExpr(
        "item", "holders", "struct(size, owner) AS set", "size - position + 1 AS rest"
    )
    small_prefixes = ranked.filter(f"rest * {p + q} >= set.size * {2 * p}").toDF(
        "item", "holders", "small", "small_rest"
    )
    large_prefixes = ranked.filter(f"rest * {q} >= set.size * {p}").toDF(
        "item", "holders", "large", "large_rest"
    )
    positional_filter = (
        f"least(small_rest, large_rest) * {p + q} >= (small.size + large.size) * {p}"
    )
    prefix_matches = _join_salted_by_frequency(
        small_prefixes, large_prefixes, "item", "small.owner", "holders"
    )
    return (
        prefix_matches.filter(f"small < large AND {positional_filter}")
        .selectExpr(
            "small.owner AS first",
            "large.owner AS second",
            "small.size + large.size AS sizes",
        )
        .distinct()
    )


def find_similar_sets(
    owner_items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return (owner_a, owner_b, shared, similarity) for all pairs with Jaccard similarity >= `threshold`.

    Takes (owner, item) rows. Identical sets are deduplicated to one representative for comparison, then expanded
    back to all of their owners in the result.
    """
    bound = Fraction(threshold).limit_denominator(10_000)
    owner_items = checkpoint(owner_items.toDF("owner", "item").distinct())
    set_groups = _group_identical_sets(owner_items, min_size)
    representatives = set_groups.filter("owner = leader")
    items = lookup_join(
        owner_items, representatives.select("owner", "size"), ["owner"], "inner"
    )

    first_items = lookup_join(
        checkpoint(_candidate_pairs(items, bound)),
        owner_items.toDF("first", "item"),
        ["first"],
        "inner",
    )
    shared_items = null_safe_join(
        first_items, owner_items.toDF("second", "item"), ["second", "item"], "left_semi"
    )
    overlaps = shared_items.groupBy("first", "second", "sizes").agg(
        count("*").alias("shared")
    )
    similar = overlaps.filter(
        f"shared * {bound.denominator} >= (sizes - shared) * {bound.numerator}"
    )
    similar = similar.selectExpr(
        "first", "second", "shared", "shared / (sizes - shared) AS similarity"
    )
    identical = representatives.filter("twins > 1").selectExpr(
        "owner", "owner", "size", "1D"
    )

    matches = null_safe_join(
        similar.union(identical),
        representatives.selectExpr("owner AS second", "twins"),
        ["second"],
    )
    matches = null_safe_join(
        matches, set_groups.selectExpr("leader AS first", "owner AS one"), ["first"]
    )
    members = set_groups.selectExpr("leader AS second", "owner AS other", "twins")
    pairs = _join_salted_by_frequency(
        members, matches, "second", "other", "twins"
    ).filter("first != second OR one < other")
    return pairs.selectExpr(
        "least(one, other) AS owner_a",
        "greatest(one, other) AS owner_b",
        "shared",
        "similarity",
    )
