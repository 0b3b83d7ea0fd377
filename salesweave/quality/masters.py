"""Master data audits: duplicate keys, missing keys and attribute mismatches with the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    lit,
    lower,
    min_by,
    when,
)

from salesweave.functions.columns import sum_where
from salesweave.operators.dedupe import keep_first
from salesweave.operators.enrich import Masters, clean_master
from salesweave.operators.harmonize import union_by_name
from salesweave.operators.joins import null_safe_join
from salesweave.operators.spelling import find_fuzzy_matches
from salesweave.plans.steps import harmonize_feeds
from salesweave.schema import CUSTOMER, PROVIDERS, MasterSpec
from salesweave.sources.tables import read_masters, read_table
from salesweave.storage import checkpoint


def _find_master_conflicts(master: DataFrame, spec: MasterSpec) -> DataFrame:
    variants = master.groupBy(spec.key, *spec.attributes).agg(
        count("*").alias("n"), F.min("row_id").alias("row_id")
    )
    conflicts = concat_ws(
        ",", *(when(F.min(name) != F.max(name), name) for name in spec.attributes)
    )
    key_stats = variants.groupBy(
        lit(spec.name).alias("master"), col(spec.key).alias("master_key")
    ).agg(
        F.sum("n").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        count("*").alias("variants"),
        conflicts.alias("conflicting_columns"),
    )
    return key_stats.filter("row_count > 1")


def key_conflicts(masters: Masters) -> DataFrame:
    """Find duplicate keys in each master table and list their conflicting attributes."""
    return union_by_name(
        _find_master_conflicts(master, spec)
        for spec, master in masters.cleaned().items()
    )


def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate master keys, which cause join fan-out. `Settings.fail_on_repeated_master_keys` rejects them."""
    return key_conflicts(read_masters(spark, data_dir))


def unmatched_keys(df: DataFrame, masters: Masters) -> DataFrame:
    """Find keys in harmonized `df` that are missing from their master table, with their sales and date range."""
    cleaned = masters.cleaned()
    key_map = create_map(
        *(part for spec in cleaned for part in (lit(spec.name), col(spec.key)))
    )
    feed_keys = df.select(
        explode(key_map).alias("master", "missing_key"),
        "__source",
        "net_sales",
        "retail_week_start",
    )
    key_stats = feed_keys.groupBy("master", "missing_key").agg(
        count("*").alias("row_count"),
        sum(
            bool_or(col("__source") == name).cast("bigint") for name in PROVIDERS
        ).alias("provider_count"),
        sum_where(col("net_sales") > 0, "net_sales").alias("positive_sales"),
        F.min("retail_week_start").alias("first_date"),
        F.max("retail_week_start").alias("last_date"),
    )
    master_keys = union_by_name(
        master.select(
            lit(spec.name).alias("master"), col(spec.key).alias("missing_key")
        )
        for spec, master in cleaned.items()
    )
    return null_safe_join(
        key_stats.dropna(subset=["missing_key"]),
        master_keys.distinct(),
        ["master", "missing_key"],
        "left_anti",
    )


def unmatched_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product codes and retailer names missing from the master tables, with the affected sales."""
    return unmatched_keys(
        harmonize_feeds(spark, data_dir), read_masters(spark, data_dir)
    )


def _unpivot_attributes(
    df: DataFrame, specs: list[MasterSpec], *id_columns: str
) -> DataFrame:
    """Unpivot `df` into (attribute, master_key, value) rows, dropping null keys and values."""
    stack_args = ", ".join(
        f"'{name}', {spec.key}, {name}" for spec in specs for name in spec.attributes
    )
    attribute_count = sum(len(spec.attributes) for spec in specs)
    unpivoted = df.selectExpr(
        f"stack({attribute_count}, {stack_args}) AS (attribute, master_key, value)",
        *id_columns,
    )
    return unpivoted.dropna(subset=["master_key", "value"])


def find_attribute_mismatches(df: DataFrame, masters: Masters) -> DataFrame:
    """Find attribute values in harmonized `df` that match none of the master's values for the same key."""
    cleaned = masters.cleaned()
    join_keys = ["attribute", "master_key"]
    feed_values = (
        _unpivot_attributes(df, list(cleaned), "__source")
        .groupBy(*join_keys, "__source", "value")
        .count()
    )
    master_values = union_by_name(
        _unpivot_attributes(master, [spec], "row_id")
        for spec, master in cleaned.items()
    )
    master_values = master_values.groupBy(*join_keys, "value").agg(
        F.min("row_id").alias("row_id")
    )
    preferred = master_values.groupBy(*join_keys).agg(
        min_by("value", "row_id").alias("master_value")
    )
    mismatches = null_safe_join(
        null_safe_join(feed_values, master_values, [*join_keys, "value"], "left_anti"),
        preferred,
        join_keys,
    )
    return mismatches.selectExpr(
        *join_keys,
        "__source",
        "value AS feed_value",
        "master_value",
        "count AS row_count",
    )


def master_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that conflict with master data. Enrichment only fills nulls, so these stay uncorrected."""
    return find_attribute_mismatches(
        harmonize_feeds(spark, data_dir), read_masters(spark, data_dir)
    )


def suggest_retailer_names(
    df: DataFrame, customer_master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest customer master name for each unmatched retailer in harmonized `df`, ignoring case."""
    master_names = checkpoint(
        clean_master(customer_master, CUSTOMER).select("retailer").dropna().distinct()
    )
    feed_names = (
        df.groupBy("retailer")
        .agg(count("retailer").alias("row_count"))
        .filter("row_count > 0")
    )
    unmatched = checkpoint(
        null_safe_join(feed_names, master_names, ["retailer"], "left_anti").withColumn(
            "probe", lower("retailer")
        )
    )
    candidates = master_names.groupBy(lower("retailer").alias("known")).agg(
        F.min("retailer").alias("suggestion"), count("*").alias("names")
    )

    matches = find_fuzzy_matches(
        unmatched.select("probe").distinct(), candidates.select("known"), max_distance
    )
    best_matches = keep_first(
        null_safe_join(matches, candidates, ["known"]),
        ["probe"],
        ["distance", "suggestion"],
        candidate_count=F.sum("names"),
    )
    report = null_safe_join(unmatched, best_matches, ["probe"], "left").fillna(
        {"candidate_count": 0}
    )
    return report.select(
        "retailer", "row_count", "suggestion", "distance", "candidate_count"
    )


def retailer_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely customer master name for each misspelled retailer in the feeds."""
    return suggest_retailer_names(
        harmonize_feeds(spark, data_dir), read_table(spark, data_dir, "customer_master")
    )
