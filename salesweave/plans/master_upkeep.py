"""Master data maintenance: consolidate masters to one row per key, and diff them against a new export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    lit,
    min_by,
    struct,
    when,
)

from salesweave.functions.columns import sum_where
from salesweave.operators.enrich import Masters, first_known
from salesweave.operators.harmonize import union_by_name
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.ordering import with_running_totals
from salesweave.plans.steps import harmonize_feeds
from salesweave.schema import MasterSpec
from salesweave.session import run_concurrently
from salesweave.sources.tables import read_masters
from salesweave.storage import checkpoint, new_scratch_path


def _consolidate_master(
    master: DataFrame, spec: MasterSpec, rows: DataFrame, folder: str
) -> DataFrame:
    join_keys = [spec.key, "attribute"]
    attributes = list(spec.attributes)
    master_values = master.dropna(subset=[spec.key]).groupBy(spec.key)
    master_values = master_values.agg(
        *map(first_known, attributes), F.min("row_id").alias("first_row")
    )
    master_values = master_values.unpivot(
        [spec.key, "first_row"], attributes, "attribute", "listed"
    )
    feed_df = (
        rows.groupBy(spec.key, *attributes)
        .count()
        .unpivot([spec.key, "count"], attributes, "attribute", "told")
    )
    counts_df = (
        feed_df.dropna(subset=["told"])
        .groupBy(*join_keys, "told")
        .agg(F.sum("count").alias("votes"))
    )
    feed_stats_df = (
        lookup_join(counts_df, master_values, join_keys, "inner")
        .groupBy(*join_keys)
        .agg(
            F.sum("votes").alias("reporting_rows"),
            sum_where(col("told") == col("listed"), "votes").alias("votes_for_listed"),
            F.max("votes").alias("votes_for_favourite"),
            min_by("told", struct(-col("votes"), "told")).alias("favourite"),
        )
    )
    resolved_df = null_safe_join(
        master_values, feed_stats_df, join_keys, "left"
    ).selectExpr(
        f"'{spec.name}' AS master",
        f"{spec.key} AS master_key",
        "attribute",
        "coalesce(listed, favourite) AS value",
        "CASE WHEN listed IS NOT NULL THEN 'master' WHEN favourite IS NOT NULL THEN 'feeds' ELSE 'none' END AS origin",
        "ifnull(reporting_rows, 0) AS reporting_rows",
        "ifnull(if(listed IS NULL, votes_for_favourite, votes_for_listed), 0) AS agreeing_rows",
        "first_row AS row_id",
    )
    resolved_df = checkpoint(resolved_df)
    pivoted = resolved_df.groupBy("row_id", col("master_key").alias(spec.key)).pivot(
        "attribute", attributes
    )
    pivoted.agg(first("value")).write.parquet(f"{folder}/{spec.name}_master")
    master.filter(col(spec.key).isNull()).write.parquet(
        f"{folder}/{spec.name}_without_key"
    )
    return resolved_df.drop("row_id")


def consolidate(masters: Masters, rows: DataFrame, folder: str) -> DataFrame:
    """Write `<name>_master` (one row per key) and `<name>_without_key` to a new directory, and report every value.

    Each attribute takes the first non-null master value for its key. If there is none, it falls back to the most
    frequent value in the harmonized feed `rows`, breaking ties by the smallest value.
    """
    jobs = (
        partial(_consolidate_master, master, spec, rows, folder)
        for spec, master in masters.cleaned().items()
    )
    return union_by_name(run_concurrently(rows.sparkSession, *jobs))


def consolidate_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both masters with unique keys to prevent join fan-out, and report the source of each value."""
    return consolidate(
        read_masters(spark, data_dir),
        harmonize_feeds(spark, data_dir),
        new_scratch_path(spark, "masters"),
    )


def _diff_master(
    old_df: DataFrame, new_df: DataFrame, spec: MasterSpec, rows: DataFrame
) -> DataFrame:
    attributes = list(spec.attributes)
    is_new = col("is_new")
    combined_df = union_by_name(
        [
            old_df.withColumn("is_new", lit(False)),
            new_df.withColumn("is_new", lit(True)),
        ]
    )
    variants_df = combined_df.groupBy(spec.key, "is_new", *attributes).agg(
        F.min("row_id").alias("row_id")
    )
    variants_df = with_running_totals(
        variants_df, ["row_id"], [spec.key, "is_new"], place=lit(1)
    )

    # An unchanged variant has one row from each version, so a single-row group indicates a difference.
    presence = variants_df.groupBy(spec.key, "place", *attributes)
    presence = presence.agg(
        bool_or(~is_new).alias("before"), bool_or(is_new).alias("after")
    )
    change_sql = "CASE WHEN NOT any(before) THEN 'added' WHEN NOT any(after) THEN 'removed' ELSE 'changed' END AS change"
    key_diff_df = (
        presence.groupBy(spec.key)
        .agg(expr(change_sql), expr("any(before != after) AS differs"))
        .filter("differs")
    )
    values_df = variants_df.unpivot(
        [spec.key, "is_new"], attributes, "attribute", "value"
    ).dropna(subset=["value"])
    value_diff_df = (
        values_df.groupBy(spec.key, "attribute", "value")
        .agg(expr("min(is_new) = max(is_new) AS lone"))
        .filter("lone")
    )
    changed_cols = concat_ws(
        ",", *(when(bool_or(col("attribute") == name), name) for name in attributes)
    )
    col_diff_df = value_diff_df.groupBy(spec.key).agg(
        changed_cols.alias("changed_columns")
    )

    has_null = expr(" OR ".join(f"{name} IS NULL" for name in attributes))
    usage_df = rows.groupBy(spec.key).agg(
        count("*").alias("feed_rows"), count_if(has_null).alias("gap_rows")
    )
    report_df = null_safe_join(
        null_safe_join(key_diff_df.drop("differs"), col_diff_df, [spec.key], "left"),
        usage_df,
        [spec.key],
        "left",
    )
    report_df = report_df.fillna({"changed_columns": "", "feed_rows": 0, "gap_rows": 0})
    return report_df.select(lit(spec.name).alias("master"), "*").withColumnRenamed(
        spec.key, "master_key"
    )


def diff_master_versions(old: Masters, new: Masters, rows: DataFrame) -> DataFrame:
    """Return keys whose attribute combinations differ in value or order, with counts of affected harmonized `rows`."""
    cleaned_new = new.cleaned()
    return union_by_name(
        _diff_master(master, cleaned_new[spec], spec, rows)
        for spec, master in old.cleaned().items()
    )


def master_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the corrected masters before release: added, removed and changed keys, with affected feed row counts."""
    corrected = read_masters(spark, data_dir, corrected=True)
    return diff_master_versions(
        read_masters(spark, data_dir), corrected, harmonize_feeds(spark, data_dir)
    )
