"""Maintenance of the append-only sales history: current values, compaction, backfill and a product SCD Type 2."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from salesweave.functions.columns import as_double, nulls_last, sum_columns
from salesweave.functions.weeks import monday_of
from salesweave.operators.dedupe import (
    distinct_rows,
    keep_first,
    keep_last,
    reduce_duplicate_keys,
)
from salesweave.operators.enrich import Masters, first_known
from salesweave.operators.joins import KeySkewProfile, Lookup, null_safe_join
from salesweave.plans.curation import read_curated
from salesweave.schema import OUTLET, PRODUCT, MasterSpec
from salesweave.session import run_concurrently
from salesweave.sinks.partitioned import ORIGIN, PartitionedTable, in_place, publish
from salesweave.sources.tables import read_history, read_masters
from salesweave.storage import (
    checkpoint,
    checkpoint_as_table,
    new_scratch_path,
    read_with_schema_of,
    scratch_table,
)

CURRENT_KEY = ("provider", "fiscal_week", "upc", *OUTLET)
CURRENT_VALUES = ("units", "net_sales", "source_file")


def current_values(history_df: DataFrame) -> DataFrame:
    """Return the most recently loaded row per key. `action` is "kept" until a merge changes the row."""
    df = history_df.select(*CURRENT_KEY, *CURRENT_VALUES, "loaded_at")
    order_cols = ["loaded_at", "source_file", "units", "net_sales"]
    latest_df = reduce_duplicate_keys(
        df, CURRENT_KEY, partial(keep_last, keys=CURRENT_KEY, order=order_cols)
    )
    return latest_df.select(
        *CURRENT_KEY,
        "units",
        as_double("net_sales"),
        "source_file",
        lit("kept").alias("action"),
    )


def sell_out_changes(curated_df: DataFrame) -> DataFrame:
    """Convert curated rows to changes for the current-values table, excluding sell-in as it is not consumer sales."""
    sell_out_df = curated_df.filter(~col("flow_type").eqNullSafe("sell_in"))
    renamed_df = sell_out_df.withColumnsRenamed(
        {"__source": "provider", "__source_file": "source_file"}
    )
    return renamed_df.select(*CURRENT_KEY, *CURRENT_VALUES, "arrived_at", "row_id")


def merge_current(table: PartitionedTable, changes_df: DataFrame) -> None:
    """Upsert the latest change per key into a current-values table, rewriting only the affected week partitions.

    Existing rows and changes are merged in one aggregation. Existing rows have a null `arrived_at`, so any change
    takes precedence.
    """
    table.recover()
    combined_df = table.read_folders(table.folders_of(changes_df)).unionByName(
        changes_df, allowMissingColumns=True
    )
    keep_latest = partial(
        keep_last,
        keys=CURRENT_KEY,
        order=["arrived_at", "row_id"],
        was_stored=count("action") > 0,
    )
    merged_df = reduce_duplicate_keys(
        combined_df, CURRENT_KEY, keep_latest, was_stored=col("action").isNotNull()
    )
    action = coalesce(
        "action", when(col("was_stored"), "updated").otherwise("inserted")
    )
    table.rewrite_folders(merged_df.withColumn("action", action))


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-values table from the history, then upsert the newly curated rows into it."""

    def build_current_table() -> PartitionedTable:
        with scratch_table(current_values(read_history(spark, data_dir))) as seed_df:
            current_table = PartitionedTable.like(
                seed_df, new_scratch_path(spark, "current-values")
            )
            current_table.append(in_place(seed_df))
        return current_table

    def build_changes() -> DataFrame:
        return checkpoint_as_table(
            sell_out_changes(read_curated(spark, data_dir, ["arrived_at", "flow_type"]))
        )

    table, changes_df = run_concurrently(spark, build_current_table, build_changes)
    merge_current(table, changes_df)
    return table.read()


def compact(df: DataFrame, path: str) -> DataFrame:
    """Remove duplicates left by reruns from the history, write it to `path` and return before/after metrics by week.

    Duplicates match on every column except `loaded_at`; the earliest is kept. The "after" metrics are computed from
    the written table.
    """
    keep_earliest = partial(
        distinct_rows, ignoring=["loaded_at"], loaded_at=F.min("loaded_at")
    )
    deduped_df = reduce_duplicate_keys(
        df, df.drop("loaded_at").columns, keep_earliest, copies=lit(1)
    )
    with scratch_table(deduped_df) as staged_df:
        output_df = in_place(staged_df).select(*df.columns, ORIGIN)
        before_df = staged_df.groupBy("fiscal_week").agg(
            F.sum("copies").alias("rows_before"),
            F.sum(col("net_sales") * col("copies"))
            .cast("double")
            .alias("sales_before"),
            count_distinct(when(col("copies") > 1, col("source_file"))).alias(
                "files_affected"
            ),
        )
        before_df, written_df = run_concurrently(
            df.sparkSession,
            lambda: checkpoint(before_df),
            lambda: publish(output_df, path),
        )
    after_df = written_df.groupBy("fiscal_week").agg(
        count("*").alias("rows_after"),
        F.sum("net_sales").cast("double").alias("sales_after"),
    )
    report_df = null_safe_join(before_df, after_df, ["fiscal_week"])
    return report_df.select(
        "fiscal_week",
        "rows_before",
        "rows_after",
        "sales_before",
        "sales_after",
        "files_affected",
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sales history without duplicates from reruns, and report what was removed per week."""
    return compact(
        read_history(spark, data_dir), new_scratch_path(spark, "compacted-history")
    )


def backfill(history_df: DataFrame, masters: Masters) -> DataFrame:
    """Fill null attributes from the masters and record the number of values filled per row in `filled_count`.

    Unlike a run's enrichment, this uses one value per key and attribute, so the joins never fan out.
    """
    jobs = (
        partial(Lookup.of, _first_non_null_values(master, spec), [spec.key])
        for spec, master in masters.cleaned().items()
    )
    filled_df = history_df.withColumn("filled_count", lit(0))
    lookups = run_concurrently(history_df.sparkSession, *jobs)
    profile = KeySkewProfile(history_df, *(lookup.keys for lookup in lookups))
    for lookup in lookups:
        attributes = lookup.rows.schema["offered"].dataType.names
        num_filled = sum(
            expr(f"int({name} IS NULL AND offered.{name} IS NOT NULL)")
            for name in attributes
        )
        values = {name: coalesce(name, f"offered.{name}") for name in attributes}
        joined_df = lookup.favouring(history_df).join(filled_df, profile=profile)
        filled_df = joined_df.withColumns(
            values | {"filled_count": col("filled_count") + num_filled}
        ).drop("offered")
    return filled_df


def _first_non_null_values(master: DataFrame, spec: MasterSpec) -> DataFrame:
    first_values = struct(*map(first_known, spec.attributes)).alias("offered")
    return master.dropna(subset=[spec.key]).groupBy(spec.key).agg(first_values)


def backfill_history_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with null attributes backfilled from the current masters, and return the updated rows."""
    filled_df = backfill(read_history(spark, data_dir), read_masters(spark, data_dir))
    updated_df = publish(
        filled_df, new_scratch_path(spark, "backfilled-history")
    ).filter("filled_count > 0")
    id_cols = ("provider", "source_file", "fiscal_week", "upc", "retailer", "channel")
    return updated_df.select(
        *id_cols, *PRODUCT.attributes, "banner", "region", "net_sales", "filled_count"
    )


def attribute_versions(history_df: DataFrame) -> DataFrame:
    """Return one row per product and period of unchanged attributes, using each week's top-selling combination."""
    attributes = PRODUCT.attributes
    sales_df = history_df.groupBy("upc", monday_of().alias("week"), *attributes).agg(
        *sum_columns("net_sales")
    )
    weekly_df = keep_first(
        sales_df, ["upc", "week"], [-col("net_sales"), *nulls_last(*attributes)]
    )

    product_window = Window.partitionBy("upc")
    week_window = product_window.orderBy("week")
    attribute_struct = struct(*attributes)
    version_starts_df = weekly_df.withColumns(
        {
            "position": row_number().over(week_window),
            "end": count("*").over(product_window) + 1,
            "changed": ~attribute_struct.eqNullSafe(
                lag(attribute_struct).over(week_window)
            ),
        }
    ).filter("changed")
    return version_starts_df.select(
        "upc",
        row_number().over(week_window).alias("version"),
        *attributes,
        col("week").alias("valid_from"),
        lead("week").over(week_window).alias("valid_to"),
        (coalesce(lead("position").over(week_window), "end") - col("position")).alias(
            "weeks_seen"
        ),
    )


def product_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product dimension, which tracks changes to brand, segment, category and pack size."""
    versions_df = attribute_versions(read_history(spark, data_dir))
    path = new_scratch_path(spark, "product-versions")
    versions_df.write.parquet(path)
    return read_with_schema_of(versions_df, path)
