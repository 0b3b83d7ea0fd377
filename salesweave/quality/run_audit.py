"""Audits of a run's silent effects: dropped rows, double-counted sales and per-file outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, first, struct

from salesweave.functions.columns import safe_divide, sum_where, sum_columns
from salesweave.functions.weeks import fiscal_week
from salesweave.operators.dedupe import keep_most_units, split_duplicate_candidates
from salesweave.operators.enrich import Masters
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.operators.validate import is_valid, with_rejection_reason
from salesweave.plans.curation import ESSENTIAL_COLUMNS, Curator, read_curated
from salesweave.plans.steps import harmonize_feeds
from salesweave.schema import LINEAGE, OUTLET
from salesweave.sources.tables import read_table
from salesweave.storage import checkpoint, checkpoint_as_table


def _load_audit_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Curator]:
    """Load only the inputs needed for deduplication and validation; the product master affects neither."""
    curator = Curator.prepare(
        spark, Masters(customer=read_table(spark, data_dir, "customer_master"))
    )
    return harmonize_feeds(spark, data_dir).select(*ESSENTIAL_COLUMNS), curator


def compute_dedupe_losses(df: DataFrame, curator: Curator) -> DataFrame:
    """For each duplicate key in harmonized `df`, report the surviving row and the rows and valid sales dropped."""
    dedupe_key = curator.settings.dedupe_key
    candidates = with_rejection_reason(
        curator.candidates(df), curator.settings.required_fields
    )
    _, candidates = split_duplicate_candidates(
        checkpoint_as_table(candidates), dedupe_key
    )
    deduped = keep_most_units(
        candidates, dedupe_key, curator.reading_order, all_rows=count("*")
    ).filter("all_rows > 1")
    deduped = deduped.select(
        *dedupe_key,
        col("__source").alias("winner_source"),
        col("row_id").alias("winner_row_id"),
        col("units").alias("winner_units"),
        is_valid().alias("winner_valid"),
        struct(*LINEAGE).alias("winner"),
    )
    dropped = lookup_join(candidates, deduped, dedupe_key, "inner").filter(
        struct(*LINEAGE) != col("winner")
    )
    return dropped.groupBy(*deduped.drop("winner").columns).agg(
        count("*").alias("lost_rows"),
        count_if(is_valid()).alias("lost_valid_rows"),
        sum_where(is_valid(), "net_sales").alias("lost_valid_sales"),
    )


def dedupe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplication losses, especially valid rows dropped in favor of a row that then fails validation."""
    return compute_dedupe_losses(*_load_audit_inputs(spark, data_dir))


def fanout_inflation(curated: DataFrame) -> DataFrame:
    """Find retailers and weeks where join fan-out duplicated feed rows, and measure the sales inflation."""
    feed_rows = curated.groupBy(
        "retailer", "fiscal_week", "__source", "__source_file", "row_id"
    ).agg(count("*").alias("copies"), first("net_sales").alias("net_sales"))
    totals = feed_rows.groupBy("retailer", "fiscal_week").agg(
        F.sum("copies").alias("curated_rows"),
        count("*").alias("feed_rows"),
        F.sum(col("copies") * col("net_sales")).alias("curated_sales"),
        F.sum("net_sales").alias("feed_sales"),
    )
    return totals.filter("curated_rows > feed_rows").withColumn(
        "inflation", safe_divide("curated_sales", "feed_sales")
    )


def master_fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales counted more than once because a retailer has multiple customer master rows."""
    return fanout_inflation(read_curated(spark, data_dir))


def file_scorecard(df: DataFrame, curator: Curator) -> DataFrame:
    """Count input, curated and rejected rows per file in harmonized `df`, with file and provider reject rates."""
    file_key = ["__source", "__source_file"]
    input_counts = df.groupBy(*file_key).agg(
        count("*").alias("input_rows"),
        count_if(col("fiscal_week") != fiscal_week("retail_week_start")).alias(
            "week_conflicts"
        ),
    )
    reason = col("rejection_reason")
    outcomes = curator.winners(df).groupBy(*file_key)
    outcomes = outcomes.agg(
        count_if(is_valid()).alias("curated_rows"),
        count(reason).alias("rejected_rows"),
        count_if(reason.contains("missing_required")).alias("missing_required_rows"),
        count_if(reason.contains("negative_values")).alias("negative_value_rows"),
    )
    reject_rate = safe_divide(
        "rejected_rows", col("curated_rows") + col("rejected_rows")
    )
    file_stats = checkpoint(
        null_safe_join(input_counts, outcomes, file_key, "left")
        .fillna(0)
        .withColumn("reject_rate", reject_rate)
    )
    provider_stats = file_stats.groupBy("__source").agg(
        *sum_columns("curated_rows", "rejected_rows")
    )
    return lookup_join(
        file_stats,
        provider_stats.select("__source", reject_rate.alias("provider_reject_rate")),
        ["__source"],
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source file by curated rows, rejections by reason and mismatches between fiscal week and date."""
    return file_scorecard(*_load_audit_inputs(spark, data_dir))


def compute_revisions(curated: DataFrame) -> DataFrame:
    """Count restated keys and total the first and latest reported sales per provider and week."""
    version = struct("arrived_at", "row_id", "units", "net_sales")
    key_stats = curated.groupBy(
        "upc", "__source", "flow_type", "fiscal_week", *OUTLET
    ).agg(
        F.min(version).alias("first"),
        F.max(version).alias("latest"),
        count("*").alias("n"),
        *sum_columns("net_sales"),
    )
    has_changed = expr(
        "first.units != latest.units OR first.net_sales != latest.net_sales"
    )
    return key_stats.groupBy("__source", "fiscal_week").agg(
        count("*").alias("key_count"),
        count_if(col("n") > 1).alias("restated_keys"),
        count_if(has_changed).alias("changed_keys"),
        F.sum("first.net_sales").alias("first_sales"),
        F.sum("latest.net_sales").alias("latest_sales"),
        F.sum("net_sales").alias("pooled_sales"),
    )


def restatement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much weekly sales change when providers restate the same keys in later files."""
    return compute_revisions(read_curated(spark, data_dir, ["arrived_at", "flow_type"]))
