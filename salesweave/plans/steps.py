"""Individual steps of the weekly pipeline, run against a data directory to inspect each step's output."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from salesweave.functions.columns import provider_rank
from salesweave.functions.weeks import fiscal_week
from salesweave.operators.dedupe import distinct_rows, keep_last
from salesweave.operators.enrich import enrich
from salesweave.operators.harmonize import harmonize
from salesweave.operators.metrics import (
    promotion_split,
    weekly_summary,
    with_market_share,
    with_unit_price,
)
from salesweave.plans.curation import Curator, read_curated
from salesweave.schema import (
    CANONICAL_COLUMNS,
    DEDUPE_KEY,
    LAYOUTS,
    LINEAGE,
    OUTLET,
    READER_COLUMNS,
)
from salesweave.sources.landing import read_landed_layouts
from salesweave.sources.tables import read_feeds, read_history, read_masters, read_table
from salesweave.storage import checkpoint_with_metrics

log = logging.getLogger(__name__)


def harmonize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three feeds into one cleaned, typed DataFrame with provider, file lineage and fiscal week."""
    df = harmonize(read_feeds(spark, data_dir))
    return df.select(*LINEAGE, "arrived_at", *CANONICAL_COLUMNS, "flow_type", "remark")


def scan_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landing file records, harmonized and numbered per file, and log the record and file counts."""
    df = harmonize(read_landed_layouts(read_table(spark, data_dir, "landing_files")))
    records = df.select(
        "__source",
        "__source_file",
        col("row_id").alias("record_no"),
        *CANONICAL_COLUMNS,
    )
    loaded, counts = checkpoint_with_metrics(
        records, rows=count("*"), files=count_if(col("record_no") == 1)
    )
    log.info("Read %(rows)d records out of %(files)d landed files.", counts)
    return loaded


def enrich_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed rows to all matching product and customer master rows, with master row IDs to trace filled values."""
    enriched = enrich(harmonize_feeds(spark, data_dir), read_masters(spark, data_dir))
    master_row_ids = (
        (col(name) if name in enriched.columns else lit(None).cast("bigint")).alias(
            alias
        )
        for name, alias in (
            ("row_id_pm", "product_row_id"),
            ("row_id_cm", "customer_row_id"),
        )
    )
    return enriched.select("__source", "row_id", *master_row_ids, *CANONICAL_COLUMNS)


def dedupe_best_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run deduplication: return each key's surviving row, dropped candidate count and any rejection reason."""
    curator = Curator.prepare(spark, read_masters(spark, data_dir))
    deduped = curator.stored_winners(
        harmonize_feeds(spark, data_dir).drop("arrived_at", "flow_type", "remark")
    )
    dropped_count = (col("_pairings") - 1).alias("pairings_beaten")
    return deduped.select(
        *LINEAGE, *CANONICAL_COLUMNS, dropped_count, "rejection_reason"
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row per key in read order, the deduplication rule for feeds without a units column."""
    df = harmonize_feeds(spark, data_dir).select(
        *DEDUPE_KEY, "__source", "row_id", "net_sales", "promo_flag"
    )
    return keep_last(df, DEDUPE_KEY, [provider_rank(), "row_id"], copies=count("*"))


def dedupe_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw Circana rows across all files, for use when no deduplication key applies."""
    df = distinct_rows(
        read_table(spark, data_dir, "circana_feed"),
        READER_COLUMNS,
        first_row_id=F.min("row_id"),
    )
    return df.select("first_row_id", *LAYOUTS["circana"].values(), "copies")


def fiscal_week_offsets(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = (-26, -1, 0, 1, 13)
) -> DataFrame:
    """Map each provider's dates to fiscal weeks for each offset, using both the simple and calendar rules."""
    date_col = "retail_week_start"
    dates = (
        harmonize_feeds(spark, data_dir)
        .groupBy("__source", date_col)
        .agg(count(date_col).alias("row_count"))
    )
    week_labels = (
        struct(
            lit(offset).alias("week_offset"),
            fiscal_week(date_col, offset).alias("fiscal_week"),
            fiscal_week(date_col, offset, "calendar").alias("calendar_week"),
        )
        for offset in offsets
    )
    return dates.filter("row_count > 0").select(
        "__source", date_col, inline(array(*week_labels)), "row_count"
    )


def promo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated weekly promo and non-promo units and sales by retailer, channel, region and brand."""
    return promotion_split(read_curated(spark, data_dir, ["brand", "promo_flag"]))


def row_share_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history row's unit price and market share within its fiscal week, the coarsest possible grain."""
    columns = (
        "fiscal_week",
        "provider",
        "source_file",
        "upc",
        *OUTLET,
        "brand",
        "units",
        "net_sales",
    )
    return with_market_share(
        with_unit_price(read_history(spark, data_dir).select(*columns)), ["fiscal_week"]
    )


def reaggregate_history(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("category", "promo_flag", "brand"),
) -> DataFrame:
    """Rebuild the weekly aggregate from history by `dimensions`, without reprocessing the feeds."""
    return weekly_summary(read_history(spark, data_dir), dimensions)
