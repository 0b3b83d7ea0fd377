"""Preconfigured weekly runs over a data directory. Each writes to a new shared directory and reads back one output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from salesweave.functions.columns import sum_where
from salesweave.operators.enrich import Masters
from salesweave.operators.harmonize import union_by_name
from salesweave.plans.curation import Curator
from salesweave.plans.settings import DEFAULT_SETTINGS, Outputs, Settings
from salesweave.plans.weekly import RunResult, run_weekly
from salesweave.schema import CANONICAL_COLUMNS, LINEAGE, PROVIDERS, REQUIRED_FIELDS
from salesweave.session import run_concurrently
from salesweave.sinks.dead_letters import today_utc
from salesweave.sources.folders import read_master
from salesweave.sources.landing import read_landed_feeds
from salesweave.sources.tables import read_feeds, read_masters, read_table, table_path
from salesweave.storage import new_scratch_path


def create_run_outputs(spark: SparkSession) -> Outputs:
    return Outputs.under(new_scratch_path(spark, "run"))


def split_at_cutoff(
    feeds: Mapping[str, DataFrame], cutoff: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each feed into rows that arrived before `cutoff` and rows that arrived at or after it."""
    is_early = col("arrived_at") < lit(cutoff).cast("timestamp_ntz")
    return (
        {provider: feed.filter(is_early) for provider, feed in feeds.items()},
        {provider: feed.filter(~is_early) for provider, feed in feeds.items()},
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    providers=PROVIDERS,
    **options,
) -> RunResult:
    feeds = read_feeds(spark, data_dir, providers)
    masters = read_masters(spark, data_dir)
    return run_weekly(
        spark, feeds, masters, create_run_outputs(spark), settings, **options
    )


def weekly_run_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's curated rows: enriched, deduplicated and valid, with unit price and market share."""
    return _run(spark, data_dir).tables.curated.read()


def weekly_run_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default aggregate: weekly units, sales, price and brand share by retailer, channel and region."""
    return _run(spark, data_dir).tables.aggregate.read()


def weekly_run_dead_letters(
    spark: SparkSession, data_dir: str, run_date: date = date(2021, 10, 20)
) -> DataFrame:
    """Return the default run's rejected rows with their rejection reasons, read back from JSON Lines."""
    rejected_df = _run(spark, data_dir, run_date=run_date).tables.dead_letters.read()
    return rejected_df.select(
        *LINEAGE, *CANONICAL_COLUMNS, "flow_type", "remark", "rejection_reason"
    )


def weekly_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's report of loaded, dropped, rejected and written counts."""
    counts = _run(spark, data_dir).counts
    report = pa.Table.from_pylist(
        [
            {"metric": metric, "scope": scope, "n": n}
            for (metric, scope), n in counts.items()
        ]
    )
    return spark.createDataFrame(report)


def weekly_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's curated rows, using the landed CSV, gzipped CSV and Parquet files as input."""
    feeds, product, customer = run_concurrently(
        spark,
        lambda: read_landed_feeds(read_table(spark, data_dir, "landing_files")),
        lambda: read_master(spark, table_path(data_dir, "product_master")),
        lambda: read_master(spark, table_path(data_dir, "customer_master")),
    )
    return run_weekly(
        spark, feeds, Masters(product, customer), create_run_outputs(spark)
    ).tables.curated.read()


def weekly_run_delivered_columns(
    spark: SparkSession, data_dir: str, extra_col: str = "store_count"
) -> DataFrame:
    """Compute brand share from landed files by channel and `extra_col`, a required column not in any feed schema."""
    settings = Settings(
        dimensions=("channel", extra_col, "brand"),
        required_fields=(*REQUIRED_FIELDS, extra_col),
    )
    feeds = read_landed_feeds(read_table(spark, data_dir, "landing_files"))
    masters = read_masters(spark, data_dir)
    return run_weekly(
        spark, feeds, masters, create_run_outputs(spark), settings
    ).tables.aggregate.read()


def weekly_run_shifted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category share from the Sunday-start panel only, offset by one week to align with Monday-start weeks.

    The `store_size` dimension applies only if a feed provides that column, and duplicate dimensions are used once.
    """
    settings = Settings(
        dimensions=("category", "channel", "store_size", "brand", "channel"),
        week_offset=1,
        partition_column="category",
        compression="zstd",
    )
    return _run(spark, data_dir, settings, ["nielsen"]).tables.aggregate.read()


def weekly_run_erp_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand share separately for ERP sell-in and sell-out, requiring `gtin` and using no customer master."""
    settings = Settings(
        dimensions=("flow_type", "channel", "brand"),
        required_fields=(*REQUIRED_FIELDS, "gtin"),
        compression="gzip",
    )
    feeds = read_feeds(spark, data_dir, ["internal"])
    masters = replace(read_masters(spark, data_dir), customer=None)
    return run_weekly(
        spark, feeds, masters, create_run_outputs(spark), settings
    ).tables.aggregate.read()


def weekly_run_provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand share by provider and channel, so that sales reported by multiple providers are not combined."""
    return _run(
        spark, data_dir, Settings(dimensions=("__source", "channel", "brand"))
    ).tables.aggregate.read()


def weekly_run_append(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-06-01"
) -> DataFrame:
    """Return the aggregate after two runs on feeds split at `cutoff`. Late-arriving files append separate rows."""
    curator = Curator.prepare(spark, read_masters(spark, data_dir), lean=True)
    outputs = create_run_outputs(spark)
    run_date = today_utc()
    early_feeds, late_feeds = split_at_cutoff(read_feeds(spark, data_dir), cutoff)
    run_weekly(spark, early_feeds, curator, outputs, run_date=run_date)
    return run_weekly(
        spark, late_feeds, curator, outputs, run_date=run_date
    ).tables.aggregate.read()


def weekly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise restart recovery: stop after the curated write, resume, rerun, and summarize the outputs by week."""
    run_args = (
        spark,
        read_feeds(spark, data_dir),
        read_masters(spark, data_dir),
        create_run_outputs(spark),
    )
    run_weekly(*run_args, run_id="drill", writes=["curated"])
    run_weekly(*run_args, run_id="drill")
    tables = run_weekly(*run_args, run_id="drill").tables

    outputs = {
        "curated": tables.curated,
        "aggregate": tables.aggregate,
        "rejected": tables.dead_letters,
    }
    combined_df = union_by_name(
        table.read().select("fiscal_week", "net_sales", lit(name).alias("output"))
        for name, table in outputs.items()
    )
    output_col = col("output")
    return combined_df.groupBy("fiscal_week").agg(
        *(count_if(output_col == name).alias(f"{name}_rows") for name in outputs),
        *(
            sum_where(output_col == name, "net_sales").alias(f"{name}_sales")
            for name in ("curated", "aggregate")
        ),
    )
