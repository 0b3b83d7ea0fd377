"""Read the `<name>.parquet` tables in a data directory using explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesweave.operators.enrich import Masters
from salesweave.schema import LAYOUTS, OUTLET, PRODUCT, PROVIDERS
from salesweave.sources.formats import has_enough_splits, repartition_if_needed

FEED_TABLES = {
    "internal": "erp_feed",
    "circana": "circana_feed",
    "nielsen": "nielsen_feed",
}


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _feed_schema(provider: str, *extra_columns: str) -> str:
    return f"row_id bigint, source_file string, arrived_at timestamp_ntz, {_string_columns_ddl(*LAYOUTS[provider].values(), *extra_columns)}"


TABLE_SCHEMAS = {
    "erp_feed": _feed_schema("internal", "fiscal_week", "flow_type", "remark"),
    "circana_feed": _feed_schema("circana"),
    "nielsen_feed": _feed_schema("nielsen"),
    "product_master": "row_id bigint, "
    + _string_columns_ddl(
        "upc_code",
        "prod_brand",
        "prod_segment",
        "prod_category",
        "pack_size",
        "gtin",
        "description",
    ),
    "customer_master": "row_id bigint, "
    + _string_columns_ddl(
        "customer_name", "retailer_banner", "area", "sales_channel", "parent_customer"
    ),
    "sales_history": "fiscal_week string, retail_week_start date, "
    + _string_columns_ddl("upc", "gtin", *PRODUCT.attributes, *OUTLET)
    + ", units double, net_sales decimal(18,4), promo_flag boolean"
    + ", provider string, source_file string, loaded_at timestamp_ntz",
    "landing_files": "file_path string, arrived_at timestamp_ntz, content binary",
    "fiscal_calendar": "start_date date, end_date date, fiscal_year int, fiscal_quarter int, fiscal_period int",
}
TABLE_SCHEMAS |= {
    f"{name}_corrected": TABLE_SCHEMAS[name]
    for name in ("product_master", "customer_master")
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history, which contains the valid rows appended by previous runs."""
    return read_table(spark, data_dir, "sales_history")


def read_feeds(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = PROVIDERS
) -> dict[str, DataFrame]:
    """Read each provider's raw feed with its source column names.

    Feeds are cleaned together, so their combined partition count determines whether to repartition.
    """
    feeds = {
        provider: read_table(spark, data_dir, FEED_TABLES[provider])
        for provider in providers
    }
    return (
        feeds
        if has_enough_splits(*feeds.values())
        else {provider: repartition_if_needed(df) for provider, df in feeds.items()}
    )


def read_masters(
    spark: SparkSession, data_dir: str, corrected: bool = False
) -> Masters:
    """Read the product and customer master tables, or the later exports that supersede them if `corrected` is set."""
    suffix = "_corrected" if corrected else ""
    return Masters(
        *(
            read_table(spark, data_dir, f"{name}_master{suffix}")
            for name in ("product", "customer")
        )
    )
