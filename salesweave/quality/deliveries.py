"""Data quality audits for provider feeds, before master data or business rules are applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    lead,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from salesweave.functions.columns import sum_where
from salesweave.functions.fingerprints import content_fingerprint, row_digest
from salesweave.functions.parsing import clean_text
from salesweave.functions.weeks import monday_of, week_number
from salesweave.operators.harmonize import (
    rename_feed,
    parse_canonical_column,
    union_by_name,
)
from salesweave.operators.joins import null_safe_join, lookup_join
from salesweave.plans.steps import harmonize_feeds
from salesweave.schema import (
    CANONICAL_COLUMNS,
    LAYOUTS,
    READER_COLUMNS,
    REQUIRED_FIELDS,
)
from salesweave.sources.landing import (
    PROVIDER_PATTERNS,
    read_landed_file_metadata,
    path_matches,
)
from salesweave.sources.tables import read_feeds, read_table
from salesweave.storage import checkpoint


def _layout_diff(layout: Mapping[str, str]) -> Column:
    columns = col("columns")
    missing = (
        when(~arrays_overlap(columns, lit([name, layout[name]])), name)
        for name in sorted(layout)
    )
    extra = array_except(columns, lit([*layout.values(), *CANONICAL_COLUMNS]))
    return struct(
        array_compact(array(*missing)).alias("missing"),
        sort_array(extra).alias("extra"),
    )


def schema_drift(
    files: DataFrame, patterns: Mapping[str, str] = PROVIDER_PATTERNS
) -> DataFrame:
    """Report each landing file's format, record count, and missing or extra columns against its provider's layout."""
    diff = coalesce(
        *(
            when(path_matches(glob), _layout_diff(LAYOUTS[name]))
            for name, glob in patterns.items()
        )
    )
    metadata = read_landed_file_metadata(files, patterns).withColumn(
        "gaps", when(col("format").isNotNull(), diff)
    )
    return metadata.select(
        "file_path",
        coalesce("format", lit("skipped")).alias("format"),
        "record_count",
        col("gaps.missing").alias("missing_columns"),
        col("gaps.extra").alias("extra_columns"),
        arrays_overlap("gaps.missing", lit(list(REQUIRED_FIELDS))).alias(
            "lacks_required"
        ),
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landing file's columns against its provider's layout before a run."""
    return schema_drift(read_table(spark, data_dir, "landing_files"))


def _distinct_value_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count `rows` per provider, column and `raw` value, and add the `cleaned` and `parsed` values as strings.

    Aggregating first means each distinct value is cleaned and parsed only once.
    """
    unpivoted = union_by_name(
        rename_feed(feed, provider).unpivot(
            "__source", list(LAYOUTS[provider]), "column_name", "raw"
        )
        for provider, feed in feeds.items()
    )
    col_name = col("column_name")
    parsed = (
        # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
        when(
            col_name.isin("units", "net_sales"),
            (parse_canonical_column("units", "raw") + 0.0).cast("string"),
        )
        .when(
            col_name == "retail_week_start",
            parse_canonical_column("retail_week_start", "raw").cast("string"),
        )
        .when(
            col_name == "promo_flag",
            parse_canonical_column("promo_flag", "raw").cast("string"),
        )
        .otherwise(col("cleaned"))
    )
    counts = unpivoted.groupBy(col("__source").alias("provider"), col_name, "raw").agg(
        count("*").alias("rows")
    )
    return counts.withColumn("cleaned", clean_text("raw")).withColumn("parsed", parsed)


def column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, repaired, unparseable and distinct values per provider and raw feed column."""
    conditions = {
        "row_count": "true",
        "null_count": "raw IS NULL",
        "blank_count": "raw IS NOT NULL AND cleaned IS NULL",
        "repaired_count": "raw != cleaned",
        "unparsed_count": "cleaned IS NOT NULL AND parsed IS NULL",
    }
    return (
        _distinct_value_counts(feeds)
        .groupBy("provider", "column_name")
        .agg(
            *(
                sum_where(expr(condition), "rows").alias(name)
                for name, condition in conditions.items()
            ),
            count_distinct("parsed").alias("distinct_count"),
            F.max(length("raw")).alias("max_length"),
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the three feeds."""
    return column_profile(read_feeds(spark, data_dir))


def find_unparseable_formats(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Group unparseable dates and numbers by format pattern, masking each digit sequence as a single 9."""
    failed = _distinct_value_counts(feeds).filter(
        "cleaned IS NOT NULL AND parsed IS NULL"
    )
    return failed.groupBy(
        "provider",
        "column_name",
        regexp_replace("cleaned", "[0-9]+", "9").alias("shape"),
    ).agg(F.sum("rows").alias("row_count"), F.min("cleaned").alias("example"))


def feed_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's unparseable formats, to raise with the provider or add as supported date formats."""
    return find_unparseable_formats(read_feeds(spark, data_dir))


def find_duplicate_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find files with exactly the same rows as an earlier file from the same provider, ignoring row order."""
    digests = union_by_name(
        feed.select(
            lit(provider).alias("provider"),
            "source_file",
            "arrived_at",
            row_digest(
                *(name for name in feed.columns if name not in READER_COLUMNS)
            ).alias("digest"),
        )
        for provider, feed in feeds.items()
    )
    files = digests.groupBy("provider", "source_file").agg(
        content_fingerprint("digest").alias("content"),
        count("*").alias("row_count"),
        F.min("arrived_at").alias("arrived_at"),
    )
    files = checkpoint(files)
    originals = files.groupBy("provider", "content").agg(
        F.min(struct("arrived_at", "source_file"))["source_file"].alias(
            "original_file"
        ),
        count("*").alias("files"),
    )
    duplicates = null_safe_join(
        files, originals.filter("files > 1"), ["provider", "content"]
    ).filter("source_file != original_file")
    return duplicates.select("provider", "source_file", "original_file", "row_count")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files resent under a new name, which a run would double-count."""
    return find_duplicate_files(read_feeds(spark, data_dir))


def find_delivery_gaps(df: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Find the first missing week after a provider reported a retailer for `lookback_weeks` consecutive weeks."""
    counts = df.groupBy("__source", "retailer", monday_of().alias("week")).count()
    weekly_counts = checkpoint(counts).dropna()
    series_window = Window.partitionBy("__source", "retailer").orderBy(week_number())
    trailing_window = series_window.rangeBetween(1 - lookback_weeks, 0)
    next_week = date_add("week", 7)
    expected = weekly_counts.select(
        "__source",
        "retailer",
        next_week.alias("week"),
        avg("count").over(trailing_window).alias("expected_rows"),
        (count("*").over(trailing_window) == lookback_weeks).alias("is_steady"),
        lead("week").over(series_window).eqNullSafe(next_week).alias("was_delivered"),
    )
    latest_weeks = weekly_counts.groupBy("__source").agg(
        F.max("week").alias("latest_week")
    )
    gaps = lookup_join(
        expected.filter("is_steady AND NOT was_delivered"), latest_weeks, ["__source"]
    )
    provider_counts = weekly_counts.groupBy("retailer", "week").agg(
        count("*").cast("int").alias("other_providers")
    )
    report = null_safe_join(
        gaps.filter("week <= latest_week"),
        provider_counts,
        ["retailer", "week"],
        "left",
    )
    return report.select(
        "__source", "retailer", "week", "expected_rows", "other_providers"
    ).fillna(0)


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weeks in which a provider has no rows for a retailer it regularly reports."""
    return find_delivery_gaps(harmonize_feeds(spark, data_dir))


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find retailers and products that account for at least `min_share` of a provider's rows.

    Results are approximate and may include keys up to `tolerance` below that share.
    Each task keeps a fixed-size frequent-items sketch, and only the sketches are shuffled.
    """
    # The sketch error is at most 3.5 / max_items of the row count; this size keeps it under half the tolerance.
    max_items = int(8 / tolerance)
    threshold = min_share - tolerance / 2
    sketches = (
        f"'{name}', approx_top_k({name}, {int(1 / threshold) + 1}, {max_items})"
        for name in ("retailer", "upc")
    )
    provider_stats = df.groupBy("__source").agg(
        count("*").alias("total_rows"),
        expr(f"map({', '.join(sketches)})").alias("heaviest"),
    )
    top_k = provider_stats.select(
        "__source", explode("heaviest").alias("key_column", "found"), "total_rows"
    )
    counts = top_k.selectExpr(
        "__source",
        "key_column",
        "inline(found) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return counts.filter(
        col("key_value").isNotNull()
        & (col("estimated_rows") >= threshold * col("total_rows"))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent keys in each provider's feed, to detect skew or abnormally large deliveries."""
    return find_heavy_hitters(harmonize_feeds(spark, data_dir))
