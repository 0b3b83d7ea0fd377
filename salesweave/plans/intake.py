"""Ingest a file delivery, quarantining malformed CSV files in full and recording an outcome for every file."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from salesweave.operators.harmonize import union_by_name
from salesweave.operators.joins import lookup_join
from salesweave.plans.publication import Publication
from salesweave.sources.decode import decode_bytes
from salesweave.sources.file_tables import read_file_metadata
from salesweave.sources.folders import FileListing
from salesweave.storage import checkpoint, text_table

log = logging.getLogger(__name__)


def quarantine_malformed_files(
    spark: SparkSession,
    patterns: Mapping[str, str | None],
    quarantine_dir: str,
    **options,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return each provider's raw feed without malformed files, and (file_path, outcome, record_count) for all files.

    The outcome is skipped, bad_encoding, open_quote, long_record or read. Malformed files are left in place, and
    a copy is appended to `quarantine_dir` as Parquet rows of (file_path, part, content), partitioned by `fault`.
    Validation requires a full scan of all files. See `read_files` for the options.
    """
    listings = {
        provider: FileListing.find(spark, pattern)
        for provider, pattern in patterns.items()
    }
    metadata_df = checkpoint(
        reduce(
            DataFrame.union,
            (read_file_metadata(x.files(), tolerant=True) for x in listings.values()),
        )
    )
    malformed_df = (
        metadata_df.filter("fault IS NOT NULL").select("file_path", "fault").distinct()
    )
    errors = dict(malformed_df.collect())
    for path, error in sorted(errors.items()):
        log.warning("Setting aside %s: %s", path, error)
    if errors:
        files_df = union_by_name(
            listing.without(listing.sizes.keys() - errors.keys()).files()
            for listing in listings.values()
        )
        content_df = files_df.mapInArrow(
            decode_bytes, "file_path string, part bigint, content binary"
        )
        lookup_join(content_df, malformed_df, ["file_path"]).write.parquet(
            quarantine_dir, mode="append", partitionBy="fault"
        )

    skipped_df = text_table(
        spark,
        "file_path",
        [path for listing in listings.values() for path in listing.skipped],
    )
    validated_df = metadata_df.selectExpr(
        "file_path", "ifnull(fault, 'read') AS outcome", "record_count"
    )
    feeds = {
        provider: listing.without(errors).records(**options)
        for provider, listing in listings.items()
    }
    return feeds, union_by_name(
        [validated_df, skipped_df.withColumn("outcome", lit("skipped"))]
    )


def with_output_row_counts(outcomes_df: DataFrame, tables: Publication) -> DataFrame:
    """Add the `curated_rows` and `rejected_rows` output counts for each file that was read."""
    for name, table in (
        ("curated_rows", tables.curated),
        ("rejected_rows", tables.dead_letters),
    ):
        counts_df = (
            table.read().groupBy(col("__source_file").alias("file_path")).count()
        )
        row_count = when(col("outcome") == "read", zeroifnull("count"))
        outcomes_df = (
            outcomes_df.join(counts_df, "file_path", "left")
            .withColumn(name, row_count)
            .drop("count")
        )
    return outcomes_df
