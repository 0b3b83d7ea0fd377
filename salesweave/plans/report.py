"""Run report counts, keyed by (metric, scope).

rows_loaded and files_loaded are scoped by provider. The scope `all` is used for aggregated and for joined (rows after
the master joins), which breaks down into dropped, rejected and curated. curated_written and aggregate_written are
scoped by output partition value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from salesweave.functions.columns import column
from salesweave.operators.validate import is_valid
from salesweave.schema import PROVIDERS
from salesweave.storage import read_json_metadata, write_note

Counts = dict[tuple[str, str | None], int]


def count_intake(deduped_df: DataFrame) -> Counts:
    """Compute ingestion metrics from stored count columns, so feeds are not re-read and retries cannot distort them."""
    per_file_df = deduped_df.groupBy("__source_file").agg(
        *(
            F.sum(col("_feed_rows")[index]).alias(provider)
            for index, provider in enumerate(PROVIDERS)
        ),
        F.sum("_pairings").alias("joined"),
        F.sum(col("_pairings") - 1).alias("dropped"),
        count_if(~is_valid()).alias("rejected"),
        count_if(is_valid()).alias("curated"),
    )
    agg_exprs = {
        ("rows_loaded", provider): f"sum({provider})" for provider in PROVIDERS
    }
    agg_exprs |= {
        ("files_loaded", provider): f"count_if({provider} > 0)"
        for provider in PROVIDERS
    }
    agg_exprs |= {
        (metric, "all"): f"sum({metric})"
        for metric in ("joined", "dropped", "rejected", "curated")
    }
    return {
        key: value or 0
        for key, value in zip(
            agg_exprs, per_file_df.selectExpr(*agg_exprs.values()).first()
        )
    }


def count_files(df: DataFrame) -> Counts:
    """Count files per provider in harmonized rows. Use when cross-file deduplication may drop all of a file's rows."""
    file_counts = dict(
        df.select("__source", "__source_file")
        .distinct()
        .groupBy("__source")
        .count()
        .collect()
    )
    return {
        ("files_loaded", provider): file_counts.get(provider, 0)
        for provider in PROVIDERS
    }


def count_rows_by_partition(summary_df: DataFrame, partition_col: str) -> Counts:
    """Count curated and aggregate rows per partition from the result of `Publication.summed`."""
    stats = (
        summary_df.groupBy(column(partition_col).cast("string"))
        .agg(F.sum("_rows"), count("*"))
        .collect()
    )
    counts = {("aggregated", "all"): sum(num_groups for _, _, num_groups in stats)}
    counts |= {
        ("curated_written", partition): num_rows for partition, num_rows, _ in stats
    }
    return counts | {
        ("aggregate_written", partition): num_groups
        for partition, _, num_groups in stats
    }


def save_report(spark: SparkSession, path: str, counts: Counts) -> None:
    write_note(
        spark,
        path,
        [
            {"metric": metric, "scope": scope, "n": n}
            for (metric, scope), n in counts.items()
        ],
    )


def load_report(spark: SparkSession, path: str) -> Counts:
    """Load the counts saved at `path`, or return an empty dict if there are none."""
    return {
        (entry["metric"], entry["scope"]): entry["n"]
        for entry in read_json_metadata(spark, path) or ()
    }
