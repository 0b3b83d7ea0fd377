"""Streaming sales curation, from complete landing files or from raw feed rows in any order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from salesweave.functions.columns import sum_columns
from salesweave.operators.enrich import Masters
from salesweave.operators.harmonize import union_by_name
from salesweave.operators.metrics import with_unit_price
from salesweave.operators.validate import rejected_rows, valid_rows
from salesweave.plans.curation import Curator, stage_deduped_rows
from salesweave.plans.settings import DEFAULT_SETTINGS, Settings
from salesweave.schema import CANONICAL_COLUMNS, CURATED_COLUMNS, LINEAGE
from salesweave.session import run_concurrently
from salesweave.sinks.dead_letters import DeadLetterSink
from salesweave.sinks.partitioned import BucketedTable, PartitionedTable, in_place
from salesweave.sources.landing import read_landed_feeds
from salesweave.sources.tables import read_feeds, read_masters, read_table
from salesweave.storage import (
    empty_table,
    new_scratch_path,
    scratch_table,
    written_ahead,
)
from salesweave.streaming.job import TableReplay, StreamingJob

# Streaming output omits market_share because the next micro-batch would make it stale.
STREAMED_COLUMNS = tuple(name for name in CURATED_COLUMNS if name != "market_share")


class LandingIngest(StreamingJob):
    """Deduplicate landing files and append valid rows to `curated` and rejected rows to `dead_letters`, exactly once.

    Files arrive complete and the source file is part of the deduplication key, so micro-batches are independent and
    the job is stateless.
    """

    def __init__(
        self,
        files: DataFrame,
        masters: Masters,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(files.sparkSession, folder)
        if "__source_file" not in settings.dedupe_key:
            raise ValueError(
                "Files can only be curated one by one if the deduplication key includes __source_file."
            )
        self.files = files
        self._master_columns = [
            name for master in masters.cleaned().values() for name in master.columns
        ]
        self.curator = Curator.prepare(self.spark, masters, settings)
        template_df = self._winners(empty_table(self.spark, files.schema))
        self.curated = PartitionedTable.like(
            self._curated(template_df), f"{folder}/curated", **settings.layout
        )
        self.dead_letters = DeadLetterSink.like(template_df, f"{folder}/dead_letters")

    def _winners(self, files: DataFrame) -> DataFrame:
        settings = self.curator.settings
        # Columns referenced by the settings must exist in every micro-batch, even if its files lack them.
        extra_cols = sorted(
            {*settings.dedupe_key, *settings.required_fields}
            - {*CURATED_COLUMNS, *self._master_columns}
        )
        return self.curator.winners(
            self.curator.harmonize(read_landed_feeds(files, extras=extra_cols))
        )

    @staticmethod
    def _curated(deduped_df: DataFrame) -> DataFrame:
        return with_unit_price(valid_rows(deduped_df)).select(*STREAMED_COLUMNS)

    def process(self, files: DataFrame, batch_id: int) -> None:
        append_args = (f"batch-{batch_id}", self.curator.settings.dedupe_key)
        with stage_deduped_rows(self._winners(files)) as deduped_df:
            run_concurrently(
                self.spark,
                lambda: self.curated.append_once(
                    self._curated(deduped_df), *append_args
                ),
                lambda: self.dead_letters.append_once(
                    rejected_rows(deduped_df), *append_args
                ),
            )

    def _writer(self) -> DataStreamWriter:
        return self.files.writeStream.foreachBatch(self.process)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files as a stream, then aggregate both outputs by file, week and outcome."""
    replay = TableReplay(
        {"files": read_table(spark, data_dir, "landing_files")}, "arrived_at"
    )
    job = LandingIngest(
        replay.streams["files"],
        read_masters(spark, data_dir),
        new_scratch_path(spark, "landing-ingest"),
    )
    replay.run(job)
    group_keys = ("__source_file", "fiscal_week")
    curated_df = job.curated.read().selectExpr(
        *group_keys, "'curated' AS outcome", "units", "net_sales"
    )
    rejected_df = job.dead_letters.read().selectExpr(
        *group_keys, "rejection_reason AS outcome"
    )
    grouped = union_by_name([curated_df, rejected_df]).groupBy(*group_keys, "outcome")
    return grouped.agg(
        count("*").alias("row_count"), *sum_columns("units", "net_sales")
    )


class CuratedRows(StreamingJob):
    """Upsert the top-ranked row for each key into `curated` if it is valid, or into `rejected` otherwise.

    The two tables hold the job's state, with each week bucketed by key. The number of `buckets` is fixed on the first
    start, so choose it to keep each bucket around 1 GB. Each micro-batch is deduplicated against the existing rows in
    the affected buckets, and only those are rewritten. Duplicates do not change the result, so replays are idempotent.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        masters: Masters,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        buckets: int = 8,
    ) -> None:
        super().__init__(next(iter(feeds.values())).sparkSession, folder)
        if settings.partition_column not in settings.dedupe_key:
            raise ValueError(
                "Winners can only be kept up to date if the partition column is in the deduplication key."
            )
        self.curator = Curator.prepare(self.spark, masters, settings, lean=True)
        required_cols = (
            *LINEAGE,
            *CANONICAL_COLUMNS,
            *settings.dedupe_key,
            *settings.required_fields,
        )
        self.rows = self.curator.harmonize(feeds).select(*dict.fromkeys(required_cols))
        # Store the ranking columns so existing rows can be ranked against later arrivals.
        self.stored_columns = [*self.rows.columns, *self.curator.master_order]
        template_df = self.curator.winners(empty_table(self.spark, self.rows.schema))
        template_df = template_df.select(*self.stored_columns, "rejection_reason")
        layout = settings.layout | {
            "bucket_by": settings.dedupe_key,
            "buckets": self._first_choice("buckets", buckets),
        }
        self.curated = BucketedTable.like(
            with_unit_price(valid_rows(template_df)), f"{folder}/curated", **layout
        )
        self.rejected = BucketedTable.like(template_df, f"{folder}/rejected", **layout)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_table(
            self.curator.candidates(rows, self.curator.profile(rows))
        ) as candidates_df:
            affected_partitions = self.curated.folders_of(candidates_df)
            existing_dfs = (
                table.read_folders(affected_partitions)
                for table in (self.curated, self.rejected)
            )
            merged_df = self.curator.settle_stored(
                union_by_name([*existing_dfs, candidates_df])
            )
            output_df = merged_df.select(*self.stored_columns, "rejection_reason")
            with written_ahead(output_df, f"{self.folder}/pending.json") as staged_df:
                deduped_df = in_place(staged_df)
                run_concurrently(
                    self.spark,
                    lambda: self.curated.replace_folders(
                        with_unit_price(valid_rows(deduped_df)), affected_partitions
                    ),
                    lambda: self.rejected.replace_folders(
                        rejected_rows(deduped_df), affected_partitions
                    ),
                )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.process)


def stream_curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds and return the resulting table of deduplicated, valid rows."""
    replay = TableReplay(read_feeds(spark, data_dir), "arrived_at")
    masters = read_masters(spark, data_dir)
    folder = new_scratch_path(spark, "curated-rows")
    job = CuratedRows(replay.streams, masters, folder, buckets=replay.buckets_per_week)
    replay.run(job)
    return job.curated.read().select(*STREAMED_COLUMNS)
