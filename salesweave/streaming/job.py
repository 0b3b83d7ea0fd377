"""Base class for streaming jobs, and utilities for replaying stored tables through them."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from threading import Lock, Thread
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesweave.session import shuffle_partitions, run_concurrently
from salesweave.storage import (
    new_scratch_path,
    literal_path,
    make_folder,
    read_json_metadata,
    write_note,
)

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 2
_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Keep state off-heap in one RocksDB instance per partition, with changelog checkpointing on and row counting off.
_ROCKSDB_STATE = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_start_lock = Lock()


class DroppedRowsError(RuntimeError):
    """Raised when Spark drops late rows that are older than the watermark."""


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply `state_partitions` and defaults for unset configs, so a query picks them up at startup."""
    with _start_lock:
        defaults = {
            # No job emits output on a watermark advance alone, so state eviction can wait for the next micro-batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **({} if spark.conf.get(_STATE_STORE, None) else _ROCKSDB_STATE),
        }
        overrides = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        overrides |= {_PARTITIONS: str(state_partitions)} if state_partitions else {}
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _dropped_rows(query: StreamingQuery) -> int:
    return sum(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and outputs under a single `folder` on shared storage."""

    has_watermark = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def _first_choice(self, name: str, value: Any) -> Any:
        """Return a persisted setting that the job's state depends on, initializing it to `value` on the first run."""
        metadata_path = f"{self.folder}/{name}.json"
        if (stored_value := read_json_metadata(self.spark, metadata_path)) is None:
            write_note(self.spark, metadata_path, stored_value := value)
        return stored_value

    def _stop_on_dropped_rows(self, query: StreamingQuery) -> None:
        while query.isActive and not _dropped_rows(query):
            time.sleep(_POLL_INTERVAL_SECONDS)
        if query.isActive:
            log.error(
                "Stopping %s: %d row(s) came too late for its watermark.",
                self.folder,
                _dropped_rows(query),
            )
            query.stop()

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a `trigger` (e.g. processingTime), process all available data and stop.

        `state_partitions` defaults to spark.sql.shuffle.partitions and cannot be changed after the first start.
        With an explicit trigger, a watermarked job logs an error and stops as soon as a late row is dropped.
        """
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _stream_settings(self.spark, state_partitions):
            query = writer.trigger(**(trigger or {"availableNow": True})).start()
        if self.has_watermark and trigger:
            Thread(target=self._stop_on_dropped_rows, args=[query], daemon=True).start()
        return query

    def run(self, state_partitions: int | None = None, **trigger) -> None:
        """Start the query and await termination. Raise DroppedRowsError if any late rows were dropped."""
        query = self.start(state_partitions, **trigger)
        query.awaitTermination()
        if dropped := _dropped_rows(query):
            raise DroppedRowsError(
                f"{dropped} row(s) came too late for {self.folder}; load them with more disorder."
            )

    def catch_up(self, state_partitions: int | None = None) -> None:
        self.run(state_partitions)


class TableReplay:
    """Replay stored tables as file streams to backfill a streaming job with historical data."""

    def __init__(self, tables: Mapping[str, DataFrame], time_column: str) -> None:
        self.tables = tables
        self.time_column = time_column
        self.spark = next(iter(tables.values())).sparkSession
        self.inbox = new_scratch_path(self.spark, "inbox")
        self.streams = {}
        for name, df in tables.items():
            source_path = f"{self.inbox}/{name}"
            make_folder(self.spark, source_path)
            self.streams[name] = self.spark.readStream.schema(df.schema).parquet(
                literal_path(source_path)
            )

    @cached_property
    def row_count(self) -> int:
        return sum(df.count() for df in self.tables.values())

    @property
    def buckets_per_week(self) -> int:
        """Bucket count targeting about five million rows per bucket, assuming the tables span one year."""
        return self.row_count // (52 * 5_000_000) + 2

    def deliver(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.inbox}/{name}", mode="append")

    def run(
        self,
        job: StreamingJob,
        num_batches: int = 3,
        rows_per_state_partition: int = 100_000,
    ) -> None:
        """Replay all rows in time order, in roughly equal batches, resuming the job from its checkpoint for each.

        For a new job, the number of state partitions is based on table size rather than the current executor count.
        """
        epoch_micros = expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {self.time_column})"
        )
        times_df = reduce(
            DataFrame.union,
            (df.select(epoch_micros.alias("moment")) for df in self.tables.values()),
        )
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        boundaries = sorted(
            set(
                times_df.agg(percentile_approx("moment", quantiles, 100)).first()[0]
                or []
            )
        )[:-1]
        state_partitions = min(
            self.row_count // rows_per_state_partition + 2,
            shuffle_partitions(self.spark),
        )
        batch_index_col = sum(
            ((epoch_micros > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        for batch_index in range(len(boundaries) + 1):
            batch_dfs = {
                name: df.filter(batch_index_col == batch_index)
                for name, df in self.tables.items()
            }
            run_concurrently(
                self.spark,
                *(partial(self.deliver, name, df) for name, df in batch_dfs.items()),
            )
            job.catch_up(state_partitions)
