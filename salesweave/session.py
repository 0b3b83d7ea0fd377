"""Helpers for building a tuned Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew unless outliers are tracked exactly.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run exceeds the default codegen cache of 100 classes, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
# Enough for a year of weekly partitions. Parquet shares a bounded memory pool among all open writers.
_MAX_CONCURRENT_WRITERS = 56


def build_session(
    app_name: str = "salesweave", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session using RECOMMENDED_SETTINGS, with `overrides` taking precedence."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks write multiple output partitions concurrently instead of sorting, unless already configured."""
    if spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, str(_MAX_CONCURRENT_WRITERS))


def max_partitions_per_task(spark: SparkSession) -> int:
    """Return the output partition limit per task. Spark falls back to sorting once the last writer is open."""
    return (
        int(spark.conf.get(_CONCURRENT_WRITERS_SETTING, "0")) or _MAX_CONCURRENT_WRITERS
    ) - 1


@contextmanager
def joins_within_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins reuse partitioning on a subset of the join keys, unless already configured."""
    if spark.conf.get(_CO_PARTITION_KEYS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_CO_PARTITION_KEYS_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.unset(_CO_PARTITION_KEYS_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in argument order. If one action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
