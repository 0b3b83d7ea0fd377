"""Outputs written after the curated rows. They are persisted in advance so that a restart can skip curation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesweave.operators.slices import SLICE
from salesweave.plans.report import Counts
from salesweave.session import run_concurrently
from salesweave.sinks.partitioned import in_place
from salesweave.storage import (
    ORIGIN,
    exists,
    literal_path,
    read_json_metadata,
    save_ahead,
    write_note,
)


@dataclass(frozen=True)
class SecondaryOutputs:
    """A run's counts and the `rows` of its two smaller outputs, keyed by output name."""

    counts: Counts
    rows: Mapping[str, DataFrame]

    def save(
        self, spark: SparkSession, manifest_path: str
    ) -> tuple[Callable[[], None], ...]:
        """Write the rows to the shared directory and list them in a manifest. Return callbacks that delete them."""
        write_jobs = (
            partial(save_ahead, df.drop(SLICE, ORIGIN)) for df in self.rows.values()
        )
        paths, cleanup_callbacks = zip(*run_concurrently(spark, *write_jobs))
        write_note(
            spark,
            manifest_path,
            {"counts": list(self.counts.items()), "rows": dict(zip(self.rows, paths))},
        )
        return cleanup_callbacks

    @classmethod
    def load(cls, spark: SparkSession, manifest_path: str) -> SecondaryOutputs | None:
        """Load the saved outputs. Return None if the manifest is missing or any output is missing or incomplete."""
        manifest = read_json_metadata(spark, manifest_path)
        if not manifest or not all(
            exists(spark, f"{path}/_SUCCESS") for path in manifest["rows"].values()
        ):
            return None
        dfs = {
            output: in_place(spark.read.parquet(literal_path(path)))
            for output, path in manifest["rows"].items()
        }
        return cls({tuple(key): n for key, n in manifest["counts"]}, dfs)
