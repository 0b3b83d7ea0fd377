"""Define a run's three output tables and derive their contents from the deduplicated rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from salesweave.functions.columns import quoted, sum_columns
from salesweave.operators.metrics import (
    market_keys,
    summary_keys,
    empty_summary,
    totals_by_partition,
    with_share_of_totals,
    with_unit_price,
)
from salesweave.operators.pieces import lookup_fits_in_tasks, summarize_splits
from salesweave.operators.validate import valid_rows
from salesweave.plans.settings import Outputs, Settings
from salesweave.schema import CURATED_COLUMNS
from salesweave.sinks.dead_letters import DeadLetterSink
from salesweave.sinks.partitioned import PartitionedTable
from salesweave.storage import ORIGIN, checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """A run's output tables. `keys` are the aggregate's grouping keys: the week and the dimensions in the data."""

    keys: tuple[str, ...]
    curated: PartitionedTable
    aggregate: PartitionedTable
    dead_letters: DeadLetterSink

    @classmethod
    def plan(
        cls,
        deduped_df: DataFrame,
        outputs: Outputs,
        settings: Settings,
        run_date: date | None,
    ) -> Publication:
        """Resolve the schemas without running a job, so that an invalid partition column fails before any write."""
        valid_df = valid_rows(deduped_df)
        keys = tuple(summary_keys(valid_df.columns, settings.dimensions))
        schema_df = (
            with_unit_price(valid_df)
            .withColumn("market_share", lit(None).cast("double"))
            .select(*CURATED_COLUMNS)
        )
        return cls(
            keys,
            PartitionedTable.like(
                schema_df, outputs.curated, sort_by=("upc",), **settings.layout
            ),
            PartitionedTable.like(
                empty_summary(valid_df, keys), outputs.aggregate, **settings.layout
            ),
            DeadLetterSink.like(deduped_df, outputs.dead_letters, run_date),
        )

    def summed(self, valid_df: DataFrame) -> DataFrame:
        """Aggregate units, sales and `_rows` by `keys`. All totals and counts are derived from this single pass."""
        grouped = valid_df.groupBy(*map(quoted, self.keys))
        return checkpoint(
            grouped.agg(*sum_columns("units", "net_sales"), count("*").alias("_rows"))
        )

    def sales_of(
        self, valid_df: DataFrame, summary_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the curated and aggregate rows, with market shares computed from the same market totals."""
        totals = totals_by_partition(
            summary_df, market_keys(self.keys), self.curated.folder_column, "_rows"
        )
        return with_unit_price(with_share_of_totals(valid_df, totals)), with_unit_price(
            with_share_of_totals(summary_df, totals)
        )

    def derive(self, valid_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Apply `summed`, then `sales_of`. Staged splits mostly clustered by output partition are not shuffled."""
        market_cols = market_keys(self.keys)
        partition_col = self.curated.folder_column
        if (
            partition_col in market_cols
            and self.curated.lie_together(valid_df)
            and lookup_fits_in_tasks(valid_df, market_cols)
        ):
            summary_df, totals = summarize_splits(
                valid_df, self.keys, market_cols, partition_col
            )
            return (
                summary_df,
                with_unit_price(with_share_of_totals(valid_df, totals)),
                with_unit_price(summary_df),
            )
        summary_df = self.summed(valid_df)
        return summary_df, *self.sales_of(valid_df.drop(ORIGIN), summary_df)

    def recovered(self) -> Publication:
        """Complete any correction that crashed while replacing table files, and return self."""
        self.curated.recover()
        self.dead_letters.recover()
        return self

    def restate(self, valid_df: DataFrame, weeks: Sequence[str]) -> None:
        """Overwrite the `weeks` partitions with `valid_df`, recomputing shares and totals.

        The aggregate is written first: until the curated rows are replaced, a retry still detects the pending changes.
        `valid_df` may read from the curated table. It is evaluated twice, both times before any curated file is
        replaced, so it should be backed by materialized data.
        """
        if not weeks:
            return
        _, curated_df, aggregate_df = self.derive(valid_df)
        self.aggregate.replace_folders(aggregate_df, weeks)
        self.curated.rewrite_folders(curated_df, weeks)
        log.info("Replaced %d week(s): %s", len(weeks), ", ".join(map(str, weeks)))
