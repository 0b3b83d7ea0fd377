"""Weekly aggregates, updated incrementally as rows arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit
from pyspark.sql.streaming import DataStreamWriter

from salesweave.functions.columns import quoted, sum_where, sum_columns
from salesweave.functions.weeks import monday_of
from salesweave.operators.dedupe import keep_last
from salesweave.operators.harmonize import harmonize
from salesweave.operators.metrics import (
    market_keys,
    summary_keys,
    empty_summary,
    totals_by_partition,
    with_share_of_totals,
    with_unit_price,
)
from salesweave.schema import DEFAULT_DIMENSIONS, LINEAGE
from salesweave.session import run_concurrently
from salesweave.sinks.dead_letters import DeadLetterSink
from salesweave.sinks.partitioned import BucketedTable, PartitionedTable
from salesweave.sources.tables import read_feeds, read_history
from salesweave.storage import (
    empty_table,
    new_scratch_path,
    read_json_metadata,
    write_note,
    written_ahead,
)
from salesweave.streaming.job import TableReplay, StreamingJob


class BrandShare(StreamingJob):
    """Incrementally maintain weekly brand sales and market shares in the `aggregate` table.

    Lateness is unbounded, so running sums in Spark's state store could never be evicted. They are stored only in the
    table, with `exact_sales` typed as the sum of the input, and each micro-batch is added to them. Each week is
    bucketed by market, with the number of `buckets` fixed on the first start. Only affected buckets are rewritten,
    which also updates the shares of the other brands in those markets.
    """

    def __init__(
        self,
        sales_df: DataFrame,
        folder: str,
        dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
        buckets: int = 8,
    ) -> None:
        super().__init__(sales_df.sparkSession, folder)
        self.sales = sales_df
        self.keys = summary_keys(sales_df.columns, dimensions)
        layout = {
            "bucket_by": tuple(market_keys(self.keys)),
            "buckets": self._first_choice("buckets", buckets),
        }
        self.exact_type = (
            empty_table(self.spark, sales_df.schema)
            .agg(F.sum("net_sales"))
            .schema[0]
            .dataType
        )
        template_df = empty_summary(sales_df, self.keys).withColumn(
            "exact_sales", lit(None).cast(self.exact_type)
        )
        self.aggregate = BucketedTable.like(
            template_df, f"{folder}/aggregate", **layout
        )

    def _summed(self, rows: DataFrame, sales_col: str) -> DataFrame:
        exact_sales = F.sum(sales_col).cast(self.exact_type).alias("exact_sales")
        return rows.groupBy(*map(quoted, self.keys)).agg(
            *sum_columns("units"), exact_sales
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. A retry writes the staged totals, or is a no-op if the batch completed."""
        pending_path = f"{self.folder}/pending.json"
        applied_path = f"{self.folder}/applied.json"
        if read_json_metadata(
            self.spark, applied_path
        ) == batch_id and not read_json_metadata(self.spark, pending_path):
            return
        delta_df = self._summed(rows, "net_sales").persist()
        try:
            existing_df = self.aggregate.read_folders(
                self.aggregate.folders_of(delta_df)
            ).select(*map(quoted, delta_df.columns))
            with written_ahead(
                self._summed(existing_df.union(delta_df), "exact_sales"), pending_path
            ) as totals_df:
                sales_df = totals_df.withColumn(
                    "net_sales", col("exact_sales").cast("double")
                )
                market_totals = totals_by_partition(
                    sales_df, market_keys(self.keys), self.aggregate.folder_column
                )
                self.aggregate.replace_folders(
                    with_unit_price(with_share_of_totals(sales_df, market_totals))
                )
                write_note(self.spark, applied_path, batch_id)
        finally:
            delta_df.unpersist()

    def _writer(self) -> DataStreamWriter:
        return self.sales.writeStream.foreachBatch(self.process)


def stream_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales history and return the resulting weekly brand sales and market shares."""
    replay = TableReplay({"history": read_history(spark, data_dir)}, "loaded_at")
    job = BrandShare(
        replay.streams["history"],
        new_scratch_path(spark, "brand-share"),
        buckets=replay.buckets_per_week,
    )
    replay.run(job)
    return job.aggregate.read().drop("bucket", "exact_sales")


class WeeklyClose(StreamingJob):
    """Close each provider's week `deadline_days` after its Monday. Route late rows to `late`, undated to `undated`.

    Lateness is based on each row's arrival time rather than a watermark, so it is independent of processing order.
    Each micro-batch appends its subtotals to `ledger` exactly once, and `totals` aggregates them.
    """

    def __init__(
        self, feeds: Mapping[str, DataFrame], folder: str, deadline_days: int = 28
    ) -> None:
        super().__init__(next(iter(feeds.values())).sparkSession, folder)
        is_late = col("arrived_at").cast("date") >= date_add("week", deadline_days)
        self.rows = (
            harmonize(feeds)
            .withColumn("week", monday_of())
            .withColumn("is_late", is_late)
        )
        template_df = empty_table(self.spark, self.rows.schema)
        self.ledger = PartitionedTable.like(
            self._subtotals(template_df), f"{folder}/ledger", folder_column="__source"
        )
        self.late = PartitionedTable.like(
            template_df.drop("is_late"), f"{folder}/late", folder_column="__source"
        )
        self.undated = DeadLetterSink.like(
            self._undated(template_df), f"{folder}/undated"
        )

    @staticmethod
    def _subtotals(rows: DataFrame) -> DataFrame:
        is_late = col("is_late")
        has_sales = col("net_sales") > 0
        return (
            rows.dropna(subset=["week"])
            .groupBy("__source", "week")
            .agg(
                count_if(~is_late).alias("on_time_rows"),
                count_if(is_late).alias("late_rows"),
                sum_where(~is_late & has_sales, "net_sales").alias("on_time_sales"),
                sum_where(is_late & has_sales, "net_sales").alias("late_sales"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )

    @staticmethod
    def _undated(rows: DataFrame) -> DataFrame:
        undated_df = rows.filter("week IS NULL").drop("week", "is_late")
        return undated_df.withColumn("rejection_reason", lit("missing_required"))

    def process(self, rows: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        rows.persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.ledger.append_once(
                    self._subtotals(rows), batch_name, ["__source", "week"]
                ),
                lambda: self.late.append_once(
                    rows.filter("is_late"), batch_name, LINEAGE
                ),
                lambda: self.undated.append_once(
                    self._undated(rows), batch_name, LINEAGE
                ),
            )
        finally:
            rows.unpersist()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.process)

    def totals(self) -> DataFrame:
        """Return on-time and late row counts and sales, plus the latest arrival time, per provider and week."""
        measures = sum_columns(
            "on_time_rows", "late_rows", "on_time_sales", "late_sales"
        )
        grouped = self.ledger.read().groupBy("__source", "week")
        return grouped.agg(*measures, F.max("last_arrival").alias("last_arrival"))


def stream_weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds and return on-time and late totals per provider and week."""
    replay = TableReplay(read_feeds(spark, data_dir), "arrived_at")
    job = WeeklyClose(replay.streams, new_scratch_path(spark, "weekly-close"))
    replay.run(job)
    return job.totals()
