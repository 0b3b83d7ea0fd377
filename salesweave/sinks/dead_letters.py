"""Dead-letter sink that stores rejected rows as JSON Lines for manual inspection and later replay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from salesweave.operators.joins import Lookup
from salesweave.sinks.partitioned import ORIGIN, PartitionedTable
from salesweave.storage import empty_table, exists, literal_path

# Write null fields explicitly and preserve microsecond precision in timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def today_utc() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class DeadLetterSink(PartitionedTable):
    """UTF-8 JSON Lines at `<path>/run_date=YYYYMMDD/`. Writes to `run_date` (default: today) and reads all dates."""

    run_date: date | None = None

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, run_date: date | None = None
    ) -> DeadLetterSink:
        schema = StructType(
            [*rows.drop("run_date").schema, StructField("run_date", StringType())]
        )
        return cls(rows.sparkSession, path, schema, "run_date", run_date=run_date)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("json")
            .schema(self.schema)
            .options(mode="FAILFAST", **_JSON_OPTIONS)
        )

    def _dated(self, rows: DataFrame) -> DataFrame:
        default_run_date = lit(f"{self.run_date or today_utc():%Y%m%d}")
        return (
            rows
            if "run_date" in rows.columns
            else rows.withColumn("run_date", default_run_date)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rows read from storage need no rebalance: their splits are reasonably sized and span few dates.
        output_df = (
            rows.drop(ORIGIN) if ORIGIN in rows.columns else rows.hint("rebalance")
        )
        return (
            self._dated(output_df)
            .write.format("json")
            .partitionBy("run_date")
            .options(**_JSON_OPTIONS)
        )

    def _with_stored_columns(self, dates: Sequence[str]) -> DeadLetterSink:
        """Return a copy whose schema includes columns other runs wrote on `dates`, so a rewrite preserves them."""
        partition_paths = [
            partition_path
            for day in dates
            if exists(self.spark, partition_path := f"{self.path}/run_date={day}")
        ]
        inferred_schema = self.spark.read.json(
            list(map(literal_path, partition_paths))
        ).schema
        known_columns = {name.lower() for name in self.schema.names}
        return replace(
            self,
            schema=StructType(
                [
                    *self.schema,
                    *(
                        f
                        for f in inferred_schema
                        if f.name.lower() not in known_columns
                    ),
                ]
            ),
        )

    def exchange(self, stale_keys: Lookup, new_df: DataFrame | None = None) -> None:
        """Delete the records matching `stale_keys` and insert `new_df`. Only affected partitions are rewritten."""
        new_df = self._dated(
            empty_table(self.spark, self.schema) if new_df is None else new_df
        )
        dates = self.folders_of(stale_keys.join(self.read(), "left_semi"))
        if not dates:
            self.append(new_df)
            return
        dates = sorted({*dates, *self.folders_of(new_df)})
        table = self._with_stored_columns(dates)
        retained_df = stale_keys.join(table.read_folders(dates), "left_anti")
        table.rewrite_folders(
            retained_df.unionByName(new_df, allowMissingColumns=True), dates
        )
