"""Hive-style partitioned tables with idempotent appends and partition-level overwrites."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    pmod,
    regexp_replace,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salesweave.functions.columns import column, quoted
from salesweave.operators.joins import Lookup, null_safe_join
from salesweave.operators.slices import SLICE
from salesweave.session import enable_concurrent_writers, max_partitions_per_task
from salesweave.storage import (
    ORIGIN,
    empty_table,
    exists,
    glob_exists,
    literal_path,
    read_json_metadata,
    save_ahead,
    write_note,
)

COMPRESSIONS = ("snappy", "gzip", "zstd")

# Partition values that Spark would read back as null or skip when listing. They are escaped with a trailing tilde.
_UNSAFE_FOLDER_NAME = r"(?s)\A((?:|__HIVE_DEFAULT_PARTITION__|.*\._COPYING_)~*)"

# Minimum number of rows an input file must contribute to a partition to justify a separate output file.
_SPLIT_ROWS = 10_000


def in_place(stored_df: DataFrame) -> DataFrame:
    """Tag rows with a hash of their input file path, so writes can skip the shuffle for co-located rows."""
    return stored_df.withColumn(
        ORIGIN, xxhash64(stored_df.metadataColumn("_metadata")["file_path"])
    )


def validate_run_id(run_id: str) -> str:
    """Validate that `run_id` is safe to use in file names and glob patterns, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9-]+", run_id):
        raise ValueError(
            f"A run id may hold only letters, digits and hyphens, unlike {run_id!r}."
        )
    return run_id


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at `<path>/<folder_column>=<value>/`. Null values go to Spark's default partition.

    The schema is explicit so that a value like 202501 reads back as a string and a missing table reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folder_column: str = "fiscal_week"
    compression: str = "snappy"
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.folder_column not in self.schema.names:
            raise ValueError(
                f"Cannot partition {self.path} by {self.folder_column!r}: the table has no such column."
            )

    @classmethod
    def like(cls, rows: DataFrame, path: str, **table_options) -> PartitionedTable:
        """Define a table at `path` with the schema of `rows`, without writing any data."""
        return cls(rows.sparkSession, path, rows.schema, **table_options)

    @property
    def _levels(self) -> tuple[str, ...]:
        return (self.folder_column,)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(self.schema)

    def _respell(self, value: Column, pattern: str, replacement: str) -> Column:
        is_string = self.schema[self.folder_column].dataType == StringType()
        return regexp_replace(value, pattern, replacement) if is_string else value

    def _folder_name(self, value: Column) -> Column:
        return self._respell(value, rf"{_UNSAFE_FOLDER_NAME}\z", "$1~")

    def _load(self, pattern: str) -> DataFrame:
        unescaped_value = self._respell(
            column(self.folder_column), rf"{_UNSAFE_FOLDER_NAME}~\z", "$1"
        )
        stored_df = self._reader().option("basePath", self.path).load(pattern)
        return stored_df.withColumn(self.folder_column, unescaped_value).select(
            *map(quoted, self.schema.names)
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*map(quoted, (*self._levels, *self.sort_by)))

    def _pieces(self, rows: DataFrame) -> DataFrame:
        counts_df = rows.groupBy(ORIGIN, *map(quoted, self._levels)).agg(
            count("*").alias("_rows")
        )
        rank = row_number().over(
            Window.partitionBy(ORIGIN).orderBy(
                desc("_rows"), *map(quoted, self._levels)
            )
        )
        return counts_df.withColumn(
            "_is_large",
            (col("_rows") >= _SPLIT_ROWS)
            & (rank <= max_partitions_per_task(self.spark)),
        )

    def _large_pieces(self, rows: DataFrame) -> Lookup:
        return Lookup.of(
            self._pieces(rows).filter("_is_large").drop("_rows", "_is_large"),
            (ORIGIN, *self._levels),
        )

    def lie_together(self, rows: DataFrame) -> bool:
        """Return whether most rows are already co-located and can be written without a shuffle."""
        if ORIGIN not in rows.columns:
            return False
        return bool(
            self._pieces(rows)
            .selectExpr("sum(if(_is_large, _rows, -_rows)) > 0")
            .first()[0]
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by output partition, skipping the shuffle for co-located rows where possible."""
        if SLICE in rows.columns:
            return self._sorted(rows.drop(SLICE, ORIGIN))
        if (
            ORIGIN in rows.columns
            and not (large_groups := self._large_pieces(rows)).is_empty
            and large_groups.fits_broadcast
        ):
            enable_concurrent_writers(rows.sparkSession)
            colocated_df, remaining_df = (
                large_groups.join(rows, how).drop(ORIGIN)
                for how in ("left_semi", "left_anti")
            )
            return colocated_df.union(self._arranged(remaining_df))
        # Rebalancing produces one file per small partition and splits large partitions across tasks by size.
        return self._sorted(
            rows.drop(ORIGIN).hint("rebalance", *map(column, self._levels))
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        input_schema = rows.select(*map(quoted, self.schema.names)).schema
        if input_schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.simpleString()}, not {input_schema.simpleString()}."
            )
        rows = rows.select(
            *map(quoted, self.schema.names),
            *(name for name in (SLICE, ORIGIN) if name in rows.columns),
        )
        clustered_df = self._arranged(
            rows.withColumn(
                self.folder_column, self._folder_name(column(self.folder_column))
            )
        )
        return (
            clustered_df.write.format("parquet")
            .partitionBy(*self._levels)
            .option("compression", self.compression)
        )

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return self._load(literal_path(self.path))

    def folders_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in `rows`. The result is bounded by the table's partition count."""
        return [
            row[0]
            for row in rows.select(quoted(self.folder_column)).distinct().collect()
        ]

    def in_folders(self, partitions: Sequence) -> Column:
        partition_col = column(self.folder_column)
        return partition_col.isin(*partitions) | (
            partition_col.isNull() & lit(None in partitions)
        )

    def read_folders(self, partitions: Sequence) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().filter(self.in_folders(partitions))

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).save(self.path, mode="append")

    def _marker(self, run_id: str) -> str:
        return f"{self.path}/_runs/{validate_run_id(run_id)}"

    def has_run(self, run_id: str) -> bool:
        """Return whether `append_once` has completed for this run."""
        return exists(self.spark, self._marker(run_id))

    def append_once(
        self, rows: DataFrame, run_id: str, key_columns: Sequence[str]
    ) -> None:
        """Append a run's rows idempotently, so retrying after a failure at any point creates no duplicates.

        File names include the run ID, and a commit marker is written on completion. Files without a marker come
        from an interrupted attempt; in that case only the missing rows, matched on `key_columns`, are appended.
        """
        if self.has_run(run_id):
            return
        basename = f"run_{run_id}_part"
        run_files_glob = f"{literal_path(self.path)}/*=*/{basename}-*"
        if glob_exists(self.spark, run_files_glob):
            rows = null_safe_join(
                rows,
                self._load(run_files_glob).select(*map(quoted, key_columns)),
                key_columns,
                "left_anti",
            )
        self._writer(rows).option("mapreduce.output.basename", basename).save(
            self.path, mode="append"
        )
        write_note(self.spark, self._marker(run_id), {"files": f"{basename}-*"})

    def replace_folders(
        self, rows: DataFrame, target_partitions: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in `rows` using dynamic partition overwrite.

        Any of `target_partitions` with no data in `rows` are truncated. All other partitions are left untouched.
        """
        partitions_to_truncate = (
            list(set(target_partitions) - set(self.folders_of(rows)))
            if target_partitions
            else []
        )
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )
        if partitions_to_truncate:
            stale_df = self.read_folders(partitions_to_truncate).select(
                self._folder_name(column(self.folder_column)), *self._levels[1:]
            )
            for partition_values in stale_df.distinct().collect():
                self._overwrite_with_no_rows(partition_values)

    def _overwrite_with_no_rows(self, partition_values: Sequence) -> None:
        """Truncate a partition with a static overwrite, since dynamic overwrite skips partitions with no new rows."""
        partition_spec = ", ".join(
            f"{quoted(column_name)} = :name{index}"
            for index, column_name in enumerate(self._levels)
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) TABLE {{no_rows}}",
            args={
                f"name{index}": value for index, value in enumerate(partition_values)
            },
            table=self._reader()
            .option("partitionOverwriteMode", "static")
            .load(literal_path(self.path)),
            no_rows=empty_table(self.spark, self.schema).drop(*self._levels),
        )

    def rewrite_folders(
        self, rows: DataFrame, target_partitions: Sequence = ()
    ) -> None:
        """Like `replace_folders`, for rows read from the partitions being overwritten. Call `recover` before reading.

        The rows are staged and recorded in a pending marker first, so a crash during the overwrite loses no data.
        """
        has_origin = ORIGIN in rows.columns
        rows = rows.select(*map(quoted, self.schema.names))
        staging_path, cleanup = save_ahead(
            self._sorted(rows) if self.sort_by and not has_origin else rows
        )
        serialized_partitions = [
            value if value is None else str(value) for value in target_partitions
        ]
        write_note(
            self.spark,
            f"{self.path}/_pending",
            {"rows": staging_path, "covering": serialized_partitions},
        )
        self.recover()
        cleanup()

    def recover(self) -> None:
        """Complete any pending rewrite from its staged data."""
        if pending := read_json_metadata(self.spark, f"{self.path}/_pending"):
            staged_df = self.spark.read.parquet(literal_path(pending["rows"]))
            staged_partitions = {
                value if value is None else str(value)
                for value in self.folders_of(staged_df)
            }
            partitions_to_truncate = list(set(pending["covering"]) - staged_partitions)
            replace(self, schema=staged_df.schema).replace_folders(
                in_place(staged_df), partitions_to_truncate
            )
            write_note(self.spark, f"{self.path}/_pending", None)


@dataclass(frozen=True)
class BucketedTable(PartitionedTable):
    """A table subpartitioned by a hash of `bucket_by`, so updating a few keys rewrites only their buckets.

    The table has an additional `bucket` column, and its methods identify partitions by (value, bucket) pairs.
    """

    bucket_by: tuple[str, ...] = ()
    buckets: int = 1

    @classmethod
    def like(cls, rows: DataFrame, path: str, **table_options) -> BucketedTable:
        return cls(
            rows.sparkSession,
            path,
            StructType([*rows.schema, StructField("bucket", IntegerType())]),
            **table_options,
        )

    @property
    def _levels(self) -> tuple[str, ...]:
        return self.folder_column, "bucket"

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket",
            pmod(xxhash64(*map(quoted, self.bucket_by)), self.buckets).cast("int"),
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(self._with_bucket(rows))

    def folders_of(self, rows: DataFrame) -> list:
        return list(
            map(
                tuple,
                self._with_bucket(rows)
                .select(*map(quoted, self._levels))
                .distinct()
                .collect(),
            )
        )

    def in_folders(self, partitions: Sequence) -> Column:
        # Compare pairs as strings. concat_ws skips nulls, so a null partition value leaves only the bucket.
        partition_keys = [
            str(bucket) if value is None else f"{bucket}/{value}"
            for value, bucket in partitions
        ]
        return concat_ws("/", "bucket", column(self.folder_column)).isin(partition_keys)


def publish(rows: DataFrame, path: str, **table_options) -> DataFrame:
    """Write `rows` as a new partitioned table and read it back. Raise FileExistsError if `path` exists."""
    if exists(rows.sparkSession, path):
        raise FileExistsError(f"{path} already exists.")
    table = PartitionedTable.like(rows.drop(ORIGIN), path, **table_options)
    table.append(rows)
    return table.read()
