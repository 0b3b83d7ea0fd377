"""Shared storage utilities: Hadoop file system helpers and intermediate results that survive executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, lit, spark_partition_id
from pyspark.sql.types import StructType

from salesweave.session import joins_within_partitions

# Column holding each row's source partition ID. Rows with the same value are written and read together.
ORIGIN = "_origin"
_MAX_BUCKETS = 100_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, int | None]]:
    """List (name, size) for each direct child, with size None for directories. Return [] if `path` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [
        (entry.getPath().getName(), None if entry.isDirectory() else entry.getLen())
        for entry in entries
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON metadata file, such as a run report."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_note`. Return None if it is missing or invalid, e.g. after a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame backed by an empty relation that the optimizer can prune."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(inline(array(lit(None).cast(struct_type)))).limit(0)


def text_table(
    spark: SparkSession, column_name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small list of strings, such as file names."""
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="salesweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and truncate its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage via a Parquet table, which, unlike a checkpoint, also resets the optimizer's size estimate.

    Iterative self-joins need this: the estimate is raised to a power on every iteration and soon becomes so large
    that query planning takes longer than execution.
    """
    return _ScratchTable(df.sparkSession).fill(df, partition_by)


def checkpoint_with_metrics(
    df: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


class _ScratchTable:
    """A temporary Parquet table in a unique directory. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, "scratch")

    def fill(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        df.write.parquet(
            self.folder, partitionBy=list(partition_by), compression="zstd"
        )
        return read_with_schema_of(df, self.folder)

    @contextmanager
    def in_pieces(
        self, df: DataFrame, partition_by: Sequence[str], pieces: int
    ) -> Iterator[DataFrame]:
        """Write `df` as a table bucketed by source partition, registered in the catalog until the context exits."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        tagged_df = df.withColumn(ORIGIN, spark_partition_id())
        # Allocate several buckets per source partition to reduce hash collisions.
        writer = tagged_df.write.partitionBy(*partition_by).bucketBy(
            min(8 * pieces, _MAX_BUCKETS), ORIGIN
        )
        try:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=qualify_path(self.spark, self.folder),
                compression="zstd",
            )
            with joins_within_partitions(self.spark):
                yield self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def discard(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.folder)
        file_system.delete(hadoop_path, True)


class LoopCheckpointer:
    """Checkpoint each iteration like `checkpoint_as_table`, then delete the previous iteration's table."""

    def __init__(self) -> None:
        self._current: _ScratchTable | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        previous, self._current = self._current, _ScratchTable(df.sparkSession)
        checkpointed_df = self._current.fill(df)
        if previous:
            previous.discard()
        return checkpointed_df


@contextmanager
def scratch_table(
    df: DataFrame, partition_by: Sequence[str] = (), pieces: int = 0
) -> Iterator[DataFrame]:
    """Stage `df` as Parquet until the context exits, for multiple consumers that each read only a subset.

    If `pieces` (the approximate number of write tasks) is set, an ORIGIN column is added and the table is bucketed
    by it. Aggregations and joins whose keys include ORIGIN then avoid a shuffle.
    """
    scratch = _ScratchTable(df.sparkSession)
    try:
        with (
            scratch.in_pieces(df, partition_by, pieces)
            if pieces
            else nullcontext(scratch.fill(df, partition_by))
        ) as staged_df:
            yield staged_df
    finally:
        scratch.discard()


def save_ahead(df: DataFrame) -> tuple[str, Callable[[], None]]:
    """Stage `df` in a new scratch directory that survives a crash. Return its path and a cleanup function."""
    scratch = _ScratchTable(df.sparkSession)
    scratch.fill(df)
    return scratch.folder, scratch.discard


@contextmanager
def written_ahead(df: DataFrame, marker_path: str) -> Iterator[DataFrame]:
    """Yield a write-ahead copy of `df` so the caller can safely overwrite its source tables.

    The file at `marker_path` points to the staged data until the context exits successfully. A retry after a crash
    reuses that data instead of recomputing it from tables that may be partially overwritten.
    """
    spark = df.sparkSession
    if pending_path := read_json_metadata(spark, marker_path):
        yield read_with_schema_of(df, pending_path)
        write_note(spark, marker_path, None)
        return
    staging_path, cleanup = save_ahead(df)
    write_note(spark, marker_path, staging_path)
    yield read_with_schema_of(df, staging_path)
    write_note(spark, marker_path, None)
    cleanup()
