"""Binary file output written directly by tasks, made retry-safe by a manifest that Spark commits.

Each task attempt writes to unique file names and returns them as manifest rows. Spark commits the rows of only one
attempt, and readers only open files listed in the manifest, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from salesweave.sources.decode import resolve_filesystem
from salesweave.storage import exists, literal_path, make_folder, qualify_path


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def make_attempt_filename(suffix: str, file_index: int = 0) -> str:
    """Return a file name unique to this task attempt. Names sort by partition and then by `file_index`."""
    task_context = TaskContext.get()
    return f"{task_context.partitionId():07d}-{file_index:05d}-{task_context.taskAttemptId()}{suffix}"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Committed output is never overwritten."""
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a finished set of files")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def write_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/manifest"))
