"""Run NumPy code in Spark tasks on bounded-size slices, so that task memory does not grow with input size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesweave.llm.arrays import slice_by_size
from salesweave.storage import new_scratch_path, write_bytes

Batches = Iterable[pa.RecordBatch]
Columns = Sequence

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256
_CELLS_PER_BLOCK = 1 << 15
_FAN_IN = 1024

_configured_sessions = weakref.WeakSet()


def ensure_session_configured(spark: SparkSession) -> None:
    """Ship this package to the executors once, and limit the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    if spark.sparkContext in _configured_sessions:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _configured_sessions.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Call `mapInArrow` with a function that yields plain columns (lists, NumPy or Arrow arrays) in schema order."""
    ensure_session_configured(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Call `applyInArrow` with a function that returns plain columns. The caller must bound the size of each group."""
    ensure_session_configured(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group):
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def iter_text_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield row slices of about 1 MB (or a single longer text), each paired with its `text` values as bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for row_slice in slice_by_size(sizes, _SLICE_BYTES):
            yield batch[row_slice], encode_utf8(batch["text"][row_slice])


def _encode_block(block: np.ndarray) -> bytes:
    return block.astype(
        np.min_scalar_type(-max(-int(block.min()), int(block.max()) + 1))
    ).tobytes()


def _decode_block(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, f"i{len(encoded) // _CELLS_PER_BLOCK}").astype(
        np.int64
    )


def sum_over_tasks(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Compute one fixed-shape integer array per task and return their element-wise sum.

    The arrays are split into blocks and summed on the executors in a two-level tree aggregation, so only the total is
    collected to the driver. Integer sums do not depend on task completion order.
    """
    size = int(np.prod(shape))
    block_count = -(-size // _CELLS_PER_BLOCK)
    schema = "block int, team int, cells binary"

    def emit_partial_blocks(batches: Batches) -> Iterator[Columns]:
        blocks = np.pad(
            partial_sum(batches).ravel(), (0, -size % _CELLS_PER_BLOCK)
        ).reshape(block_count, _CELLS_PER_BLOCK)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        task_group = TaskContext.get().partitionId() // _FAN_IN
        yield nonzero_ids, [task_group] * len(nonzero_ids), [
            _encode_block(blocks[block_id]) for block_id in nonzero_ids
        ]

    def sum_blocks(group: pa.RecordBatch) -> Columns:
        return (
            group["block"][:1],
            [0],
            [
                _encode_block(
                    sum(_decode_block(encoded.as_py()) for encoded in group["cells"])
                )
            ],
        )

    group_sums = map_groups(
        map_batches(df, emit_partial_blocks, schema),
        ["block", "team"],
        sum_blocks,
        schema,
    )
    total = np.zeros((block_count, _CELLS_PER_BLOCK), np.int64)
    for block_id, encoded in (
        map_groups(group_sums, ["block"], sum_blocks, schema)
        .drop(col("team"))
        .collect()
    ):
        total[block_id] = _decode_block(encoded)
    return total.ravel()[:size].reshape(shape)
