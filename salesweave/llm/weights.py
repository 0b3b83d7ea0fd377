"""A large weight matrix stored as compressed updates and materialized only inside tasks.

Tasks read and write the updates block by block in a shared folder, which must be accessible to PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesweave.llm.files import (
    make_attempt_filename,
    create_output_folder,
    open_input_file,
    open_output_stream,
)
from salesweave.llm.tasks import Columns, map_groups
from salesweave.storage import new_scratch_path

WEIGHT_UPDATE_SCHEMA = "block int, cells binary"

# Tasks quantize their weight deltas to integer multiples of this step, stored in one byte each.
_QUANTIZATION_STEP = 1 / 48
_BLOCK_ROWS = 2048
# Tasks that train different parts of a model are counted in separate groups, so averaging does not dilute their deltas.
_NUM_TASK_GROUPS = 2
_ALIGNMENT = 128


def _allocate_aligned(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that reading a row touches as few lines as possible."""
    buffer = np.empty(size * dtype.itemsize + _ALIGNMENT, np.uint8)
    return buffer[-buffer.ctypes.data % _ALIGNMENT :][: size * dtype.itemsize].view(
        dtype
    )


def _pack(cells: np.ndarray) -> bytes:
    downcast = cells.astype(
        np.min_scalar_type(-max(-int(cells.min()), int(cells.max()) + 1))
    )
    byte_planes = downcast.reshape(-1, 1).view(np.uint8).T.tobytes()
    return bytes([downcast.itemsize]) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, columns: int) -> np.ndarray:
    itemsize = packed[0]
    byte_planes = np.frombuffer(
        pa.decompress(packed[1:], rows * columns * itemsize, "zstd"), np.uint8
    ).reshape(itemsize, -1)
    return (
        np.column_stack(list(byte_planes)).view(f"i{itemsize}").reshape(rows, columns)
    )


@dataclass(frozen=True)
class PackedWeights:
    """A zero-initialized weight matrix with a sequence of `updates` applied.

    Each update maps a row block to a file holding the summed quantized deltas and per-row counts of contributing tasks.
    """

    rows: int
    width: int
    updates: tuple[dict[int, str], ...] = ()

    def __len__(self) -> int:
        return self.rows

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        weights = _allocate_aligned(
            self.rows * self.width, np.dtype(dtype or np.float32)
        ).reshape(self.rows, self.width)
        for block, rows in self._blocks():
            weights[rows] = self._weights_of(block)
        return weights

    def _blocks(self) -> Iterator[tuple[int, slice]]:
        return enumerate(
            slice(start, start + _BLOCK_ROWS)
            for start in range(0, self.rows, _BLOCK_ROWS)
        )

    def _cells(self, block: int, packed: bytes) -> np.ndarray:
        return _unpack(
            packed,
            min(_BLOCK_ROWS, self.rows - block * _BLOCK_ROWS),
            self.width + _NUM_TASK_GROUPS,
        )

    def _weights_of(self, block: int) -> np.ndarray:
        weights = np.zeros((1, self.width), np.float32)
        for path in (update[block] for update in self.updates if block in update):
            with open_input_file(path) as file:
                totals = self._cells(block, file.read())
            task_counts = totals[:, self.width :].max(axis=1, keepdims=True, initial=1)
            mean_deltas = np.multiply(
                totals[:, : self.width],
                _QUANTIZATION_STEP / task_counts,
                dtype=np.float32,
            )
            weights = (mean_deltas + weights).clip(-8, 8)
        return weights

    def report(
        self, trained_weights: np.ndarray, update_counts: np.ndarray, team: int
    ) -> Iterator[Columns]:
        """Yield the quantized deltas from these weights to a task's `trained_weights` as WEIGHT_UPDATE_SCHEMA rows.

        `team` is the index of the task's group.
        """
        for block, rows in self._blocks():
            if update_counts[rows].any():
                deltas = np.rint(
                    (trained_weights[rows] - self._weights_of(block))
                    / _QUANTIZATION_STEP
                )
                cells = np.zeros((len(deltas), self.width + _NUM_TASK_GROUPS), np.int8)
                cells[:, : self.width], cells[:, self.width + team] = (
                    deltas.clip(-127, 127),
                    update_counts[rows] > 0,
                )
                yield [block], [_pack(cells)]

    def updated(self, task_updates: DataFrame) -> PackedWeights:
        """Return new weights with each row adjusted by the mean delta of the tasks that updated it.

        Executors sum the deltas as integers, so the result does not depend on aggregation order.
        """
        empty_weights = replace(self, updates=())
        spark = task_updates.sparkSession
        folder = create_output_folder(spark, new_scratch_path(spark, "weights"))

        def write_block_totals(group: pa.RecordBatch) -> Columns:
            block = group["block"][0].as_py()
            totals = sum(
                empty_weights._cells(block, cells.as_py()).astype(np.int32)
                for cells in group["cells"]
            )
            path = f"{folder}/{make_attempt_filename('.steps', block)}"
            with open_output_stream(path) as file:
                file.write(_pack(totals))
            return [block], [path]

        block_paths = dict(
            map_groups(
                task_updates, ["block"], write_block_totals, "block int, file string"
            ).collect()
        )
        return replace(self, updates=(*self.updates, block_paths))
