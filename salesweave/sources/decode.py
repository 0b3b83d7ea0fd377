"""Strict file decoding that runs in Python workers, shared by the landing table and directory readers.

Input rows are (file_path, format, content, start, stop). If `content` is absent, the file is read from its path. If
`start` and `stop` are set, only the lines or row groups that begin in that byte range are read.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, zip_longest
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as arrow_parquet
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

# Pickle this module by value so executors need PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINEAGE_COLUMNS = ("source_file", "row_id")

_BATCH_ROWS = 20_000
_COPY_BYTES = 16 << 20


class MalformedFileError(ValueError):
    """A CSV file cannot be parsed unambiguously. The message is `bad_encoding`, `open_quote` or `long_record`."""


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    if path.startswith("/"):
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def column_names(header: Iterable[str]) -> list[str]:
    """Make header names unique, ignoring case, so no source column is lost or collides with a lineage column."""
    names = {}
    for position, name in enumerate(header, 1):
        name = (
            f"delivered_{name.lower()}"
            if name.lower() in LINEAGE_COLUMNS
            else name or f"column_{position}"
        )
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _open_binary(file: dict) -> pa.NativeFile:
    if file["content"] is not None:
        return pa.BufferReader(file["content"])
    filesystem, path = resolve_filesystem(file["file_path"])
    return filesystem.open_input_file(path)


def _open_text(file: dict) -> io.TextIOBase:
    stream = pa.input_stream(
        _open_binary(file), compression="gzip" if file["format"] == "csv.gz" else None
    )
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")


def _read_split_lines(file: dict) -> Iterator[str]:
    with io.BufferedReader(_open_binary(file)) as stream:
        offset = (
            stream.seek(file["start"] - 1) + len(stream.readline())
            if file["start"]
            else 0
        )
        while offset < file["stop"] and (line := stream.readline()):
            yield line.decode("utf-8" if offset else "utf-8-sig")
            offset += len(line)


def _parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    try:
        yield from filter(None, csv.reader(lines, strict=True))
    except UnicodeDecodeError as error:
        raise MalformedFileError("bad_encoding") from error
    except csv.Error as error:
        raise MalformedFileError("open_quote") from error


def _read_header(file: dict) -> list[str]:
    """Read column names from the CSV header or Parquet footer."""
    if file["format"] == "parquet":
        with _open_binary(file) as stream:
            return arrow_parquet.read_schema(stream).names
    with _open_text(file) as stream:
        return next(_parse_csv_records(stream), [])


def _csv_batches(
    file: dict, num_columns: int, null_tokens: pa.Array
) -> Iterator[list[pa.Array]]:
    """Yield column batches, padding short records with nulls. Extra fields raise an error unless they are empty."""
    with _open_text(file) as stream:
        records = islice(
            _parse_csv_records(
                stream if file["stop"] is None else _read_split_lines(file)
            ),
            not file["start"],
            None,
        )
        while batch := list(islice(records, _BATCH_ROWS)):
            raw_columns = list(zip_longest(*batch))
            if any(map(any, raw_columns[num_columns:])):
                # Parse the remaining records first: an unclosed quote may be the real cause of the extra fields.
                deque(records, maxlen=0)
                raise MalformedFileError("long_record")
            columns = [
                pa.array(values, pa.string()) for values in raw_columns[:num_columns]
            ]
            columns = [
                pc.if_else(pc.is_in(values, null_tokens), None, values)
                for values in columns
            ]
            yield columns + [pa.nulls(len(batch), pa.string())] * (
                num_columns - len(columns)
            )


def _parquet_values_to_string(values: pa.Array) -> pa.Array:
    """Cast Parquet values to strings losslessly, mapping NaN to null and formatting whole numbers as integers."""
    if pa.types.is_nested(values.type):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )
    if pa.types.is_decimal(values.type):
        return pc.replace_substring_regex(values.cast(pa.string()), r"\.0*$", "")
    if not pa.types.is_floating(values.type):
        return values.cast(pa.string())
    numbers = values.cast(pa.float64())
    numbers = pc.if_else(pc.is_nan(numbers), None, numbers)
    is_integer = pc.and_(
        pc.equal(pc.floor(numbers), numbers), pc.less(pc.abs(numbers), 1e37)
    )
    integer_strings = (
        pc.if_else(is_integer, numbers, None)
        .cast(pa.decimal128(38, 0))
        .cast(pa.string())
    )
    return pc.coalesce(integer_strings, numbers.cast(pa.string()))


def _parquet_batches(file: dict) -> Iterator[tuple[int, list[pa.Array]]]:
    """Yield (first row ID, columns) per batch. A row group belongs to the split containing its first data page."""
    with _open_binary(file) as stream:
        parquet_file, first_row_id = arrow_parquet.ParquetFile(stream), 1
        for index in range(parquet_file.num_row_groups):
            row_group = parquet_file.metadata.row_group(index)
            if (
                file["stop"] is not None
                and not file["start"]
                <= row_group.column(0).data_page_offset
                < file["stop"]
            ):
                first_row_id += row_group.num_rows
                continue
            for batch in parquet_file.iter_batches(
                _BATCH_ROWS, [index], use_threads=False
            ):
                yield first_row_id, list(map(_parquet_values_to_string, batch.columns))
                first_row_id += batch.num_rows


def _numbered_batches(
    file: dict, num_columns: int, null_tokens: Sequence[str]
) -> Iterator[tuple[int, list[pa.Array]]]:
    """Yield (first row ID, string columns) for each batch of a CSV or Parquet file."""
    if file["format"] == "parquet":
        yield from _parquet_batches(file)
        return
    # A split has fewer records than bytes, so starting at its byte offset keeps row IDs increasing across splits.
    first_row_id = (file["start"] or 0) + 1
    for columns in _csv_batches(file, num_columns, pa.array(null_tokens, pa.string())):
        yield first_row_id, columns
        first_row_id += len(columns[0])


def _decode_files(
    files: Iterable[pa.RecordBatch], decode: Callable[[dict], Iterator[dict]]
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for index in range(batch.num_rows):
            file = {"content": None, "start": None, "stop": None} | batch.slice(
                index, 1
            ).to_pylist()[0]
            try:
                yield from map(pa.record_batch, decode(file))
            except (pa.ArrowException, OSError, ValueError) as error:
                raise ValueError(f"Cannot read {file['file_path']}: {error}") from error


def decode_headers(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (file_path, columns) for each file, parsing only its header."""

    def decode(file: dict) -> Iterator[dict]:
        names = pa.array([column_names(_read_header(file))], pa.list_(pa.string()))
        yield {"file_path": [file["file_path"]], "columns": names}

    return _decode_files(files, decode)


def decode_records(
    files: Iterable[pa.RecordBatch], wanted: Sequence[str], null_tokens: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `source_file`, `row_id` and the `wanted` columns as strings. Names match case-insensitively."""

    def decode(file: dict) -> Iterator[dict]:
        names = [name.lower() for name in column_names(_read_header(file))]
        for first_row_id, columns in _numbered_batches(file, len(names), null_tokens):
            num_rows, columns_by_name = len(columns[0]), dict(zip(names, columns))
            lineage = {
                "source_file": pa.repeat(file["file_path"], num_rows),
                "row_id": np.arange(first_row_id, first_row_id + num_rows),
            }
            yield lineage | {
                name: columns_by_name.get(name.lower(), pa.nulls(num_rows, pa.string()))
                for name in wanted
            }

    return _decode_files(files, decode)


def _is_utf8(file: dict) -> bool:
    try:
        with _open_text(file) as stream:
            deque(stream, maxlen=0)
    except UnicodeDecodeError:
        return False
    return True


def decode_outlines(
    files: Iterable[pa.RecordBatch], tolerant: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield (file_path, format, record_count, columns, fault) per file. Malformed CSV raises unless `tolerant`."""

    def decode(file: dict) -> Iterator[dict]:
        try:
            header, error_code = _read_header(file), None
            record_count = sum(
                len(columns[0])
                for _, columns in _numbered_batches(file, len(header), ())
            )
        except MalformedFileError as error:
            if not tolerant:
                raise
            header, record_count, error_code = (
                None,
                None,
                str(error) if _is_utf8(file) else "bad_encoding",
            )
        yield {
            "file_path": [file["file_path"]],
            "format": [file["format"]],
            "record_count": pa.array([record_count], pa.int64()),
            "columns": pa.array([header], pa.list_(pa.string())),
            "fault": pa.array([error_code], pa.string()),
        }

    return _decode_files(files, decode)


def decode_bytes(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's raw bytes as (file_path, part, content) chunks of bounded size."""

    def decode(file: dict) -> Iterator[dict]:
        with _open_binary(file) as stream:
            for part, content in enumerate(iter(lambda: stream.read(_COPY_BYTES), b"")):
                yield {
                    "file_path": [file["file_path"]],
                    "part": [part],
                    "content": [content],
                }

    return _decode_files(files, decode)
