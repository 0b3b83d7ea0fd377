"""Extract column names, records and parse errors from a DataFrame of files. See `sources.decode` for its schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from salesweave.functions.columns import quoted
from salesweave.sources.decode import decode_headers, decode_outlines, decode_records


def delivered_columns(files_df: DataFrame) -> DataFrame:
    """Return one (file_path, name) row for each column of each file."""
    headers_df = files_df.mapInArrow(
        decode_headers, "file_path string, columns array<string>"
    )
    return headers_df.selectExpr("file_path", "explode(columns) AS name")


def file_records(
    files_df: DataFrame, columns: Iterable[str], null_tokens: Sequence[str]
) -> DataFrame:
    """Read `columns` as strings, with `source_file` and `row_id`. If names differ only in case, the last is used."""
    unique_columns = list({name.lower(): name for name in columns}.values())
    schema = ", ".join(
        [
            "source_file string, row_id bigint",
            *(f"{quoted(name)} string" for name in unique_columns),
        ]
    )
    return files_df.mapInArrow(
        partial(decode_records, wanted=unique_columns, null_tokens=list(null_tokens)),
        schema,
    )


def read_file_metadata(files_df: DataFrame, tolerant: bool = False) -> DataFrame:
    """Return each file's `record_count` and `columns`. Malformed CSV fails the job, or sets `fault` if `tolerant`."""
    schema = "file_path string, format string, record_count bigint, columns array<string>, fault string"
    return files_df.mapInArrow(partial(decode_outlines, tolerant=tolerant), schema)
