"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesweave.operators.joins import BROADCAST_LIMIT_SETTING
from salesweave.schema import LAYOUTS
from salesweave.sources.tables import FEED_TABLES, TABLE_SCHEMAS, table_path

FIRST_MONDAY = date(2020, 1, 6)

# Spark config that forces the large-data code paths on small test inputs.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. `schema` is a DDL string or a table name from TABLE_SCHEMAS."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_sale(
    week: int = 0, units: float = 1.0, net_sales: float = 1.0, **overrides
) -> dict:
    """Build a sales history row dated `week` weeks after FIRST_MONDAY."""
    week_start = FIRST_MONDAY + timedelta(weeks=week)
    return {
        "fiscal_week": f"{week_start:%G%V}",
        "retail_week_start": week_start,
        "upc": "U1",
        "retailer": "Acme",
        "channel": "Grocery",
        "units": float(units),
        "net_sales": Decimal(f"{net_sales:.4f}"),
        "provider": "circana",
        "source_file": "a.csv",
        "loaded_at": datetime(2021, 1, 1),
    } | overrides


def feed_rows(provider: str, *overrides: dict) -> list[dict]:
    """Build sequentially numbered raw provider rows from valid defaults and overrides keyed by canonical column."""
    defaults = {
        "source_file": f"{provider}.csv",
        "arrived_at": datetime(2025, 1, 13),
        "retail_week_start": "2025-01-06",
        "upc": "U1",
        "retailer": "Acme",
        "channel": "Grocery",
        "units": "1",
        "net_sales": "1",
    }
    return [
        {
            LAYOUTS[provider].get(name, name): value
            for name, value in (defaults | {"row_id": row_id} | override).items()
        }
        for row_id, override in enumerate(overrides, 1)
    ]


def make_feed(spark: SparkSession, provider: str, *overrides: dict) -> DataFrame:
    return make_df(spark, FEED_TABLES[provider], feed_rows(provider, *overrides))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, float):
        return (
            True,
            math.isnan(value),
            0.0 if math.isnan(value) else float(f"{value:.7g}"),
        )
    return (value is not None, False, value)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: tuple(map(_sort_key, row)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = (
        sorted(actual[0], key=lambda name: (name in float_columns, name))
        if actual
        else []
    )
    sorted_rows = (
        sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert actual_row.keys() == expected_row.keys()
        diff = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not diff, f"{diff} in {actual_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    types = [
        {field.name: field.type for field in table.schema}
        for table in (actual, expected)
    ]
    assert types[0] == types[1], set(types[0].items()) ^ set(types[1].items())
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def data_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of all Parquet and JSON files under `directory`, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.suffix in (".parquet", ".json")
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings_of(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
