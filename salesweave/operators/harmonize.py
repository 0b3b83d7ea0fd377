"""Combine provider feeds with different schemas into one cleaned, typed table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from salesweave.functions.columns import quoted
from salesweave.functions.parsing import (
    DATE_FORMATS,
    as_text,
    clean_text,
    parse_date,
    parse_flag,
    parse_number,
)
from salesweave.functions.weeks import fiscal_week
from salesweave.schema import CANONICAL_COLUMNS, LAYOUTS, PROVIDERS


def _cast_to_string(df: DataFrame, lowercase_names: set[str]) -> DataFrame:
    fields_to_cast = [
        f
        for f in df.schema
        if f.name.lower() in lowercase_names and f.dataType != StringType()
    ]
    return (
        df.withColumns({f.name: as_text(f.name, f.dataType) for f in fields_to_cast})
        if fields_to_cast
        else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and casting conflicting types to string."""
    dfs = list(dfs)
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType.simpleString())
    conflicting_cols = {
        name for name, types in types_by_column.items() if len(types) > 1
    }
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (_cast_to_string(df, conflicting_cols) for df in dfs),
    )


def with_canonical_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Return `df` with one string column per canonical name in `column_mapping`, keeping unmapped columns.

    Columns are matched by canonical or source name. If both exist, the canonical value takes precedence unless it
    is null. If neither exists, the column is null.
    """
    mapped_cols = {*column_mapping, *column_mapping.values()}
    existing_cols = {name.lower() for name in df.columns}
    canonical_exprs = []
    for name, source_name in column_mapping.items():
        matches = [
            quoted(candidate)
            for candidate in dict.fromkeys((name, source_name))
            if candidate in existing_cols
        ]
        canonical_exprs.append(
            f"coalesce({', '.join([*matches, 'string(null)'])}) AS {name}"
        )
    unmapped_cols = [
        quoted(name) for name in df.columns if name.lower() not in mapped_cols
    ]
    return _cast_to_string(df, mapped_cols).selectExpr(*canonical_exprs, *unmapped_cols)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row_id` that increases in read order, unless the column already exists."""
    return (
        df
        if "row_id" in df.columns
        else df.withColumn("row_id", monotonically_increasing_id())
    )


def rename_feed(feed: DataFrame, provider: str) -> DataFrame:
    """Map a raw feed to canonical names without parsing values, adding `__source` and `__source_file` for lineage."""
    if provider not in PROVIDERS:
        raise ValueError(f"Unknown provider {provider!r}; choose from {PROVIDERS}.")
    column_mapping = {
        name: LAYOUTS[provider].get(name, name) for name in CANONICAL_COLUMNS
    }
    renamed = with_canonical_names(
        feed, column_mapping | {"__source_file": "source_file"}
    )
    return renamed.withColumn("__source", lit(provider))


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all providers' raw feeds under canonical column names."""
    return union_by_name(
        rename_feed(feed, provider) for provider, feed in feeds.items()
    )


def parse_canonical_column(
    name: str, raw_col: str, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Clean or parse `raw_col` using the rule for the canonical column `name`."""
    if name == "retail_week_start":
        return parse_date(raw_col, date_formats)
    if name in ("units", "net_sales"):
        return parse_number(raw_col)
    return parse_flag(raw_col) if name == "promo_flag" else clean_text(raw_col)


def with_fiscal_week(
    rows: DataFrame, offset: int = 0, mode: str = "simple"
) -> DataFrame:
    """Derive missing fiscal weeks from the date. The offset is not applied to provider-supplied values."""
    return rows.withColumn(
        "fiscal_week",
        coalesce("fiscal_week", fiscal_week("retail_week_start", offset, mode)),
    )


def harmonize(
    feeds: Mapping[str, DataFrame],
    week_offset: int = 0,
    offset_mode: str = "simple",
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return one cleaned, typed row per row of `feeds` (provider -> batch or streaming DataFrame), with no shuffle."""
    typed = union_feeds(feeds).withColumns(
        {
            name: parse_canonical_column(name, name, date_formats)
            for name in CANONICAL_COLUMNS
        }
    )
    return with_fiscal_week(typed, week_offset, offset_mode)
