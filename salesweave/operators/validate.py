"""Validate sales rows before publishing and record a rejection reason for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, lit, nullif, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from salesweave.functions.columns import column
from salesweave.schema import REQUIRED_FIELDS

NON_NEGATIVE_FIELDS = ("units", "net_sales")


def _is_missing(name: str, data_type: DataType) -> Column:
    value = column(name)
    if isinstance(data_type, StringType):
        return value.isNull() | (value == "")
    if isinstance(data_type, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def with_rejection_reason(
    df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Set `rejection_reason` to missing_required, negative_values, both joined by a comma, or null if valid.

    A required column that the table lacks is added as null, so every row is rejected and shows why.
    """
    missing_cols = {
        name: lit(None).cast("string") for name in required if name not in df.columns
    }
    df = df.withColumns(missing_cols) if missing_cols else df
    has_missing = reduce(
        or_,
        (_is_missing(name, df.schema[name].dataType) for name in required),
        lit(False),
    )
    has_negative = reduce(
        or_,
        (col(name) < 0 for name in NON_NEGATIVE_FIELDS if name in df.columns),
        lit(False),
    )
    reasons = concat_ws(
        ",",
        when(has_missing, "missing_required"),
        when(has_negative, "negative_values"),
    )
    return df.withColumn("rejection_reason", nullif(reasons, lit("")))


def is_valid() -> Column:
    return col("rejection_reason").isNull()


def valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_valid()).drop("rejection_reason")


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~is_valid())
