"""Parse raw string columns, given by name, into clean, typed values. Unparseable values become null instead of raising."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnan,
    transform,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, FractionalType

from salesweave.functions.columns import column, quoted

# Accepted date formats, as Spark datetime patterns. Only the ISO format may be followed by a time.
ISO_DATE = "yyyy-M-d"
DATE_FORMATS = (ISO_DATE, "M/d/yyyy", "yyyyMMdd", "yyyy/M/d")

# Values that mean "on promotion" (case-insensitive).
TRUE_VALUES = ("1", "t", "true", "y", "yes")

# ASCII control characters and Unicode whitespace.
_BLANK_PATTERN = r"[\x00-\x20\x7F\x85\p{Z}]"
_ALL_BLANK_PATTERN = rf"\A{_BLANK_PATTERN}*+\z"
_UNPADDED_ASCII_PATTERN = r"\A(?! )[ -~]++(?<! )\z"
_NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\z"
)


def as_text(name: str, data_type: DataType) -> Column:
    """Cast a column to string losslessly. A code stored as 12345678905.0 becomes plain digits, and NaN becomes null."""
    value = column(name)
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    digits = when(value % 1 == 0, value.try_cast("decimal(38,0)").cast("string"))
    return when(~isnan(value), coalesce(digits, value.cast("string")))


def clean_text(name: str) -> Column:
    """Collapse runs of whitespace and control characters into one space and trim. Empty results become null."""
    text = quoted(name)
    # Fast path: most values are already clean, and checking them is several times cheaper than rewriting them.
    return expr(
        f"""CASE WHEN {text} RLIKE r'{_UNPADDED_ASCII_PATTERN}' AND NOT contains({text}, '  ') THEN {text}
                 WHEN {text} NOT RLIKE r'{_ALL_BLANK_PATTERN}' THEN trim(regexp_replace({text}, r'{_BLANK_PATTERN}+', ' ')) END"""
    )


def _parse_cleaned(name: str, parse: Callable[[Column], Column]) -> Column:
    """Apply `parse` to the cleaned text, bound to a lambda variable so that cleaning runs once for all branches."""
    return transform(array(clean_text(name)), parse)[0]


def parse_number(name: str) -> Column:
    """Parse a plain decimal with an optional exponent, or infinity. `1,200`, `$5`, `5d` and `NaN` become null."""
    return _parse_cleaned(
        name, lambda text: when(text.rlike(_NUMBER_PATTERN), text.cast("double"))
    )


def parse_flag(name: str) -> Column:
    """Return true for TRUE_VALUES, null for null, and false for anything else."""
    return column(name).rlike(
        rf"(?i)\A{_BLANK_PATTERN}*+(?:{'|'.join(TRUE_VALUES)}){_BLANK_PATTERN}*+\z"
    )


def _date_field_to_regex(match: re.Match) -> str:
    letters = match.group()
    if letters == "yyyy":
        return r"(?!0000)\d{4}"
    if letters.startswith("MMM") or letters == "a":
        return "[A-Za-z]+"
    return r"\d\d?" if len(letters) == 1 else r"\d" * len(letters)


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in one format. A regex check runs first because every failed parse costs Spark an exception."""
    pattern = re.sub(r"([A-Za-z])\1*", _date_field_to_regex, re.escape(date_format))
    if date_format == ISO_DATE:
        return when(text.rlike(rf"\A{pattern}(?:[ T]|\z)"), text.try_cast("date"))
    return when(text.rlike(rf"\A{pattern}\z"), try_to_date(text, date_format))


def parse_date(name: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date using the first matching format in `formats`."""
    return _parse_cleaned(
        name,
        lambda text: coalesce(*(_parse_date_with_format(text, fmt) for fmt in formats)),
    )
