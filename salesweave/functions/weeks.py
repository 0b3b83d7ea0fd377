"""Week helpers: Monday alignment, sequential week numbers and YYYYWW fiscal week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    extract,
    floor,
    greatest,
    lit,
    next_day,
    unix_date,
    weekofyear,
)

from salesweave.functions.columns import ColumnOrName, column

OFFSET_MODES = ("simple", "calendar")


def monday_of(day: ColumnOrName = "retail_week_start") -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(next_day(column(day), "Mon"), 7)


def nearest_monday(day: ColumnOrName = "retail_week_start") -> Column:
    """Return the Monday closest to `day`, which aligns Sunday-start weeks with Monday-start weeks."""
    return next_day(date_sub(column(day), 4), "Mon")


def week_number(day: ColumnOrName = "week") -> Column:
    """Return a week index that increments each Monday, for window frames measured in calendar weeks."""
    return floor((unix_date(column(day)) + 3) / 7)


def iso_year(day: ColumnOrName) -> Column:
    return extract(lit("YEAROFWEEK"), column(day))


def fiscal_week(day: ColumnOrName, offset: int = 0, mode: str = "simple") -> Column:
    """Label `day` with its ISO week-year and week, shifted by `offset` weeks: 2024-12-30 is 202501.

    `calendar` mode shifts the date itself. `simple` mode shifts the week number and crosses at most one year boundary.
    It assumes 52 weeks in the previous year and 53 in the current one, so it can return a week 53 that does not exist.
    """
    if mode not in OFFSET_MODES:
        raise ValueError(f"Unknown offset mode {mode!r}; choose from {OFFSET_MODES}.")
    if offset and mode == "calendar":
        return fiscal_week(date_add(column(day), 7 * offset))
    year = iso_year(day)
    week = weekofyear(column(day))
    if offset > 0:
        year = year + (week > 53 - offset).cast("int")
        week = (week + (offset - 1)) % 53 + 1
    elif offset < 0:
        crosses_year = (week <= -offset).cast("int")
        year = year - crosses_year
        week = greatest(week + offset + 52 * crosses_year, lit(1))
    return (year * 100 + week).cast("string")
