"""Column expression helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, nanvl, when

from salesweave.schema import PROVIDERS

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name, which may come from a file header and contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    return col(quoted(value)) if isinstance(value, str) else value


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is not positive or the result is NaN."""
    divisor = column(denominator).cast("double")
    return when(
        divisor > 0, nanvl(column(numerator).cast("double") / divisor, lit(None))
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, column(value))), lit(0))


def as_double(name: str) -> Column:
    return col(name).cast("double").alias(name)


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys that order nulls last in each column."""
    return [
        sort_key for name in names for sort_key in (column(name).isNull(), column(name))
    ]


def provider_rank(name: str = "__source") -> Column:
    """Return the provider's priority rank, where 1 is the most trusted."""
    return array_position(lit(list(PROVIDERS)), column(name))
