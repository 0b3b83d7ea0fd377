"""Leave-one-out sums, computed from group aggregates rather than a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from salesweave.functions.columns import column, sum_where
from salesweave.operators.joins import lookup_join


def with_leave_one_out_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of a non-negative column over the group's other rows. Nulls count as 0; `df` is read three times.

    Subtracting a dominant value from the group total would cause catastrophic cancellation, and fail on infinity.
    The group maximum is therefore tracked separately, so a value is never subtracted from a total that it dominates.
    """
    value = zeroifnull(column(value_col))
    group_max = col("_largest")
    with_max = lookup_join(
        df, df.groupBy(*keys).agg(F.max(value).alias("_largest")), keys
    )
    totals = with_max.groupBy(*keys, group_max).agg(
        sum_where(value < group_max, value).alias("_smaller"),
        count_if(value == group_max).alias("_ties"),
    )
    other_max_count = col("_ties") - (value == group_max).cast("int")
    sum_below_max = col("_smaller") - when(value < group_max, value).otherwise(0)
    leave_one_out_sum = sum_below_max + when(
        other_max_count > 0, other_max_count * group_max
    ).otherwise(0)
    return (
        lookup_join(df, totals, keys)
        .withColumn(output_col, leave_one_out_sum)
        .drop("_largest", "_smaller", "_ties")
    )
