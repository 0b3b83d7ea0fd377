"""Fit row and column scaling factors for a sparse matrix using alternating updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit, try_divide

from salesweave.operators.joins import Lookup
from salesweave.storage import checkpoint

_CELLS_PER_TASK = 20_000
_PASSES_PER_CHECKPOINT = 5


def fit_scaling_factors(
    cells: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    row_ratio: tuple[str, str],
    column_ratio: tuple[str, str],
    passes: int,
) -> tuple[DataFrame, DataFrame]:
    """Starting from column factors of 1, update all row factors and then all column factors, `passes` times.

    A factor is the ratio of two sums over its cells. `row_ratio` gives the numerator and denominator terms as SQL
    expressions that may use `column_factor`; those of `column_ratio` may use `row_factor`. Returns
    (row keys, row_factor) and (column keys, column_factor).

    Use the lower-cardinality dimension as columns: cells are shuffled once, by row, and each pass shuffles only
    column sums.
    """
    row_window = Window.partitionBy(*row_keys)
    row_factor = try_divide(*(F.sum(expr(term)).over(row_window) for term in row_ratio))
    column_factor = try_divide(*(F.sum(expr(term)) for term in column_ratio)).alias(
        "column_factor"
    )

    # A cached DataFrame keeps its partitions and each adds overhead to every pass, so scale their number to the data.
    num_partitions = min(
        cells.count() // _CELLS_PER_TASK + 1,
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    cached_cells = (
        cells.repartition(num_partitions, *row_keys)
        .sortWithinPartitions(*row_keys)
        .persist()
    )
    try:
        factors = Lookup.of(
            cached_cells.groupBy(*column_keys).agg(lit(1.0).alias("column_factor")),
            column_keys,
        )
        for remaining in reversed(range(passes)):
            fitted = factors.join(cached_cells).withColumn("row_factor", row_factor)
            updated = fitted.groupBy(*column_keys).agg(column_factor)
            # The keys do not change between passes, so the lookup's size estimate stays valid.
            factors = replace(
                factors,
                rows=(
                    updated
                    if remaining % _PASSES_PER_CHECKPOINT
                    else checkpoint(updated)
                ),
            )
        return (
            checkpoint(
                fitted.groupBy(*row_keys).agg(first("row_factor").alias("row_factor"))
            ),
            factors.rows,
        )
    finally:
        cached_cells.unpersist()
