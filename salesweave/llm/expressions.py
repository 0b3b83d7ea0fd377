"""Building blocks for array expressions whose cost must stay near-linear in text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step because appending would be quadratic."""

    def combine_at_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(items) + 1)))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            items,
            combine_at_stride,
        )

    return let(values, scan)


def find_all(text: Column, pattern: str, build_result: Callable[..., Column]) -> Column:
    """Return `build_result(value, start, end)` for each leftmost non-overlapping match of `pattern`.

    Offsets count code points and `end` is exclusive.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends, lambda end, i: build_result(matches[i], end - length(matches[i]), end)
        )

    def map_matches(matches: Column) -> Column:
        results = let(split(text, pattern), lambda gaps: locate_matches(matches, gaps))
        return when(size(matches) > 0, results).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), map_matches)
