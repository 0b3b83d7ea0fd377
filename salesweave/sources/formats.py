"""Shared reader utilities: glob patterns, file formats and null tokens."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

log = logging.getLogger(__name__)

# Supported file extensions, matched case-insensitively.
FORMATS = ("csv", "csv.gz", "parquet")

# CSV values treated as null, as written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def wildcard_regex(pattern: str) -> str:
    """Convert a glob to a regex. `*`, `?`, `[...]` and `{a,b}` match within a path segment; `**` is recursive."""

    def translate_token(match: re.Match) -> str:
        token = match.group()
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(wildcard_regex, token[1:-1].split(',')))})"
        return _WILDCARDS.get(token) or (
            token.replace("[!", "[^") if len(token) > 1 else re.escape(token)
        )

    return (
        "(?s:"
        + re.sub(r"(?s)\*\*/?|\[[^]]+]|\{[^}/]+}|.", translate_token, pattern)
        + ")"
    )


def detect_format(path: Column) -> Column:
    """Return the entry in `FORMATS` matching the path's extension, or null if it is unsupported."""
    return coalesce(
        *(
            when(path.rlike(rf"(?i)\.{re.escape(extension)}\z"), extension)
            for extension in FORMATS
        )
    )


def warn_about_skipped(paths_df: DataFrame) -> None:
    """Log the number of skipped files and an example, given a single-column DataFrame of paths."""
    count, example = paths_df.agg(F.count("*"), F.min(paths_df.columns[0])).first()
    if count:
        log.warning("Skipping %d unsupported file(s), such as %s", count, example)


def has_enough_splits(*scans: DataFrame) -> bool:
    """Return whether the scans' total partition count exceeds 75% of the default parallelism."""
    num_partitions = sum(scan.rdd.getNumPartitions() for scan in scans)
    return (
        bool(num_partitions)
        and 4 * num_partitions
        > 3 * scans[0].sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_needed(
    df: DataFrame,
    scan: DataFrame | None = None,
    by: Sequence[str] = ("source_file", "row_id"),
) -> DataFrame:
    """Repartition a raw feed across all cores if it, or the `scan` it is decoded from, has too few partitions.

    The shuffle is cheap relative to the downstream cleaning. A large feed is returned unchanged, even if its files
    pack into slightly fewer partitions than there are cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if has_enough_splits(df if scan is None else scan)
        else df.repartition(parallelism, *by)
    )
