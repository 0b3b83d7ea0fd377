"""Read feeds from a landing table, which has one row per file with its `file_path` and binary `content`.

Each file is decoded in the task that scans it, using its own header or schema. Discovering columns outside the
provider layouts requires an additional pass over the headers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, when

from salesweave.schema import CANONICAL_COLUMNS, LAYOUTS, PROVIDERS
from salesweave.session import run_concurrently
from salesweave.sources.file_tables import (
    delivered_columns,
    read_file_metadata,
    file_records,
)
from salesweave.sources.formats import (
    NULL_TOKENS,
    detect_format,
    repartition_if_needed,
    warn_about_skipped,
    wildcard_regex,
)

# One top-level directory per provider.
PROVIDER_PATTERNS = {provider: f"{provider}/**" for provider in PROVIDERS}


def path_matches(pattern: str) -> Column:
    """Build a predicate that matches `file_path` against a glob pattern."""
    # Filter on the literal prefix separately so predicate pushdown can skip other providers' row groups.
    path = col("file_path")
    prefix = re.match(r"[^*?[{]*", pattern).group()
    return path.startswith(prefix) & path.rlike(rf"\A{wildcard_regex(pattern)}\z")


def _with_format(landing_df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Add a `format` column, which is null for files that match no pattern or have an unsupported extension."""
    matches_any = reduce(or_, map(path_matches, patterns.values()), lit(False))
    return landing_df.select(
        "file_path",
        when(matches_any, detect_format(col("file_path"))).alias("format"),
        "content",
    )


def _warn_about_unsupported(files_df: DataFrame) -> None:
    warn_about_skipped(files_df.filter("format IS NULL").select("file_path"))


def _read_feed(
    files_df: DataFrame,
    pattern: str,
    columns: Sequence[str],
    null_tokens: Sequence[str],
) -> DataFrame:
    return file_records(
        files_df.filter("format IS NOT NULL").filter(path_matches(pattern)),
        columns,
        null_tokens,
    )


def read_landed_feeds(
    landing_df: DataFrame,
    patterns: Mapping[str, str] = PROVIDER_PATTERNS,
    extras: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> dict[str, DataFrame]:
    """Read each provider's raw feed from the files matching its pattern. `row_id` starts at 1 in each file.

    Each feed has the union of its files' columns and always includes `extras`. Unmatched or unsupported files are
    skipped with a warning. A supported but malformed file fails the job with an error naming it.
    """
    files_df = _with_format(landing_df, patterns)
    column_name_aggs = (
        sort_array(collect_set(when(path_matches(pattern), col("name"))))
        for pattern in patterns.values()
    )
    columns_per_provider, _ = run_concurrently(
        landing_df.sparkSession,
        delivered_columns(files_df.filter("format IS NOT NULL"))
        .agg(*column_name_aggs)
        .first,
        lambda: _warn_about_unsupported(files_df),
    )
    return {
        provider: repartition_if_needed(
            _read_feed(files_df, pattern, [*columns, *extras], null_tokens),
            scan=landing_df,
        )
        for (provider, pattern), columns in zip(patterns.items(), columns_per_provider)
    }


def read_landed_layouts(
    landing_df: DataFrame,
    patterns: Mapping[str, str] = PROVIDER_PATTERNS,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> dict[str, DataFrame]:
    """Like `read_landed_feeds`, but read only the canonical columns, in a single pass over the file contents.

    Each column appears under both its provider-specific and canonical name, and is null where a file lacks it.
    """
    files_df = _with_format(landing_df, patterns)
    _warn_about_unsupported(files_df)
    columns_per_provider = {
        provider: [*LAYOUTS[provider].values(), *CANONICAL_COLUMNS]
        for provider in patterns
    }
    return {
        provider: repartition_if_needed(
            _read_feed(files_df, pattern, columns_per_provider[provider], null_tokens),
            scan=landing_df,
        )
        for provider, pattern in patterns.items()
    }


def read_landed_file_metadata(
    landing_df: DataFrame, patterns: Mapping[str, str] = PROVIDER_PATTERNS
) -> DataFrame:
    """Return each file's `format`, `record_count` and `columns`. All three are null for files that would be skipped."""
    files_df = _with_format(landing_df, patterns)
    metadata_df = read_file_metadata(files_df.filter("format IS NOT NULL")).drop(
        "fault"
    )
    return metadata_df.unionByName(
        files_df.filter("format IS NULL").select("file_path"), allowMissingColumns=True
    )
