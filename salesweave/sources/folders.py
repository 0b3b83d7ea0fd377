"""Read the CSV, gzipped CSV and Parquet files matching a glob pattern into a single raw DataFrame.

Spark's CSV reader binds columns by position and silently misparses malformed files, and all Spark readers skip names
that start with `_` or `.`. This module therefore lists the files once, and tasks decode each one strictly using its
own header. Parquet files use Spark's native reader whenever it can see them and merge their schemas.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, url_decode

from salesweave.functions.columns import column
from salesweave.operators.harmonize import union_by_name
from salesweave.operators.ordering import with_running_totals
from salesweave.session import run_concurrently
from salesweave.sources.decode import column_names, resolve_filesystem
from salesweave.sources.file_tables import delivered_columns, file_records
from salesweave.sources.formats import (
    FORMATS,
    NULL_TOKENS,
    detect_format,
    repartition_if_needed,
    wildcard_regex,
)
from salesweave.storage import empty_table, list_folder, literal_path, qualify_path

log = logging.getLogger(__name__)

# URI schemes that tasks open directly with PyArrow. Other files are loaded whole through Spark's connectors.
DIRECT_SCHEMES_SETTING = "spark.salesweave.directSchemes"

# Patterns for Hadoop output metadata, and for file names that Spark treats as hidden or cannot parse.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc")
_UNREADABLE_BY_SPARK = re.compile(r"(?s)/(?:[_.][^/]*|[^/]*:[^/]*)\Z")
_OPEN_COST_BYTES = 1 << 18

Entry = tuple[str, int | None]


def _list_directly(folder: str) -> list[Entry]:
    filesystem, path = resolve_filesystem(folder)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return [(entry.base_name, entry.size) for entry in entries]


def _matches(pattern: str, path: str) -> bool:
    return bool(re.fullmatch(wildcard_regex(pattern), path))


def _walk(
    list_entries: Callable[[str], list[Entry]], folder: str, pattern: str
) -> Iterator[Entry]:
    """Yield (path, size) for each matching file under `folder`. Matching directories are included recursively."""
    first_segment, _, remaining_pattern = pattern.partition("/")
    if "**" in first_segment:
        yield from (
            file
            for file in _walk(list_entries, folder, "*")
            if _matches(pattern, file[0][len(folder) + 1 :])
        )
        return
    for name, size in sorted(list_entries(f"{folder}/")):
        if _matches(first_segment, name) and not _METADATA_FILE_PATTERN.fullmatch(name):
            if size is None:
                yield from _walk(
                    list_entries, f"{folder}/{name}", remaining_pattern or "*"
                )
            elif not remaining_pattern:
                yield f"{folder}/{name}", size


def _source_file() -> Column:
    """Return the URL-decoded input file path, without the scheme for local files."""
    decoded_path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
    return regexp_replace(decoded_path, "^file:(//)?", "")


@dataclass(frozen=True)
class FileListing:
    """Files matching a glob pattern. `sizes` maps supported files to their byte sizes; `skipped` lists the rest."""

    spark: SparkSession
    sizes: Mapping[str, int]
    skipped: Sequence[str] = ()
    direct: bool = True

    @classmethod
    def find(cls, spark: SparkSession, pattern: str | None) -> FileListing:
        """List the files matching `pattern` and log a warning for any with an unsupported extension."""
        if not pattern:
            return cls(spark, {})
        base_dir, relative_pattern = re.fullmatch(
            r"(?s)((?:[^*?[{]*/)?)(.+?)/*", pattern
        ).groups()
        scheme, _, location = qualify_path(spark, base_dir or ".").partition(":")
        direct = scheme in spark.conf.get(DIRECT_SCHEMES_SETTING, "file").split(",")
        folder = (location if scheme == "file" else f"{scheme}:{location}").rstrip("/")
        file_sizes = dict(
            _walk(
                _list_directly if direct else partial(list_folder, spark),
                folder,
                relative_pattern,
            )
        )
        skipped = [
            path
            for path in file_sizes
            if not path.lower().endswith(
                tuple(f".{extension}" for extension in FORMATS)
            )
        ]
        if skipped:
            log.warning(
                "Skipping %d unsupported file(s): %s", len(skipped), ", ".join(skipped)
            )
        return cls(spark, file_sizes, skipped, direct).without(set(skipped))

    def without(self, paths: Collection[str]) -> FileListing:
        return replace(
            self,
            sizes={
                path: size for path, size in self.sizes.items() if path not in paths
            },
        )

    def files(self, splittable_suffixes: tuple[str, ...] = ()) -> DataFrame:
        """Build the decoder's input DataFrame. Large files matching `splittable_suffixes` get one row per split."""
        if self.sizes and not self.direct:
            return self._fetched_files()
        split_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        splits = [
            (
                (path, start, start + split_bytes)
                if path.lower().endswith(splittable_suffixes)
                else (path, None, None)
            )
            for path, size in self.sizes.items()
            for start in range(
                0,
                max(size, 1) if path.lower().endswith(splittable_suffixes) else 1,
                split_bytes,
            )
        ]
        schema = "file_path string, start bigint, stop bigint"
        arrow_table = pa.table(dict(zip(("file_path", "start", "stop"), zip(*splits))))
        splits_df = (
            self.spark.createDataFrame(arrow_table, schema)
            if splits
            else empty_table(self.spark, schema)
        )
        cost_bytes = sum(self.sizes.values()) + _OPEN_COST_BYTES * len(splits)
        return splits_df.withColumn(
            "format", detect_format(col("file_path"))
        ).repartition(cost_bytes // split_bytes + 1)

    def _fetched_files(self) -> DataFrame:
        if unreadable_path := next(
            filter(_UNREADABLE_BY_SPARK.search, self.sizes), None
        ):
            raise ValueError(
                f"Spark cannot open {unreadable_path}: rename it, or extend {DIRECT_SCHEMES_SETTING}."
            )
        binary_df = self.spark.read.format("binaryFile").load(
            list(map(literal_path, self.sizes))
        )
        return binary_df.select(
            _source_file().alias("file_path"),
            detect_format(col("path")).alias("format"),
            "content",
        )

    def _scan_parquet(self, paths: Collection[str]) -> DataFrame | None:
        try:
            parquet_df = self.spark.read.option("mergeSchema", "true").parquet(
                *map(literal_path, sorted(paths))
            )
        except (AnalysisException, Py4JJavaError) as error:
            if "CANNOT_MERGE" in str(error) or "PARQUET_TYPE_ILLEGAL" in str(error):
                return None
            raise
        source_columns = (
            column(old).alias(new)
            for old, new in zip(parquet_df.columns, column_names(parquet_df.columns))
        )
        return parquet_df.select(
            _source_file().alias("source_file"),
            expr("_metadata.row_index + 1 AS row_id"),
            *source_columns,
        )

    def records(
        self, null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = True
    ) -> DataFrame:
        """Read all records from the listed files. See `read_files` for details."""
        dfs, remaining = [
            empty_table(self.spark, "source_file string, row_id bigint")
        ], self
        parquet_paths = {
            p
            for p in self.sizes
            if p.lower().endswith(".parquet") and not _UNREADABLE_BY_SPARK.search(p)
        }
        if (
            parquet_paths
            and (parquet_df := self._scan_parquet(parquet_paths)) is not None
        ):
            dfs, remaining = [parquet_df], self.without(parquet_paths)
        if remaining.sizes:
            columns = sorted(
                name
                for (name,) in delivered_columns(remaining.files())
                .select("name")
                .distinct()
                .collect()
            )
            files_df = remaining.files(
                (".parquet",) if multi_line else (".parquet", ".csv")
            )
            dfs.append(
                repartition_if_needed(
                    file_records(files_df, columns, null_tokens), scan=files_df
                )
            )
        return union_by_name(dfs)


def read_files(
    spark: SparkSession,
    pattern: str | None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read all supported files matching `pattern`, adding `source_file` and a per-file `row_id`.

    CSV fields are read as strings to preserve leading zeros. A malformed file fails the job with an error naming it.
    Unsupported files are skipped with a warning. The result is empty if `pattern` is unset or matches nothing. If no
    quoted field contains a newline, set `multi_line=False` to split large CSV files across tasks.
    """
    return FileListing.find(spark, pattern).records(null_tokens, multi_line)


def read_feed_files(
    spark: SparkSession, patterns: Mapping[str, str | None], **options
) -> dict[str, DataFrame]:
    """Read each provider's raw feed from the files matching its pattern. See `read_files` for the options."""
    readers = (
        partial(read_files, spark, pattern, **options) for pattern in patterns.values()
    )
    return dict(zip(patterns, run_concurrently(spark, *readers)))


def read_master(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Load a master table from CSV or Parquet. Use the source's `row_id` if present, else number rows in file order.

    Return None if `path` is unset. Raise if it matches no supported files, since enrichment would silently be skipped.
    """
    if not path:
        return None
    listing = FileListing.find(spark, path)
    if not listing.sizes:
        raise FileNotFoundError(f"No master at {path}")
    master_df, (source_id_col,) = listing.records(), column_names(["row_id"])
    if source_id_col in master_df.columns:
        master_df = master_df.withColumn(
            "row_id", coalesce(col(source_id_col).try_cast("bigint"), "row_id")
        ).drop(source_id_col)
    elif len(listing.sizes) > 1:
        numbered_df = master_df.withColumnRenamed("row_id", "_position")
        master_df = with_running_totals(
            numbered_df, ["source_file", "_position"], row_id=lit(1)
        ).drop("_position")
    return master_df.drop("source_file")
