"""Build a single index over many web archives, ordered by URL key and timestamp, using an external merge sort.

Each archive is read once and yields a sorted run of captures. Sampled bounds split the key space into evenly sized
partitions, every run is sliced at those bounds, and each partition merges its slices with a loser tree. The bounds
are full sort keys, including the record offset, so even a URL with very many captures is spread across partitions.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    inline,
    pmod,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from salesweave.llm import files
from salesweave.llm.arrays import list_array, lengths_to_offsets
from salesweave.llm.loser_tree import merge_runs
from salesweave.llm.tasks import Batches, Columns, map_batches, map_groups
from salesweave.llm.warc_records import RESPONSE, REVISIT, Record, read_records
from salesweave.session import shuffle_partitions
from salesweave.storage import (
    checkpoint_as_table,
    checkpoint_with_metrics,
    qualify_path,
)

SORT_KEYS = ("url_key", "timestamp", "archive", "offset")

_CAPTURE_SCHEMA = (
    "url_key string, timestamp string, archive string, offset long, length long, url string, page_id long, "
    "payload_bytes long, payload_digest string, record_type string, refers_to long"
)
_RUN_SCHEMA = f"captures array<struct<{_CAPTURE_SCHEMA}>>"
_SAMPLES_PER_PARTITION = 64
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class Capture(NamedTuple):
    url_key: str
    timestamp: str
    archive: str
    offset: int
    length: int
    url: str
    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def url_key(url: str) -> str:
    """Return a SURT-style key that sorts pages by site: `https://www.Example.com/a?y&x#top` is `com,example)/a?x&y`."""
    if not (match := _URL_PATTERN.fullmatch(url.lower())):
        return url.lower()
    scheme, host, port, path, query = match.groups()
    host = re.sub(r"^www[0-9]*\.", "", host.rstrip("."))
    host_key = (
        host
        if re.fullmatch(r"[0-9.]+|\[.*]", host)
        else ",".join(reversed(host.split(".")))
    )
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    return f"{host_key}{port}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def _record_to_capture(archive: str, record: Record) -> Capture:
    url = record.fields.get("warc-target-uri", "")
    sort_key = (
        url_key(url),
        re.sub("[^0-9]", "", record.fields.get("warc-date", ""))[:14],
        archive,
        record.offset,
    )
    page_fields = record.number("warc-page-id"), *record.verified_payload()
    return Capture(
        *sort_key,
        record.length,
        url,
        *page_fields,
        record.type,
        record.number("warc-refers-to-page-id"),
    )


def read_capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `captures` of each archive in the manifest, in SORT_KEYS order. A corrupt one raises an error naming it."""
    folder = qualify_path(spark, folder)

    def scan_archives(batches: Batches) -> Iterator[Columns]:
        for archive in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with files.open_input_file(f"{folder}/{archive}") as stream:
                try:
                    run = [
                        _record_to_capture(archive, r)
                        for r in read_records(stream)
                        if r.type in (RESPONSE, REVISIT)
                    ]
                except ValueError as error:
                    raise ValueError(f"Cannot read {archive}: {error}") from error
            yield [[sorted(run)]]

    # Range partitioning gives every task the same number of archives; hashing so few file names would cause skew.
    archives = (
        files.read_manifest(spark, folder)
        .select("file")
        .repartitionByRange(shuffle_partitions(spark), "file")
    )
    return map_batches(archives, scan_archives, _RUN_SCHEMA)


def _sample_partition_bounds(
    runs: DataFrame, num_captures: int, num_partitions: int
) -> list[tuple]:
    """Return the lower bound of every partition except the first. The sample only affects partition balance."""
    keys = runs.select(inline("captures")).select(*SORT_KEYS)
    sample = keys.filter(
        pmod(
            xxhash64(*SORT_KEYS),
            max(num_captures // (num_partitions * _SAMPLES_PER_PARTITION), 1),
        )
        == 0
    )
    partitioned = sample.repartitionByRange(num_partitions, *SORT_KEYS).withColumn(
        "part", spark_partition_id()
    )
    return sorted(
        tuple(min_key)
        for _, min_key in partitioned.groupBy("part")
        .agg(F.min(struct(*SORT_KEYS)))
        .collect()
    )[1:]


def _rows(captures: pa.StructArray, field_names: tuple[str, ...]) -> Iterator[tuple]:
    return zip(*(captures.field(name).to_pylist() for name in field_names))


def merge_capture_runs(runs: DataFrame, part_captures: int = 100_000) -> DataFrame:
    """Merge all runs, giving each capture a `part` and a `rank` within it. Ordering by both gives SORT_KEYS order.

    A partition holds at most about `part_captures` captures, which bounds the memory used by each merge.
    """
    spark = runs.sparkSession
    runs, metrics = checkpoint_with_metrics(
        runs, checkpoint_as_table, captures=F.sum(size("captures"))
    )
    num_captures = metrics["captures"] or 0
    num_partitions = max(
        -(-num_captures // part_captures), spark.sparkContext.defaultParallelism
    )
    bounds = spark.sparkContext.broadcast(
        _sample_partition_bounds(runs, num_captures, num_partitions)
    )

    def split_runs(batches: Batches) -> Iterator[Columns]:
        for run in chain.from_iterable(batch["captures"] for batch in batches):
            partition_ids = (
                bisect_right(bounds.value, key) for key in _rows(run.values, SORT_KEYS)
            )
            sizes = {
                partition_id: len(list(group))
                for partition_id, group in groupby(partition_ids)
            }
            yield list(sizes), list_array(
                lengths_to_offsets(list(sizes.values())), run.values
            )

    def merge_slices(slices: pa.RecordBatch) -> Columns:
        merged = list(
            merge_runs(
                [
                    _rows(run_slice.values, Capture._fields)
                    for run_slice in slices["captures"]
                ]
            )
        )
        return (
            [slices["part"][0].as_py()] * len(merged),
            range(len(merged)),
            *zip(*merged),
        )

    return map_groups(
        map_batches(runs, split_runs, f"part int, {_RUN_SCHEMA}"),
        ["part"],
        merge_slices,
        f"part int, rank long, {_CAPTURE_SCHEMA}",
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build the merged index for a folder of archives. Each URL's captures are consecutive rows, oldest first."""
    return merge_capture_runs(read_capture_runs(spark, folder))


def summarize_capture_history(index: DataFrame) -> DataFrame:
    """Return the capture count, first and last capture times, and distinct payload count for each URL key."""
    return index.groupBy("url_key").agg(
        count("*").alias("captures"),
        F.min("timestamp").alias("first_capture"),
        F.max("timestamp").alias("last_capture"),
        count_distinct("payload_digest").alias("versions"),
    )
