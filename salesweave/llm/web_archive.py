"""Write web pages to WARC archives with deduplicated payloads, and read them back through the capture index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    ifnull,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_add,
    translate,
    unhex,
    unix_seconds,
    when,
)

from salesweave.functions.columns import column
from salesweave.llm import files
from salesweave.llm.capture_index import index_archives
from salesweave.llm.corpus import read_corpus_table
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.warc_records import RESPONSE, PageFetch, encode_record, read_records
from salesweave.operators.joins import lookup_join
from salesweave.sources.formats import repartition_if_needed
from salesweave.storage import new_scratch_path, qualify_path


def _build_page_fetches(pages: DataFrame, timestamp_col: str | None) -> DataFrame:
    """Return (visit, text, digest) per page. Uses TIMESTAMP_NTZ so dates do not depend on the session time zone."""
    seconds = (
        ifnull(unix_seconds(column(timestamp_col).cast("timestamp")), lit(0))
        if timestamp_col
        else lit(0)
    )
    timestamp = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    date = concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))
    fetch = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").alias("url"),
        date.alias("date"),
    )
    text = ifnull("html", lit(""))
    return pages.select(
        fetch.alias("visit"), text.alias("text"), unhex(sha2(text, 256)).alias("digest")
    )


def _with_originals(fetches: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column that links each duplicate payload to the fetch with the largest page id."""
    by_payload = fetches.filter(octet_length("text") >= min_bytes).groupBy("digest")
    originals = by_payload.agg(
        F.max("visit").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = ~col("original.page_id").eqNullSafe(col("visit.page_id"))
    joined = lookup_join(fetches, originals.drop("copies"), ["digest"])
    return joined.select(
        "visit", "text", when(is_revisit, col("original")).alias("original")
    )


def _encode_records(batches: Batches) -> Iterator[bytes]:
    for batch, payloads in iter_text_slices(batches):
        for fetch, payload, original in zip(
            batch["visit"].to_pylist(), payloads, batch["original"].to_pylist()
        ):
            yield encode_record(
                PageFetch(**fetch), payload, original and PageFetch(**original)
            )


def write_archives(
    pages: DataFrame,
    folder: str,
    timestamp_col: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    archive_records: int = 50_000,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to `.warc.gz` files and return their manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id is written as the
    response and the others as revisits. Null ids sort lowest, and rows tied for the largest id are all responses.

    `timestamp_col` names the capture time column; if it is omitted or its value is null, the Unix epoch is used.
    Null HTML is stored as an empty payload, pages are never truncated, and a null or empty URL becomes `about:blank`.
    An archive rolls over once it reaches `archive_bytes` or `archive_records`. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    folder = files.create_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = _encode_records(batches)
        for file_idx, first_record in enumerate(records):
            filename = files.make_attempt_filename(".warc.gz", file_idx)
            with files.open_output_stream(f"{folder}/{filename}") as archive:
                for num_records, record in enumerate(chain([first_record], records), 1):
                    archive.write(record)
                    if (
                        size := archive.tell()
                    ) >= archive_bytes or num_records >= archive_records:
                        break
            yield [filename], [num_records], [size]

    fetches = _with_originals(
        _build_page_fetches(pages, timestamp_col), min_revisit_bytes
    )
    return files.write_manifest(
        map_batches(fetches, write_partition, "file string, records long, bytes long"),
        folder,
    )


def fetch_payloads(captures: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Return (page_id, url, timestamp, payload) for the given captures, reading each payload once by its offset."""
    folder = qualify_path(index.sparkSession, folder)
    digests = captures.select("payload_digest").distinct()
    responses = lookup_join(
        index.filter(col("record_type") == RESPONSE),
        digests,
        ["payload_digest"],
        "left_semi",
    )
    locations = responses.groupBy("payload_digest").agg(
        F.min(struct("archive", "offset")).alias("place")
    )
    locations = (
        locations.select("payload_digest", "place.*")
        .repartition("archive")
        .sortWithinPartitions("archive", "offset")
    )

    def read_payloads(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, archive_rows in groupby(rows, lambda row: row["archive"]):
            with files.open_input_file(f"{folder}/{archive}") as stream:
                for row in archive_rows:
                    stream.seek(row["offset"])
                    yield [row["payload_digest"]], [next(read_records(stream)).payload]

    payloads = map_batches(
        locations, read_payloads, "payload_digest string, payload binary"
    )
    return lookup_join(captures, payloads, ["payload_digest"]).select(
        "page_id", "url", "timestamp", "payload"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and return each page's record metadata and position in the index."""
    folder = new_scratch_path(spark, "web-archives")
    write_archives(
        repartition_if_needed(
            read_corpus_table(spark, data_dir, "pages"), by=["page_id"]
        ),
        folder,
    )
    return index_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "part",
        "rank",
    )
