"""Deduplicate passages across the corpus by removing runs of content-defined chunks whose digests occur earlier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    ifnull,
    isnull,
    octet_length,
    rank,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    zip_with,
)

from salesweave.llm.chunking import chunk_texts
from salesweave.llm.corpus import DOCUMENT_KEYS, read_documents, select_texts, version
from salesweave.llm.expressions import let
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.vocabulary import filter_most_frequent
from salesweave.operators.joins import lookup_join
from salesweave.storage import checkpoint_as_table

_CHUNK_SCHEMA = (
    "doc_id long, version long, start int, length int, digest long, seen_nearby boolean"
)
_HOT_DIGEST_SAMPLE_FRACTION = 1 / 256
_MAX_HOT_DIGESTS = 1 << 18


def _argsort_unique_documents(batch: pa.RecordBatch) -> np.ndarray:
    """Return one row index per distinct DOCUMENT_KEYS value, in the order used by `find_duplicate_chunks`."""
    indexed = pa.table(batch.select(DOCUMENT_KEYS)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    first_rows = indexed.group_by(list(DOCUMENT_KEYS), use_threads=False).aggregate(
        [("row", "min")]
    )
    return first_rows.sort_by([(name, "ascending") for name in DOCUMENT_KEYS])[
        "row_min"
    ].to_numpy()


def chunk_documents(texts: DataFrame, radius: int) -> DataFrame:
    """Split (doc_id, text, version) rows into chunks. `seen_nearby` flags digests seen earlier in the same slice."""

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch, encoded_texts in iter_text_slices(batches):
            row_indices = _argsort_unique_documents(batch)
            chunks = chunk_texts([encoded_texts[i] for i in row_indices], radius)
            doc_keys = batch.select(DOCUMENT_KEYS).take(row_indices[chunks.owners])
            yield *doc_keys.columns, chunks.starts, chunks.lengths, chunks.digests, pd.Index(
                chunks.digests
            ).duplicated()

    return map_batches(texts, chunk_batches, _CHUNK_SCHEMA)


def _occurrence_sort_key() -> Column:
    """Return the sort key for a digest's occurrences: doc_id (nulls last), then version and start offset."""
    return struct(isnull("doc_id").alias("without_id"), *DOCUMENT_KEYS, "start")


def _sample_hot_digests(texts: DataFrame, radius: int) -> DataFrame:
    """Return up to _MAX_HOT_DIGESTS frequent digests, each with its earliest sampled occurrence as `witness`."""
    sampled = chunk_documents(
        texts.sample(_HOT_DIGEST_SAMPLE_FRACTION, seed=0), radius
    ).groupBy("digest", "length")
    digest_counts = sampled.agg(
        F.min(_occurrence_sort_key()).alias("witness"), count("*").alias("count")
    ).where("count > 1")
    return filter_most_frequent(
        checkpoint_as_table(digest_counts), _MAX_HOT_DIGESTS
    ).drop("count")


def build_salted_chunks(texts: DataFrame, radius: int) -> DataFrame:
    """Chunk all texts and add a `salt` to known duplicates, which need not be co-located with other occurrences.

    A chunk is a known duplicate if its digest occurs earlier in the same slice, or if it comes after the digest's
    earliest sampled occurrence (`witness`). Only a few hundred texts precede that occurrence regardless of corpus size,
    and a digest too rare to be sampled as hot accounts for a negligible share of the chunks, so no window partition is
    large. Sampling affects only skew, never the result.
    """
    hot_digests = _sample_hot_digests(texts, radius)
    chunks = chunk_documents(texts, radius).join(
        broadcast(hot_digests), ["digest", "length"], "left"
    )
    is_duplicate = col("seen_nearby") | (_occurrence_sort_key() > col("witness"))
    salt = when(
        is_duplicate, F.hash(*DOCUMENT_KEYS, "start", spark_partition_id())
    ).alias("salt")
    # Emit each `witness` occurrence exactly once, since duplicate rows could repeat it any number of times.
    other_chunks = chunks.where(
        ~_occurrence_sort_key().eqNullSafe(col("witness"))
    ).select(*DOCUMENT_KEYS, "start", "length", "digest", salt)
    sampled_chunks = hot_digests.select("witness.*", "length", "digest").drop(
        "without_id"
    )
    return other_chunks.unionByName(sampled_chunks, allowMissingColumns=True)


def find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return all salted `chunks` except each digest's first occurrence, ranked by doc_id, version and start offset."""
    window = Window.partitionBy("digest", "length", "salt").orderBy(
        asc_nulls_last("doc_id"), "version", "start"
    )
    ranked = chunks.withColumn("rank", rank().over(window))
    return ranked.where("salt IS NOT NULL OR rank > 1").select(
        *DOCUMENT_KEYS, "start", expr("start + length AS end")
    )


def _merge_adjacent_chunks(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's adjacent chunks into `removed_spans`. A span begins at a chunk start where no chunk ends."""
    boundaries = chunks.groupBy(*DOCUMENT_KEYS).agg(
        collect_set("start").alias("starts"), collect_set("end").alias("ends")
    )
    spans = arrays_zip(
        sort_array(array_except("starts", "ends")).alias("start"),
        sort_array(array_except("ends", "starts")).alias("end"),
    )
    long_spans = F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)
    return boundaries.select(*DOCUMENT_KEYS, long_spans.alias("removed_spans")).where(
        size("removed_spans") > 0
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def extract_segments(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(let(text.cast("binary"), extract_segments), "")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, radius: int = 16
) -> DataFrame:
    """Remove runs of duplicate chunks at least `min_bytes` long, keeping only the first occurrence of each passage.

    Each output row has doc_id, the remaining `text`, `removed_bytes`, and `removed_spans` as byte offsets into the
    original text. Chunks average `2 * radius + 1` bytes, and about one chunk remains at each end of a duplicate passage.
    Duplicates within a document are also removed, and texts are chunked in full regardless of length.

    Null texts are returned as empty strings. Null ids rank last, and different texts with the same id are ranked by
    hash. Rows with identical id and text count as one document and get the same result. Empty input returns no rows,
    and other columns are ignored.
    """
    texts = select_texts(docs, version())
    duplicate_spans = _merge_adjacent_chunks(
        find_duplicate_chunks(build_salted_chunks(texts, radius)), min_bytes
    )
    spans = col("removed_spans")
    return (
        lookup_join(texts, duplicate_spans, DOCUMENT_KEYS)
        .withColumn("removed_spans", ifnull(spans, array()))
        .select(
            "doc_id",
            when(size(spans) > 0, _remove_spans(col("text"), spans))
            .otherwise(col("text"))
            .alias("text"),
            expr(
                "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes"
            ),
            spans,
        )
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing passages that already occur earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir))
