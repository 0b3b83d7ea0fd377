"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints, using sharded BK-trees.

The 64 bits are split into `radius + 2` blocks, and each pair of blocks defines a bucket key. Two fingerprints within
the radius match on at least two blocks and therefore share a bucket, so each only needs to query its own buckets' trees.
Buckets are split into bounded-size shards, each with a tree that all later shards in the bucket also query.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    format_string,
    ifnull,
    lit,
    min_by,
    pmod,
    sort_array,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from salesweave.llm.arrays import (
    flatten_list_array,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from salesweave.llm.bk_trees import BKForest, build_trees, find_spanning_edges
from salesweave.llm.corpus import (
    DOCUMENT_KEYS,
    read_documents,
    select_texts,
    version,
    wrap_rows,
)
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.words import Words
from salesweave.operators.graphs import connected_components
from salesweave.operators.joins import Lookup, null_safe_join, lookup_join, salted_join
from salesweave.session import shuffle_partitions
from salesweave.storage import checkpoint_as_table, scratch_table

SHINGLE_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_SHINGLE_BATCH_SIZE = 1 << 17
_COMPARISON_BATCH_SIZE = 1 << 20


def compute_simhashes(texts: Sequence[bytes], shingle_words: int = 3) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    A shingle is `shingle_words` consecutive words (or all words of a shorter text), ASCII-lowercased and joined with
    single spaces.
    """
    words = Words([b" ".join(text.split()) for text in texts], fold_case=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = (words.counts - widths + 1) * (words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = words.ends[first_words + widths[text_indices] - 1]
    joined = words.joined

    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = [
            xxh64_intdigest(joined[start:end], SHINGLE_SEED) for start, end in spans
        ]
        for byte_index, byte_values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                256 * text_indices[batch_slice] + byte_values,
                minlength=256 * len(texts),
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, version, fingerprint) for each row."""

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            yield batch["doc_id"], batch["version"], compute_simhashes(
                texts, shingle_words
            )

    return map_batches(
        select_texts(docs, version()),
        fingerprint_batches,
        "doc_id long, version long, fingerprint long",
    )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build a BK-tree per shard of distinct `fingerprints` as (bucket, shard, nodes, parents), skipping singleton buckets."""
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(64), radius + 2)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    large_buckets = (
        members.groupBy("bucket")
        .agg(ceil(count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    shard = pmod(xxhash64("fingerprint"), ifnull("shards", lit(1))).alias("shard")
    shards = lookup_join(members, large_buckets, ["bucket"]).groupBy(
        "bucket", "shards", shard
    )
    shards = shards.agg(sort_array(collect_set("fingerprint")).alias("nodes"))
    shards = shards.filter("size(nodes) > 1 OR shards > 1").drop("shards")

    def build_batch_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values, sizes = flatten_list_array(batch["nodes"])
            yield *batch.columns, list_array(
                lengths_to_offsets(sizes), build_trees(values, sizes)
            )

    return map_batches(
        shards,
        build_batch_trees,
        "bucket long, shard long, nodes array<long>, parents array<int>",
    )


def _find_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Probe each tree with its own shard and the later shards in its bucket, hash-partitioning the pairs across tasks.

    The trees are broadcast if their measured size allows it; otherwise they are shuffle-joined to the probes.
    """
    probes = trees.selectExpr(
        "bucket",
        "shard AS origin",
        "nodes AS probes",
        "explode(sequence(0, shard)) AS shard",
    )
    shard_pairs = lookup_join(probes, trees, ["bucket", "shard"], "inner")
    shard_pairs = shard_pairs.repartition(
        shuffle_partitions(trees.sparkSession), "bucket", "shard", "origin"
    )

    def search_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            max_comparisons = (
                flatten_list_array(batch["probes"])[1].astype(np.int64)
                * flatten_list_array(batch["nodes"])[1]
            )
            for rows in (
                batch[row_slice]
                for row_slice in slice_by_size(max_comparisons, _COMPARISON_BATCH_SIZE)
            ):
                forest = BKForest(
                    flatten_list_array(rows["nodes"])[0],
                    *flatten_list_array(rows["parents"]),
                )
                values, counts = flatten_list_array(rows["probes"])
                yield find_spanning_edges(
                    forest, values, np.repeat(np.arange(len(rows)), counts), radius
                )

    return map_batches(
        shard_pairs.select("probes", "nodes", "parents"), search_trees, "a long, b long"
    )


def with_components(
    fingerprinted: DataFrame, radius: int = 3, shard_size: int = 2048
) -> DataFrame:
    """Label connected components, linking fingerprints within Hamming distance `radius`. The input is read twice.

    `component_id` is the component's smallest doc_id. `component` is its smallest fingerprint, which identifies it even
    with duplicate or null ids. Fingerprints are deduplicated first, so exact copies add no cost to the graph search.
    """
    with scratch_table(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    ) as distinct:
        with scratch_table(_build_shard_trees(distinct, radius, shard_size)) as trees:
            components = connected_components(
                _find_edges(trees, radius)
            ).withColumnRenamed("node", "fingerprint")
        members = null_safe_join(distinct, components, ["fingerprint"], "left")
        members = members.withColumn("component", ifnull("component", "fingerprint"))
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = checkpoint_as_table(
            salted_join(members, component_ids, ["component"]).drop("first_id")
        )
    return salted_join(fingerprinted, assignments, ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` as 16 hex digits, and `component_id`, the smallest id in its component.

    Texts are hashed in full regardless of length. Null, empty and blank texts have fingerprint zero and are clustered
    like any other. Rows that share an id are linked only by text similarity. `component_id` is null only if every id in
    the component is null. Empty input returns no rows, and other columns are ignored.
    """
    clustered = with_components(
        checkpoint_as_table(fingerprint_documents(docs, shingle_words)), radius
    )
    return clustered.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id, or all ids are null, keep the row whose JSON representation sorts first.
    """
    clustered = with_components(
        checkpoint_as_table(fingerprint_documents(docs, shingle_words)), radius
    )
    has_min_id = col("doc_id").eqNullSafe(col("component_id")).alias("leads")
    doc_counts = checkpoint_as_table(
        clustered.groupBy(*DOCUMENT_KEYS, "component", has_min_id).count()
    )
    tied_components = (
        doc_counts.filter("leads")
        .groupBy("component")
        .agg(F.sum("count").alias("rows"))
        .filter("rows > 1")
    )
    tied_components = Lookup.of(tied_components, ["component"])
    tied_keys = tied_components.join(doc_counts.filter("leads"), "left_semi").select(
        *DOCUMENT_KEYS, "component"
    )

    excluded_keys = (
        doc_counts.filter("NOT leads")
        .select(*DOCUMENT_KEYS)
        .union(tied_keys.select(*DOCUMENT_KEYS))
    )
    deduplicated = lookup_join(
        wrap_rows(docs), excluded_keys, DOCUMENT_KEYS, "left_anti"
    ).select("row")
    if not tied_components.is_empty:
        tied_rows = lookup_join(
            wrap_rows(docs), tied_keys, DOCUMENT_KEYS, "inner"
        ).groupBy("component")
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate component."""
    return find_near_duplicates(read_documents(spark, data_dir))
