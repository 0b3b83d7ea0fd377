"""Store a corpus as token ids in document order, compressing each shard with a Re-Pair grammar.

A `.rpg` file is a sequence of shards. A shard holds the magic bytes `RPG1`, the number of terminals (32 bits) and
seven arrays: document ids, their validity mask, document lengths, the rules' left and right symbols, their expansion
lengths, and the reduced sequence. Each array is stored as its length (64 bits), its bit width (8 bits) and its values
split into planes, least significant first: byte planes, then bit planes. Everything is little-endian. The manifest
has one row per shard.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, substring

from salesweave.llm import files
from salesweave.llm.arrays import binary_array, lengths_to_offsets
from salesweave.llm.corpus import read_corpus_table, select_texts
from salesweave.llm.grammar import Grammar, compress
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.tokens import (
    Encoder,
    default_tokenizer_path,
    broadcast_tokenizer,
    worker_encoder,
)
from salesweave.operators.ordering import with_running_totals
from salesweave.session import shuffle_partitions
from salesweave.storage import new_scratch_path, qualify_path, scratch_table

_MAGIC = b"RPG1"
_SHARD_HEADER = struct.Struct("<4sI")
_ARRAY_HEADER = struct.Struct("<QB")
# Spark samples the range partition keys, so they must be short. Rows are still sorted and written with their full text.
_RANGE_KEY_CHARACTERS = 64
_SHARD_ROW_SCHEMA = "file string, offset long, bytes long, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"


def _pack(values: np.ndarray) -> bytes:
    values = values.view(f"u{values.itemsize}")
    bits = int(values.max(initial=0)).bit_length()
    byte_planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, bits - bits % 8, 8)
    ]
    bit_planes = [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(bits - bits % 8, bits)
    ]
    return b"".join([_ARRAY_HEADER.pack(len(values), bits), *byte_planes, *bit_planes])


def _unpack(stream: io.BytesIO) -> np.ndarray:
    count, bits = _ARRAY_HEADER.unpack(stream.read(_ARRAY_HEADER.size))
    values = np.zeros(count, np.int64)
    for shift in range(0, bits - bits % 8, 8):
        values |= (
            np.frombuffer(stream.read(count), np.uint8, count).astype(np.int64) << shift
        )
    for shift in range(bits - bits % 8, bits):
        plane = np.frombuffer(stream.read(-(-count // 8)), np.uint8, -(-count // 8))
        values |= np.unpackbits(plane, count=count).astype(np.int64) << shift
    return values


@dataclass(frozen=True)
class Shard:
    """A sequence of complete documents compressed with a single grammar."""

    doc_ids: pa.Array
    doc_lengths: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        ids = self.doc_ids.fill_null(0).to_numpy()
        is_valid = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        rules = self.grammar.left, self.grammar.right, self.grammar.expansion_lengths
        arrays = ids, is_valid, self.doc_lengths, *rules, self.grammar.sequence
        return b"".join(
            [_SHARD_HEADER.pack(_MAGIC, self.grammar.terminals), *map(_pack, arrays)]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        stream = io.BytesIO(content)
        magic, num_terminals = _SHARD_HEADER.unpack(stream.read(_SHARD_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        ids, is_valid, lengths, *grammar_arrays = (_unpack(stream) for _ in range(7))
        return cls(
            pa.array(ids, mask=is_valid == 0),
            lengths,
            Grammar(num_terminals, *grammar_arrays),
        )


def _build_shards(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(chunks: list) -> Shard:
        doc_ids, lengths, token_ids = zip(*chunks)
        return Shard(
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            compress(np.concatenate(token_ids)),
        )

    buffer, num_tokens = [], 0
    for batch, texts in iter_text_slices(batches):
        token_ids, offsets = encoder.encode(texts, end_id)
        buffer.append((batch["doc_id"], np.diff(offsets), token_ids))
        num_tokens += len(token_ids)
        if num_tokens >= shard_tokens:
            yield build_shard(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield build_shard(buffer)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 1,
    shard_tokens: int = 1 << 18,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    A shard is flushed once it reaches `shard_tokens` tokens; documents are never split across shards. Every row is
    written: a null or empty text becomes just `end_id`, null `doc_id`s sort first, and ties are ordered by text.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder, tokenizer_bc = files.create_output_folder(
        spark, folder
    ), broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        shards = _build_shards(
            batches, worker_encoder(tokenizer_bc.value), end_id, shard_tokens
        )
        if (first_shard := next(shards, None)) is None:
            return
        filename = files.make_attempt_filename(".rpg")
        rows = []
        with files.open_output_stream(f"{folder}/{filename}") as file:
            for shard in chain([first_shard], shards):
                ids, offset = shard.doc_ids.to_pylist(), file.tell()
                size = file.write(shard.to_bytes())
                rows.append(
                    (
                        filename,
                        offset,
                        size,
                        len(ids),
                        int(shard.doc_lengths.sum()),
                        ids[0],
                        ids[-1],
                    )
                )
        yield list(zip(*rows))

    # Include a text prefix in the partition key so that a skewed id, such as null, is spread across tasks.
    partitioned = select_texts(docs).repartitionByRange(
        "doc_id", substring("text", 1, _RANGE_KEY_CHARACTERS)
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    with scratch_table(
        map_batches(sorted_docs, write_partition, _SHARD_ROW_SCHEMA)
    ) as shard_metadata:
        totals = with_running_totals(
            shard_metadata, ["file", "offset"], stop=col("n_tokens")
        )
        return files.write_manifest(
            totals.withColumn("start", col("stop") - col("n_tokens")), folder
        )


def _open_shards(batches: Batches, folder: str) -> Iterator[tuple[int, Shard]]:
    """Yield (global token offset, shard) for each manifest row."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_input_file(f"{folder}/{row['file']}") as file:
            yield row["start"], Shard.from_bytes(
                file.read_at(row["bytes"], row["offset"])
            )


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    # Set the partition count explicitly: a manifest row takes far more work than Spark would estimate from its size.
    return manifest.repartition(shuffle_partitions(manifest.sparkSession), "start")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian 32-bit)."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for shard_start, shard in _open_shards(batches, folder):
            offsets = lengths_to_offsets(shard.doc_lengths)
            token_ids = shard.grammar.decode(0, len(shard.grammar))
            yield shard.doc_ids, shard_start + offsets[
                :-1
            ], shard.doc_lengths, binary_array(offsets, token_ids)

    manifest = _repartition_manifest(files.read_manifest(spark, folder))
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions [start, stop) as one (start, ids) row per shard, decoding only that range."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for shard_start, shard in _open_shards(batches, folder):
            offset = max(start - shard_start, 0)
            yield [shard_start + offset], [
                shard.grammar.decode(
                    offset, min(stop - shard_start, len(shard.grammar))
                ).tobytes()
            ]

    overlaps = (col("start") < stop) & (col("stop") > start) & lit(start < stop)
    return map_batches(
        _repartition_manifest(files.read_manifest(spark, folder).filter(overlaps)),
        read_partition,
        "start long, ids binary",
    )


def grammar_compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through compressed token shards and return each one's offset, length and checksum."""
    folder = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        default_tokenizer_path(),
    )
    return read_token_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
