"""Split words that do not fit in the broadcast vocabulary into bounded-size shards, and route tokens to their shard.

The shared part of the language model treats each shard (the `shelf` column) as a single symbol. That symbol is the root
of a class tree with one leaf per word in the shard and one for unseen words. Only the task that processes the shard
builds this tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salesweave.llm.arrays import binary_array, mix, lengths_to_offsets, find_runs
from salesweave.llm.maxent import CONTEXT_LENGTH, ClassTree, History
from salesweave.llm.tasks import Batches, Columns
from salesweave.llm.vocabulary import Vocabulary, WordIndex
from salesweave.llm.words import Words

# Each record packs the tokens from one slice of texts for one shard. `row` is the row id of the slice's first text.
ROUTED_TOKENS_SCHEMA = "shelf int, row long, tokens binary"
TOKEN_DTYPE = np.dtype(
    [
        ("word", "i8"),
        ("earlier", "u4", CONTEXT_LENGTH),
        ("kinds", "u2", CONTEXT_LENGTH),
        ("text", "u2"),
    ]
)

# Target shard size, measured as distinct words plus training tokens.
_SHELF_MASS = 1 << 18


def _bucket_suffixes(suffixes: np.ndarray, bucket_count: int) -> np.ndarray:
    return bucket_count - 1 - (mix(suffixes) % bucket_count).view(np.int64)


@dataclass(frozen=True)
class ShardedVocabulary(Vocabulary):
    """A vocabulary that maps unlisted words to shard ids. Suffix group i owns shards `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray

    @classmethod
    def around(
        cls,
        listed_words: np.ndarray,
        group_count: int,
        suffixes: np.ndarray,
        weights: np.ndarray,
    ) -> ShardedVocabulary:
        """Build a vocabulary with enough shards for the unlisted words, given their total `weights` per suffix."""
        shard_counts = np.ceil(
            np.bincount(_bucket_suffixes(suffixes, group_count), weights, group_count)
            / _SHELF_MASS
        ).astype(np.int64)
        bounds = len(listed_words) + lengths_to_offsets(shard_counts.clip(1))
        return cls(WordIndex(listed_words), int(bounds[-1]), group_count, bounds)

    def group_of(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the first shard id of each suffix's group."""
        return self.bounds[_bucket_suffixes(suffixes, self.ending_groups)]

    def _shelf_counts(self, suffixes: np.ndarray) -> np.ndarray:
        return np.diff(self.bounds)[_bucket_suffixes(suffixes, self.ending_groups)]

    def number(self, words: Words) -> np.ndarray:
        hashes = words.hashes.view(np.int64)
        word_ids = self.listed.get_indexer(hashes)
        unlisted = np.flatnonzero(word_ids < 0)
        word_ids[unlisted] = self.group_of(words.endings[unlisted]) + hashes[
            unlisted
        ] % self._shelf_counts(words.endings[unlisted])
        return word_ids

    def shelve(self, counts: DataFrame, suffixes: np.ndarray) -> DataFrame:
        """Assign unlisted word counts to shards, given their distinct `suffixes`, and return (shelf, word, count)."""
        shard_ranges = pa.table(
            {
                "ending": suffixes,
                "first": self.group_of(suffixes),
                "shelves": self._shelf_counts(suffixes),
            }
        )
        joined = counts.join(
            broadcast(counts.sparkSession.createDataFrame(shard_ranges)), "ending"
        )
        return joined.selectExpr(
            "int(first + pmod(word, shelves)) AS shelf", "word", "count"
        )


def parcels(shard_ids: np.ndarray, tokens: np.ndarray, first_row: int) -> Columns:
    """Group a slice's TOKEN_DTYPE records by shard id and pack them into ROUTED_TOKENS_SCHEMA columns."""
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_runs(shard_ids[order])
    packed = binary_array(
        lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize, tokens[order].view(np.uint8)
    )
    return shard_ids[order][starts], np.full(len(starts), first_row), packed


def deliver(routed_tokens: DataFrame, shard_words: DataFrame) -> DataFrame:
    """Co-partition words and tokens by shard, with one partition per core.

    Each shard's words are sorted before its tokens, as `read_vocab_shards` requires.
    """
    combined = shard_words.unionByName(routed_tokens, allowMissingColumns=True)
    partition_count = routed_tokens.sparkSession.sparkContext.defaultParallelism
    return combined.repartition(partition_count, "shelf").sortWithinPartitions(
        "shelf", "row"
    )


@dataclass(frozen=True)
class VocabShardBatch:
    """A batch of one shard's tokens, with their leaves in the shard's `tree`, training counts and source row ids."""

    tree: ClassTree
    history: History
    leaves: np.ndarray
    counts: np.ndarray
    rows: np.ndarray


def _split_batches_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shelf"].to_numpy().astype(np.int64) + batch[
            "row"
        ].is_valid().to_numpy(zero_copy_only=False)
        for start, length in zip(*find_runs(keys)):
            yield int(keys[start]), batch.slice(start, length)


def read_vocab_shards(batches: Batches, width: int) -> Iterator[VocabShardBatch]:
    """Yield the token batches of each shard.

    Only one shard's words and one batch of tokens are held in memory at a time, regardless of word frequency.
    """
    for key, keyed_batches in groupby(_split_batches_by_shard(batches), itemgetter(0)):
        shard_id, has_tokens = divmod(key, 2)
        shard_batches = map(itemgetter(1), keyed_batches)
        if not has_tokens:
            vocab_table = pa.Table.from_batches(list(shard_batches)).sort_by("word")
            words = pd.Index(vocab_table["word"].to_numpy())
            counts = np.append(vocab_table["count"].to_numpy(), 0)
            continue
        tree = ClassTree.of(
            counts + 1, width, first_row=int(mix(np.array([shard_id]))[0] >> 33)
        )
        for batch in shard_batches:
            payloads = batch["tokens"].to_pylist()
            tokens = np.frombuffer(b"".join(payloads), TOKEN_DTYPE)
            first_rows = np.repeat(
                batch["row"].to_numpy(),
                [len(payload) // TOKEN_DTYPE.itemsize for payload in payloads],
            )
            leaves = words.get_indexer(tokens["word"]) % len(counts)
            history = (tokens["earlier"].T, tokens["kinds"].T)
            yield VocabShardBatch(
                tree, history, leaves, counts[leaves], first_rows + tokens["text"]
            )
