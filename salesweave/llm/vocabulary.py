"""Count words across a corpus and map them to ids in a fixed-size vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from salesweave.llm.arrays import mix, downcast_unsigned, lengths_to_offsets
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.words import Words


def count_words(texts: DataFrame, fold_case: bool) -> DataFrame:
    """Return (word, ending, count) for each distinct word in the `text` column, where `word` is its 64-bit hash."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for _, batch_texts in iter_text_slices(batches):
            words = Words(batch_texts, fold_case)
            codes, hashes = pd.factorize(words.hashes)
            suffixes = np.zeros(len(hashes), np.int32)
            suffixes[codes] = words.endings
            yield hashes.view(np.int64), suffixes, np.bincount(codes)

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word long, ending int, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` rows with the highest `count`. The threshold is a power of two to avoid a global sort."""
    bit_length = length(F.bin("count"))
    min_bits, running_total = 65, 0
    for bits, num_words in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) <= limit:
            min_bits = bits
    return counts.where(bit_length >= min_bits)


def collect_frequent_words(counts: DataFrame, limit: int) -> pd.DataFrame:
    """Collect at most `limit` of the most frequent words to the driver, sorted by descending count."""
    frequent_words = filter_most_frequent(counts, limit).toArrow().to_pandas()
    return frequent_words.sort_values(
        ["count", "word"], ascending=[False, True], ignore_index=True
    )


class WordIndex:
    """Word hash lookup that works like a pandas Index but avoids building a hash table in every task."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._shift = 64 - max(len(hashes).bit_length(), 1)
        self._numbers = downcast_unsigned(np.argsort(hashes.view(np.uint64)))
        self._sorted = hashes.view(np.uint64)[self._numbers]
        bucket_sizes = np.bincount(
            (self._sorted >> self._shift).view(np.int64),
            minlength=1 << 64 - self._shift,
        )
        self._starts = downcast_unsigned(lengths_to_offsets(bucket_sizes))

    def __len__(self) -> int:
        return len(self._sorted)

    def get_indexer(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's position in the index, or -1 if it is missing."""
        if not len(self):
            return np.full(len(hashes), -1)
        targets = hashes.view(np.uint64)
        clamped = np.minimum(targets, self._sorted[-1])
        positions = self._starts.take((clamped >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._sorted.take(positions) < clamped)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self._sorted.take(positions.take(pending)) < clamped.take(pending)
            ]
        return np.where(
            self._sorted.take(positions) == targets,
            self._numbers.take(positions),
            np.int64(-1),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to ids below `size`.

    Words in `listed` get unique ids. Out-of-vocabulary words are hashed by suffix into buckets with the highest ids.
    """

    listed: pd.Index | WordIndex
    size: int
    ending_groups: int

    @classmethod
    def of(cls, frequent_words: pd.DataFrame, size: int) -> Vocabulary:
        """Build a vocabulary from the top of `frequent_words`, reserving a quarter of the ids for suffix buckets."""
        num_buckets = -(-size // 4)
        return cls(
            pd.Index(frequent_words["word"].head(size - num_buckets).copy()),
            size,
            num_buckets,
        )

    def group_of(self, suffixes: np.ndarray) -> np.ndarray:
        return self.size - 1 - (mix(suffixes) % self.ending_groups).view(np.int64)

    def number(self, words: Words) -> np.ndarray:
        word_ids = self.listed.get_indexer(words.hashes.view(np.int64))
        return np.where(word_ids >= 0, word_ids, self.group_of(words.endings))
