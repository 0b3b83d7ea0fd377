"""Train word vectors with random indexing: each vector sums the sparse random signatures of the word's context words."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from salesweave.llm.arrays import mix, find_runs
from salesweave.llm.tasks import Batches, sum_over_tasks, iter_text_slices
from salesweave.llm.vocabulary import Vocabulary, count_words, collect_frequent_words
from salesweave.llm.words import Words
from salesweave.storage import scratch_table

_SIGNATURE_ENTRIES = 4


def build_signatures(vocab_size: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero signature entries, indexed by entry and word id."""
    hashes = mix(np.arange(1, _SIGNATURE_ENTRIES * vocab_size + 1)).reshape(
        _SIGNATURE_ENTRIES, vocab_size
    )
    return ((hashes >> 1) % dimensions).view(np.int64), 2 * (hashes & 1).view(
        np.int64
    ) - 1


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-9)


@dataclass(frozen=True)
class WordVectors:
    """Embeddings with one row per word id. The last coordinate is always 1, so pooling records the total weight."""

    vocabulary: Vocabulary
    vectors: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.vectors.shape[1]

    def _sum_by_text(
        self, word_ids: np.ndarray, text_indices: np.ndarray, text_count: int
    ) -> np.ndarray:
        pairs = np.sort(text_indices << 32 | word_ids)
        starts, counts = find_runs(pairs)
        distinct_ids, counts = pairs[starts] & 0xFFFFFFFF, counts.astype(np.float32)
        offsets = np.searchsorted(pairs[starts] >> 32, np.arange(text_count + 1))
        return np.array(
            [
                counts[a:b] @ self.vectors.take(distinct_ids[a:b], axis=0)
                for a, b in pairwise(offsets)
            ]
        )

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's mean word vector, concatenated with the contribution of repeated tokens to that mean.

        A token is repeated if it equals the previous token or completes a bigram seen earlier in the text. Mean pooling
        alone cannot distinguish a text from the same text repeated ten times. A text with no words yields zeros.
        """
        words = Words(texts)
        word_ids = self.vocabulary.number(words)
        token_keys = words.hashes + mix(words.owners)
        previous_keys = np.roll(token_keys, 1)
        is_repeat = pd.Index(token_keys + mix(previous_keys)).duplicated() | (
            token_keys == previous_keys
        )
        is_repeat[words.bounds[:-1][words.counts > 0]] = False
        sums = [
            self._sum_by_text(word_ids[subset], words.owners[subset], len(texts))
            for subset in (slice(None), is_repeat)
        ]
        return np.hstack(sums) / words.counts.clip(1)[:, None].astype(np.float32)


def sum_context_signatures(
    texts: DataFrame, vocabulary: Vocabulary, dimensions: int, window: int
) -> np.ndarray:
    """For each word id, sum the signatures of the words within `window` positions on either side of every occurrence."""

    def accumulate(batches: Batches) -> np.ndarray:
        sums = np.zeros(vocabulary.size * dimensions, np.int64)
        positions, signs = build_signatures(vocabulary.size, dimensions)
        for _, encoded_texts in iter_text_slices(batches):
            words = Words(encoded_texts)
            word_ids = vocabulary.number(words)
            row_offsets = word_ids * dimensions
            for position, sign in zip(
                positions.take(word_ids, axis=1), signs.take(word_ids, axis=1)
            ):
                for distance in range(1, window + 1):
                    same_text = words.owners[distance:] == words.owners[:-distance]
                    np.add.at(
                        sums,
                        row_offsets[distance:] + position[:-distance],
                        sign[:-distance] * same_text,
                    )
                    np.add.at(
                        sums,
                        row_offsets[:-distance] + position[distance:],
                        sign[distance:] * same_text,
                    )
        return sums

    return sum_over_tasks(
        texts.select("text"), accumulate, (vocabulary.size, dimensions)
    )


def learn_word_vectors(
    texts: DataFrame, vocab_size: int = 1 << 14, dimensions: int = 64, window: int = 2
) -> WordVectors:
    """Train case-sensitive word vectors on the `text` column. Rare words share a vector based on their suffix."""
    with scratch_table(count_words(texts, fold_case=False)) as counts:
        vocabulary = Vocabulary.of(
            collect_frequent_words(counts, 2 * vocab_size), vocab_size
        )
    unit_vectors = _normalize_rows(
        sum_context_signatures(texts, vocabulary, dimensions, window).astype(np.float64)
    )
    # The most frequent words appear in every word's context. Subtract the mean to remove that shared component.
    has_context = unit_vectors.any(axis=1, keepdims=True)
    centred = _normalize_rows(
        (unit_vectors - unit_vectors.sum(axis=0) / max(has_context.sum(), 1))
        * has_context
    )
    return WordVectors(
        vocabulary, np.column_stack([centred, np.ones(vocab_size)]).astype(np.float32)
    )
