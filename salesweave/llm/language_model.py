"""Score documents by their likelihood under a language model trained on the corpus.

Texts are tokenized into ASCII-lowercased words followed by an end token. Every training word has its own symbol in a
maximum-entropy model, both as a target and in every feature, initialized from its exact corpus count plus one. All but
the most frequent words are grouped by suffix. Words that do not fit in the broadcast stay in distributed vocabulary
shards (the `shelf` column). Each shard has an extra out-of-vocabulary symbol, so probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from salesweave.llm.corpus import in_fold, read_documents, select_texts
from salesweave.llm.maxent import SGDTrainer, MaxEnt
from salesweave.llm.shelves import (
    ROUTED_TOKENS_SCHEMA,
    TOKEN_DTYPE,
    ShardedVocabulary,
    deliver,
    parcels,
    read_vocab_shards,
)
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.vocabulary import count_words, collect_frequent_words
from salesweave.llm.weights import WEIGHT_UPDATE_SCHEMA
from salesweave.llm.words import Words
from salesweave.storage import checkpoint_as_table

_MIN_ROWS = 40_009
_ROWS_PER_ROOT_TOKEN = 8
_MAX_WIDTH = 255
_PARTIAL_SCORE_SCHEMA = f"{ROUTED_TOKENS_SCHEMA}, doc_id long, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """`vocabulary`, `masses` and `maxent` cover broadcast words and shard ids. `shelved` holds any sharded words."""

    shelved: DataFrame | None
    vocabulary: ShardedVocabulary
    masses: np.ndarray
    maxent: MaxEnt
    texts: int
    tokens: int
    distinct: int


def _share(spark: SparkSession, model: LanguageModel) -> Broadcast:
    return spark.sparkContext.broadcast(replace(model, shelved=None))


class _TokenBatch:
    """A batch of texts encoded as model symbols, with row ids starting at `first_row`."""

    def __init__(
        self, content: list[bytes], model: LanguageModel, first_row: int
    ) -> None:
        words = Words(content, fold_case=True)
        end_symbol = model.maxent.end
        self.first_row = first_row
        self.bounds = words.bounds
        self.numbers = model.vocabulary.number(words)
        self.is_listed = self.numbers < len(model.vocabulary.listed)
        non_broadcast_idx = np.flatnonzero(~self.is_listed)
        self._shelved = non_broadcast_idx[
            model.masses[self.numbers[non_broadcast_idx]] > 1
        ]
        self._hashes, word_ids = words.hashes[self._shelved], self.numbers.astype(
            np.uint32
        )
        del words
        word_ids[self._shelved] = end_symbol + 1 + (self._hashes >> 33)
        self.symbols, word_ids = (
            np.insert(values, self.bounds[1:], end_symbol)
            for values in (self.numbers, word_ids)
        )
        self.history = model.maxent.history(self.symbols, word_ids)

    def parcels(self) -> Columns:
        """Return the tokens to route to vocabulary shards, along with their contexts."""
        tokens = np.empty(len(self._shelved), TOKEN_DTYPE)
        text_idx = np.searchsorted(self.bounds, self._shelved, "right") - 1
        tokens["word"], tokens["text"] = self._hashes.view(np.int64), text_idx
        tokens["earlier"], tokens["kinds"] = (
            context[:, self._shelved + text_idx].T for context in self.history
        )
        return parcels(self.numbers[self._shelved], tokens, self.first_row)


def _tokenize_batches(
    batches: Batches, model: LanguageModel
) -> Iterator[tuple[pa.RecordBatch, _TokenBatch]]:
    first_row = TaskContext.get().partitionId() << 33
    for batch, content in iter_text_slices(batches):
        yield batch, _TokenBatch(content, model, first_row)
        first_row += len(content)


def _run_training_step(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    """Run SGD on each task's texts or vocabulary shards, then apply the mean update to each weight row."""
    broadcast_model = _share(texts.sparkSession, model)

    def create_trainer() -> SGDTrainer:
        return SGDTrainer(
            broadcast_model.value.maxent,
            learning_rate,
            seed=TaskContext.get().partitionId(),
        )

    def train_on_texts(batches: Batches) -> Iterator[Columns]:
        trainer = create_trainer()
        for _, tokens in _tokenize_batches(batches, broadcast_model.value):
            trainer.learn(tokens.symbols, tokens.history)
        yield from broadcast_model.value.maxent.weights.report(
            trainer.weights, trainer.visits, team=0
        )

    def train_on_shards(batches: Batches) -> Iterator[Columns]:
        trainer = create_trainer()
        for shard_batch in read_vocab_shards(
            batches, broadcast_model.value.maxent.width
        ):
            trainer.learn(shard_batch.leaves, shard_batch.history, shard_batch.tree)
        yield from broadcast_model.value.maxent.weights.report(
            trainer.weights, trainer.visits, team=1
        )

    weight_updates = map_batches(texts, train_on_texts, WEIGHT_UPDATE_SCHEMA)
    if model.shelved is not None:
        routed_tokens = map_batches(
            texts,
            lambda batches: (
                tokens.parcels()
                for _, tokens in _tokenize_batches(batches, broadcast_model.value)
            ),
            ROUTED_TOKENS_SCHEMA,
        )
        weight_updates = weight_updates.union(
            map_batches(
                deliver(routed_tokens, model.shelved),
                train_on_shards,
                WEIGHT_UPDATE_SCHEMA,
            )
        )
    weights = model.maxent.weights.updated(weight_updates)
    broadcast_model.destroy()
    return replace(model, maxent=replace(model.maxent, weights=weights))


def _init_model(
    texts: DataFrame, width: int, rows_per_feature: int | None, broadcast_words: int
) -> LanguageModel:
    word_counts = checkpoint_as_table(count_words(texts, fold_case=True))
    num_texts = texts.count()
    frequent_words = collect_frequent_words(word_counts, broadcast_words)
    rare_words = (
        word_counts.where(col("count") < int(frequent_words["count"].min()))
        if len(frequent_words)
        else word_counts
    )
    suffix_stats = (
        rare_words.groupBy("ending")
        .agg(count("*").alias("words"), F.sum("count").alias("uses"))
        .toArrow()
    )
    suffixes, words_per_suffix, tokens_per_suffix = (
        values.to_numpy() for values in suffix_stats.columns
    )
    num_groups = width**2 // 4
    num_tokens = (
        int(frequent_words["count"].sum() + tokens_per_suffix.sum()) + num_texts
    )
    vocabulary = ShardedVocabulary.around(
        frequent_words["word"].to_numpy(),
        num_groups,
        suffixes,
        words_per_suffix + tokens_per_suffix,
    )

    smoothed_counts = np.ones(vocabulary.size + 1, np.int64)
    sharded_words = None
    smoothed_counts[: len(frequent_words)], smoothed_counts[-1] = (
        frequent_words["count"].to_numpy() + 1,
        num_texts + 1,
    )
    if len(suffixes):
        sharded_words = vocabulary.shelve(rare_words, suffixes)
        for shard_id, shard_total in (
            sharded_words.groupBy("shelf").agg(F.sum(col("count") + 1)).collect()
        ):
            smoothed_counts[shard_id] += shard_total
    group_ids = np.arange(len(smoothed_counts))
    group_ids[3 * num_groups : len(frequent_words)] = vocabulary.group_of(
        frequent_words["ending"].to_numpy()[3 * num_groups :]
    )
    group_ids[len(frequent_words) : -1] = np.repeat(
        vocabulary.bounds[:-1], np.diff(vocabulary.bounds)
    )

    rows_per_feature = rows_per_feature or _MIN_ROWS + _ROWS_PER_ROOT_TOKEN * isqrt(
        num_tokens
    )
    maxent = MaxEnt.untrained(
        smoothed_counts, width, rows_per_feature, pd.factorize(group_ids)[0]
    )
    vocab_size = len(frequent_words) + int(words_per_suffix.sum()) + bool(num_texts)
    return LanguageModel(
        sharded_words,
        vocabulary,
        smoothed_counts,
        maxent,
        num_texts,
        num_tokens,
        vocab_size,
    )


def train_language_model(
    docs: DataFrame,
    width: int = 32,
    rows_per_feature: int | None = None,
    updates: int = 3,
    learning_rate: float = 0.1,
    broadcast_words: int = 1 << 20,
) -> LanguageModel:
    """Count all words in the corpus, then train for one epoch split into `updates` global weight updates.

    Each class has `width` members, and the number of classes grows with the vocabulary. Each feature is hashed into
    `rows_per_feature` rows, which by default scales with the square root of the token count. Up to `broadcast_words`
    words are broadcast and the rest are sharded, which affects their class assignment but not their counts. Duplicate
    rows are counted once per occurrence. Empty input produces a model with an empty vocabulary.
    """
    if width > _MAX_WIDTH:
        raise ValueError(f"A class can have at most {_MAX_WIDTH} members")
    texts = select_texts(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    model = _init_model(texts, width, rows_per_feature, broadcast_words)
    # Each task emits updates for the whole weight table, so cap partitions at the core count regardless of input size.
    texts = (
        texts.coalesce(parallelism)
        if texts.rdd.getNumPartitions() > parallelism
        else texts
    )
    for step in range(updates):
        step_texts = texts.where(pmod(xxhash64("doc_id"), updates) == step)
        model = _run_training_step(
            step_texts.select("text"), model, learning_rate / (1 + step)
        )
    return model


def _score_with_shared_model(texts: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    """Return one partial score row per text from the broadcast model, plus rows of tokens to route to shards."""

    def score_partition(batches: Batches) -> Iterator[Columns]:
        model = broadcast_model.value
        for batch, tokens in _tokenize_batches(batches, model):
            word_counts = np.diff(tokens.bounds)
            rows = np.arange(len(batch))
            routed_tokens = tokens.parcels()
            text_idx = np.repeat(rows, word_counts)[tokens.is_listed]
            log_counts = np.bincount(
                text_idx,
                np.log10(model.masses[tokens.numbers[tokens.is_listed]]),
                len(rows),
            )
            log_probs = model.maxent.log10_probabilities(tokens.symbols, tokens.history)
            yield (
                pa.nulls(len(rows)),
                tokens.first_row + rows,
                pa.nulls(len(rows)),
                batch["doc_id"],
                word_counts + 1,
                np.bincount(text_idx, minlength=len(rows)) + bool(model.texts),
                log_counts + log10(model.texts + 1),
                np.add.reduceat(log_probs, tokens.bounds[:-1] + rows),
            )
            yield *routed_tokens, *[pa.nulls(len(routed_tokens[0]))] * 5

    return map_batches(texts, score_partition, _PARTIAL_SCORE_SCHEMA)


def _score_on_vocab_shards(
    shard_inputs: DataFrame, broadcast_model: Broadcast
) -> DataFrame:
    """Compute each routed token's shard-level contribution to its document's counts and score."""

    def score_partition(batches: Batches) -> Iterator[Columns]:
        maxent = broadcast_model.value.maxent
        for shard_batch in read_vocab_shards(batches, maxent.width):
            log_probs = maxent.log10_probabilities(
                shard_batch.leaves, shard_batch.history, shard_batch.tree
            )
            yield shard_batch.rows, shard_batch.counts.clip(max=1), np.log10(
                shard_batch.counts + 1
            ), log_probs

    return map_batches(
        shard_inputs,
        score_partition,
        "row long, n_known long, log_counts double, score double",
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity for each row.

    `score` is the log10 probability of the full, untruncated text, and `base_score` is the same under a unigram model
    with add-one smoothing. Null or empty text is scored as a single end token. Scores depend only on the text, so null
    and duplicate ids pass through. Empty input returns no rows, and other columns are ignored.
    """
    broadcast_model = _share(docs.sparkSession, model)
    partial_scores = checkpoint_as_table(
        _score_with_shared_model(select_texts(docs), broadcast_model)
    )
    scored = partial_scores.where("shelf IS NULL").drop("shelf", "tokens")
    if model.shelved is not None:
        shard_inputs = deliver(
            partial_scores.where("shelf IS NOT NULL").select("shelf", "row", "tokens"),
            model.shelved,
        )
        contributions = scored.unionByName(
            _score_on_vocab_shards(shard_inputs, broadcast_model),
            allowMissingColumns=True,
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "score")
        )
        scored = contributions.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), *sum_exprs
        )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score all documents, flagging the remaining fold as `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    scores = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
