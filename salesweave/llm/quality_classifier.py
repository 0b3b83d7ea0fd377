"""Supervised document quality classifier built from pooled word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    min_by,
    shiftrightunsigned,
    xxhash64,
)

from salesweave.llm.arrays import flatten_list_array, list_array
from salesweave.llm.corpus import (
    in_fold,
    read_documents,
    read_quality_labels,
    resolve_labels,
    select_texts,
    version,
)
from salesweave.llm.network import Network, fit_network
from salesweave.llm.random_indexing import WordVectors, learn_word_vectors
from salesweave.llm.tasks import (
    Batches,
    Columns,
    ensure_session_configured,
    map_batches,
    iter_text_slices,
)

DEFAULT_QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    word_vectors: WordVectors
    network: Network

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1, based only on the full `text` column. Null text is treated as empty."""
        ensure_session_configured(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            pooled = np.vstack(
                [
                    broadcast_model.value.word_vectors.pool(content)
                    for _, content in slices
                ]
            )
            return pa.array(broadcast_model.value.network.probabilities(pooled))

        return quality(col("text"))


def _sample_labelled_vectors(
    texts: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int
) -> pa.Table:
    """Return labels and pooled vectors for the `limit` labelled ids with the lowest hashes, sorted by hash."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1).alias("lot")
    matched_labels = resolve_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    # Prefilter ids whose hash is far too high to be sampled; otherwise every task would send its own top `limit` rows.
    fraction = 2 * (limit + 100) / max(matched_labels.count(), 1)
    sampled_labels = (
        matched_labels.filter(sample_key <= fraction * 2**63)
        .orderBy(sample_key)
        .limit(limit)
    )

    def pool_vectors(batches: Batches) -> Iterator[Columns]:
        for batch, content in iter_text_slices(batches):
            pooled = list_array(
                vectors.pooled_size * np.arange(len(content) + 1),
                vectors.pool(content).ravel(),
            )
            yield batch["lot"], batch["version"], batch["label"], pooled

    sampled_texts = texts.join(broadcast(sampled_labels), "doc_id").select(
        sample_key, version(), "label", "text"
    )
    pooled = map_batches(
        sampled_texts,
        pool_vectors,
        "lot long, version long, label int, pooled array<float>",
    )
    return (
        pooled.groupBy("lot", "label")
        .agg(min_by("pooled", "version").alias("pooled"))
        .toArrow()
        .sort_by("lot")
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000
) -> QualityClassifier:
    """Train word vectors on all texts, then fit the network on at most `max_labelled` (doc_id, label) rows.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to 0. Examples are
    deduplicated by id. If either class is missing, every text scores the add-one smoothed positive rate.
    """
    texts = select_texts(docs)
    vectors = learn_word_vectors(texts)
    sample = _sample_labelled_vectors(texts, labels, vectors, max_labelled)
    inputs = flatten_list_array(sample["pooled"].combine_chunks())[0].reshape(
        -1, vectors.pooled_size
    )
    return QualityClassifier(vectors, fit_network(inputs, sample["label"].to_numpy()))


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return doc_id, `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`) for each row.

    Identical texts get the same score regardless of id, and null, empty and blank texts share one score. Texts are
    never truncated. Empty input returns no rows, and other columns are ignored.
    """
    scored = docs.select("doc_id", classifier.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(classifier.score(docs.sparkSession) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents. One of five folds is flagged as `held_out`, and its labels are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    classifier = train_quality_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    return score_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
