from collections import Counter

import numpy as np
import pandas as pd
import pytest

from salesweave.llm.network import fit_temperature, fit_network
from salesweave.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_classifier,
)
from salesweave.llm.random_indexing import sum_context_signatures, build_signatures
from salesweave.llm.vocabulary import Vocabulary
from salesweave.llm.words import Words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, records, collect_sorted

# Transforms that produce synthetic low-quality text; `str` leaves the text unchanged.
TEXT_CORRUPTIONS = (
    str,
    str,
    str,
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: f"{text[:90]}\n" * 12,
)
ROWS = [
    *(
        (n, TEXT_CORRUPTIONS[n % 6](generate_text(n, language=n % 5 // 3)))
        for n in range(420)
    ),
    *EDGE_CASE_ROWS,
]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [
        *((n, int(n % 6 < 3)) for n in range(300)),
        (None, 1),
        (0, None),
        (1, 1),
        (77777, 0),
    ]
    return train_quality_classifier(
        documents(spark, ROWS), labels(spark, label_rows), max_labelled=250
    )


@pytest.fixture(scope="module")
def scores(spark, classifier) -> list[tuple]:
    return collect_sorted(score_quality(documents(spark, ROWS), classifier))


def test_classifies_held_out_documents_correctly(scores):
    predictions = {doc_id: prediction for doc_id, _, prediction in scores}
    assert [predictions[n] for n in range(300, 420)] == [
        int(n % 6 < 3) for n in range(300, 420)
    ]


def test_every_row_gets_probability_based_only_on_text(scores):
    assert Counter(row[0] for row in scores) == Counter(doc_id for doc_id, _ in ROWS)
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, score, prediction in scores
    )
    assert (
        len(
            {
                round(score, 9)
                for doc_id, score, _ in scores
                if doc_id in (9000, 9001, 9002)
            }
        )
        == 1
    )


def test_filter_by_quality_preserves_all_columns(spark, classifier):
    docs_df = documents(spark, ROWS[300:312])
    assert collect_sorted(filter_by_quality(docs_df, classifier)) == collect_sorted(
        docs_df.where("doc_id % 6 < 3")
    )


def test_context_sums_match_brute_force(spark):
    texts = [generate_text(1), "", "one", generate_text(2)]
    vocabulary = Vocabulary(pd.Index([], "int64"), 50, 50)
    (indices, signs), expected = build_signatures(50, 16), np.zeros((50, 16), int)
    for text in texts:
        word_ids = vocabulary.number(Words([text.encode()])).tolist()
        for i, word_id in enumerate(word_ids):
            for context_id in word_ids[max(i - 2, 0) : i] + word_ids[i + 1 : i + 3]:
                np.add.at(
                    expected[word_id], indices[:, context_id], signs[:, context_id]
                )
    assert np.array_equal(
        sum_context_signatures(
            documents(spark, list(enumerate(texts))), vocabulary, 16, 2
        ),
        expected,
    )


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).choice([-1.0, 1.0], (400, 2))
    targets = (inputs.prod(axis=1) > 0).astype(int)
    assert fit_network(inputs, targets).probabilities(inputs) == pytest.approx(
        targets, abs=0.1
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.1)


def test_handles_empty_input(spark):
    empty_model = train_quality_classifier(documents(spark, []), labels(spark, []))
    assert not records(score_quality(documents(spark, []), empty_model))
    assert collect_sorted(score_quality(documents(spark, ROWS[:1]), empty_model)) == [
        (0, 0.5, 1)
    ]
