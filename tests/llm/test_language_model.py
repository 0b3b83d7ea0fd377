import pickle
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from salesweave.llm.language_model import score_documents, train_language_model
from salesweave.llm.maxent import SGDTrainer, MaxEnt
from salesweave.llm.vocabulary import WordIndex
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_vocabulary, words_of
from tests.support import assert_same_rows, records, collect_sorted


def generate_markov_text(seed: int) -> str:
    """Generate text from a first-order Markov chain in which each word has two possible successors."""
    rng, words, state = Random(seed), generate_vocabulary(3)[:60], seed % 60
    return " ".join(
        words[state := (7 * state + rng.choice([1, 2])) % 60] for _ in range(150)
    )


TRAINING = [*((n, generate_markov_text(n)) for n in range(200)), *EDGE_CASE_ROWS]
UNSEEN = [(1000 + n, generate_markov_text(1000 + n)) for n in range(10)]
SHUFFLED = [
    (1000 + doc_id, " ".join(Random(1).sample(text.split(), 150)))
    for doc_id, text in UNSEEN
]
SCORED = [*UNSEEN, *SHUFFLED, (3000, "never seen before"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING), broadcast_words=30)


@pytest.fixture(scope="module")
def scores(spark, model) -> list[dict]:
    return records(score_documents(documents(spark, SCORED), model))


def test_counts_and_base_scores_match_brute_force(scores):
    counts = Counter(
        token for _, text in TRAINING for token in [*words_of(text, True), None]
    )
    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in SCORED:
        tokens = [*words_of(text, True), None]
        base_score = sum(
            log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        token_stats = {
            "n_tokens": len(tokens),
            "n_known": n_known,
            "train_tokens": counts.total(),
        }
        expected.append({"doc_id": doc_id, "base_score": base_score} | token_stats)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scores], expected
    )


def test_context_and_word_order_improve_held_out_scores(scores):
    by_id = {row["doc_id"]: row for row in scores}
    for doc_id, _ in UNSEEN:
        assert by_id[doc_id]["score"] > 0.6 * by_id[doc_id]["base_score"]
        assert by_id[doc_id]["score"] > by_id[1000 + doc_id]["score"] + 50
    assert all(-np.inf < row["score"] < 0 for row in scores)
    assert by_id[9000]["score"] == by_id[9001]["score"] == by_id[9002]["score"]


def test_learns_bigrams_of_rare_words_with_same_suffix(spark):
    common_text = " ".join(f"common{n}" for n in range(1100))
    # Give every bigram the same context so that none benefits from starting or ending a document.
    bigram_text = " ".join(f"a b first{n}ing second{n}ing c" for n in range(20))
    trained_model = train_language_model(
        documents(spark, list(enumerate([common_text] * 45 + [bigram_text] * 30)))
    )
    eval_rows = [
        (2 * n + k, f"a b first{n}ing second{(n + k) % 20}ing c a b")
        for n in range(20)
        for k in (0, 1)
    ]
    score_by_id = dict(
        collect_sorted(
            score_documents(documents(spark, eval_rows), trained_model),
            "doc_id",
            "score",
        )
    )
    assert min(score_by_id[2 * n] - score_by_id[2 * n + 1] for n in range(20)) > 0.05


def test_untrained_deep_tree_matches_unigram_distribution():
    counts = 100_000 // np.arange(1, 5001)
    untrained_model = MaxEnt.untrained(counts, 4, 101)
    assert 10 ** untrained_model.log10_probabilities(np.arange(5000)) == pytest.approx(
        counts / counts.sum(), rel=1e-5
    )


def test_smoothed_counts_include_each_word_once_and_one_unseen_word_per_suffix(model):
    assert (
        model.masses.sum()
        == model.tokens + model.distinct + model.vocabulary.ending_groups
    )


def test_probabilities_sum_to_one_and_ignore_previous_document():
    rng = np.random.default_rng(0)
    trainer = SGDTrainer(MaxEnt.untrained(rng.integers(1, 50, 16), 4, 101), 0.3)
    trainer.learn(rng.integers(0, 16, 5000))

    def predict_next_probs(context: list[int]) -> list[float]:
        return [
            10 ** trainer.model.log10_probabilities(np.array([*context, symbol]))[-1]
            for symbol in range(16)
        ]

    assert sum(predict_next_probs([3, 9, 1])) == pytest.approx(1, abs=1e-5)
    assert (
        predict_next_probs([7, 15, 2])
        == pytest.approx(predict_next_probs([2]))
        != predict_next_probs([7, 14, 2])
    )


def test_skip_gram_feature_learns_dependency_across_two_random_symbols():
    symbols = np.random.default_rng(0).integers(0, 7, (5000, 4))
    symbols[:, 3] = symbols[:, 0] = symbols[:, 0] + 7
    trainer = SGDTrainer(
        MaxEnt.untrained(np.bincount(symbols.ravel(), minlength=16), 4, 1009), 0.1
    )
    trainer.learn(symbols[:4900].ravel())
    assert (
        10 ** trainer.model.log10_probabilities(symbols[4900:].ravel())[3::4].mean()
        > 0.5
    )


def test_handles_empty_input(spark):
    empty_model = train_language_model(documents(spark, []), updates=1)
    assert not records(score_documents(documents(spark, []), empty_model))
    oov_scores_df = score_documents(documents(spark, [(1, "a b")]), empty_model)
    assert collect_sorted(oov_scores_df, "n_tokens", "n_known", "base_score") == [
        (3, 0, 0)
    ]


def test_broadcast_state_stays_small_with_large_vocabulary(spark):
    rows = [(n, " ".join(f"word{n}x{k}" for k in range(1000))) for n in range(60)]
    trained_model = train_language_model(
        documents(spark, rows), rows_per_feature=101, updates=1, broadcast_words=100
    )
    assert trained_model.distinct == 60_001
    assert (
        len(
            pickle.dumps(
                (trained_model.vocabulary, trained_model.masses, trained_model.maxent)
            )
        )
        < 100_000
    )


def test_non_broadcast_words_are_learned_and_counted_individually(spark, monkeypatch):
    monkeypatch.setattr("salesweave.llm.shelves._SHELF_MASS", 500)
    bigram_text = " ".join(f"a b first{n}ing second{n}ing c" for n in range(20))
    trained_model = train_language_model(
        documents(spark, list(enumerate([f"{bigram_text} a b"] * 30))),
        broadcast_words=3,
    )
    assert (
        len(trained_model.vocabulary.listed) == 3
        and trained_model.shelved.select("shelf").distinct().count() > 1
    )
    assert (
        trained_model.masses.sum()
        == trained_model.tokens
        + trained_model.distinct
        + trained_model.vocabulary.size
        - 3
    )
    eval_rows = [
        (2 * n + k, f"a b first{n}ing second{(n + k) % 20}ing c a b")
        for n in range(20)
        for k in (0, 1)
    ]
    score_by_id = dict(
        collect_sorted(
            score_documents(documents(spark, eval_rows), trained_model),
            "doc_id",
            "score",
        )
    )
    assert min(score_by_id[2 * n] - score_by_id[2 * n + 1] for n in range(20)) > 0.05


def test_broadcast_state_excludes_learned_weights(spark):
    rng = Random(0)
    rows = [
        (n, " ".join(f"w{rng.randrange(500)}" for _ in range(1000))) for n in range(60)
    ]
    weights = train_language_model(
        documents(spark, rows), rows_per_feature=5003, updates=2
    ).maxent.weights
    assert (
        np.count_nonzero(np.array(weights)) > 100_000
        and len(pickle.dumps(weights)) < 20_000
    )


@pytest.mark.parametrize("count", [0, 1, 256, 70_000])
def test_word_index_finds_all_known_words_and_no_unknown_words(count):
    hashes = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, count + 1000), [0, -1]
    )
    assert WordIndex(hashes[:count]).get_indexer(hashes).tolist() == [
        *range(count),
        *[-1] * 1002,
    ]
