import re
from collections import Counter
from random import Random

import pytest

from salesweave.llm.decision_list import DecisionList, Threshold, learn_decision_list
from salesweave.llm.quality_rules import COUNT_COLUMNS, learn_and_apply_quality_rules
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import make_df, records, collect_sorted

# Transforms that produce synthetic low-quality text; `str` leaves the text unchanged.
TEXT_CORRUPTIONS = (str, str, str.upper, lambda text: text.replace(" ", " | "))
LABELLED = [(n, TEXT_CORRUPTIONS[n % 4](generate_text(n))) for n in range(160)]
EDGE_CASES = [
    "a b c a b c",
    "a a a a",
    "a a a",
    "x\n\nx\n \n \nx\r\nx",
    "#*$%&|<> @",
    "a b c d b c d e a b c",
    "a b",
]
ROWS = [*LABELLED, *enumerate(EDGE_CASES, 500), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def verdicts(spark) -> list[dict]:
    labels = [
        *((n, int(n % 4 < 2)) for n in range(100)),
        (None, 0),
        (0, None),
        (1, 1),
        (77777, 0),
    ]
    return records(
        learn_and_apply_quality_rules(
            documents(spark, ROWS), make_df(spark, "doc_id bigint, label int", labels)
        )
    )


def brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_brute_force(verdicts):
    actual = Counter(
        tuple(row[name] for name in ("doc_id", *COUNT_COLUMNS, "base_failed"))
        for row in verdicts
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in ROWS)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)


def test_learned_rules_classify_unlabelled_documents_correctly(verdicts):
    by_id = {row["doc_id"]: row for row in verdicts}
    assert [by_id[n]["kept"] for n in range(100, 160)] == [
        n % 4 < 2 for n in range(100, 160)
    ]
    assert by_id[102]["rejected_by"].startswith("capital_share >= ")


def test_conjunctions_are_recovered_from_noisy_labels_and_pruned(spark):
    rng, rows = Random(1), []
    for n in range(3000):
        a, b, c = (rng.randrange(10) + 0.5 for _ in range(3))
        rows.append(
            (a, b, c, ((a > 6 and b < 4) or c > 9) != (rng.random() < 0.03), n % 3 == 0)
        )
    examples_df = make_df(
        spark, "a double, b double, c double, bad boolean, pruning boolean", rows
    )
    rules = learn_decision_list(examples_df, dict.fromkeys("abc", 1))
    misclassified_df = examples_df.filter(
        f"({rules.sql()} IS NOT NULL) != (a > 6 AND b < 4 OR c > 9)"
    )
    assert misclassified_df.count() < 30 and len(rules.rules) <= 4


def test_rejection_reason_is_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Threshold("id", ">=", 2), Threshold("id", "<", 3)),
            (Threshold("id", ">=", 1),),
        )
    )
    reasons_df = spark.range(4).select("id", rules.rejection())
    assert collect_sorted(reasons_df) == [
        (0, None),
        (1, "id >= 1"),
        (2, "id >= 2 AND id < 3"),
        (3, "id >= 1"),
    ]


def test_handles_empty_input(spark):
    empty_labels_df = make_df(spark, "doc_id bigint, label int", [])
    assert not records(
        learn_and_apply_quality_rules(documents(spark, []), empty_labels_df)
    )
    base_rules_only_df = learn_and_apply_quality_rules(
        documents(spark, [*LABELLED[1:3], (9, "")]), empty_labels_df
    )
    assert collect_sorted(base_rules_only_df, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (9, False),
    ]
