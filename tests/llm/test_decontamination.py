from collections import Counter

import numpy as np
import pytest

from salesweave.llm.arrays import mix
from salesweave.llm.bloom import BloomFilter
from salesweave.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import LARGE_DATA_CONF, make_df, records, settings_of, collect_sorted

# Synthetic questions and names for testing.
QUESTION_TEMPLATE = "{0} buys {3} {5} of rice and gives {4} {5} to {1}. How much more rice does {2} have than {1} has now?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Anna", "Boris", "Anna", 12, 5, "kg")),
    (2, generate_text(2, 40, language=5)),
    (3, "Which river flows through the old capital?"),
    (4, "1 2 3 5 8 13 21 34 55 89 144 233 377 610"),
    (5, "Say yes."),
    (6, generate_text(2, 40, language=5)),
    (7, None),
    (8, ""),
    (None, generate_text(3, 15, language=5)),
]
LEAKS = {
    "verbatim": (BENCHMARK_ITEMS[0][1], False, 1),
    "lower case": (BENCHMARK_ITEMS[0][1].lower(), False, 1),
    "upper case and other punctuation": (
        BENCHMARK_ITEMS[0][1].upper().replace(" ", " —\n"),
        False,
        1,
    ),
    "other values": (
        QUESTION_TEMPLATE.format("Chen", "Dalia", "Chen", "1,200.5", "seven", "pounds"),
        True,
        1,
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format("Boris", "Anna", "Boris", 5, 12, "kg"),
        True,
        1,
    ),
    "thirteen words of two equal items": (
        " ".join(BENCHMARK_ITEMS[1][1].split()[9:22]),
        False,
        2,
    ),
    "a short item": (BENCHMARK_ITEMS[2][1], False, 3),
    "the same figures": (BENCHMARK_ITEMS[3][1], False, 4),
    "an item without an id": (BENCHMARK_ITEMS[8][1], False, None),
    "at the end of a long text": (
        f"{generate_text(1, 150_000)} {BENCHMARK_ITEMS[1][1]}",
        False,
        2,
    ),
}
CLEAN = {
    "a third name where the first returns": QUESTION_TEMPLATE.format(
        "Chen", "Dalia", "Emil", 9, 4, "grams"
    ),
    "one name for both": QUESTION_TEMPLATE.format(
        "Chen", "Chen", "Chen", 9, 9, "grams"
    ),
    "twelve words": " ".join(BENCHMARK_ITEMS[1][1].split()[9:21]),
    "other figures": "2 4 6 8 10 12 14 16 18 20 22 24 26 28",
    "everyday words": "Say yes.",
    "the same topic": "Anna buys 12 kg of beans. How much rice does Boris want?",
}
CASES = {**{name: text for name, (text, _, _) in LEAKS.items()}, **CLEAN}
ROWS = [
    *(
        (n, f"{generate_text(n)} {text} {generate_text(n + 50)}")
        for n, text in enumerate(CASES.values())
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def items(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def findings(spark, items) -> list[tuple]:
    return collect_sorted(
        find_contamination(documents(spark, ROWS), items).drop("leaked_tokens")
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_only_contaminated_documents(findings, case):
    expected = (True, *LEAKS[case][1:]) if case in LEAKS else (False, False, None)
    assert [row[1:] for row in findings if row[0] == list(CASES).index(case)] == [
        expected
    ]


def test_detects_slot_heavy_templates_with_substituted_values(spark):
    # Synthetic questions: (benchmark item, same template with different values, different question).
    cases = [
        (
            "What is 12 kg plus 5 kg minus 3 kg?",
            "What is 7 g plus 9 g minus 4 g?",
            "What is 7 g plus 9 g times 4 g?",
        ),
        ("Add 3 km 40 m to it", "Add 8 ft 2 inches to it", "Add 8 ft 2 inches to that"),
        (
            "the mean of 1 2 3 4 5 6 and 7 8 9 10 11",
            "the mean of 2 3 4 5 6 7 and 8 9 10 11 12",
            "the mean of 2 3 4 5 6",
        ),
    ]
    items_df = make_df(
        spark,
        "item_id bigint, text string",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    texts = [
        f"{generate_text(1)} {text} {generate_text(2)}"
        for case in cases
        for text in case[1:]
    ]
    actual = collect_sorted(
        find_contamination(documents(spark, list(enumerate(texts))), items_df),
        "doc_id",
        "item_id",
    )
    assert actual == [(0, 0), (1, None), (2, 1), (3, None), (4, 2), (5, None)]


def test_edge_case_rows_are_preserved_and_not_flagged(findings):
    assert Counter(row[0] for row in findings) == Counter(doc_id for doc_id, _ in ROWS)
    assert sum(row[1] for row in findings) == len(LEAKS)


def test_drop_contaminated_distinguishes_texts_with_same_id_without_broadcast(
    spark, items
):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[0][1]),
            (1, BENCHMARK_ITEMS[0][1]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[1][1]),
            (None, None),
        ],
    )
    with settings_of(spark, LARGE_DATA_CONF):
        clean_df = drop_contaminated(docs_df, items)
        assert clean_df.columns == docs_df.columns
        assert collect_sorted(clean_df, "doc_id", "text", "row") == [
            (None, None, "untouched"),
            (1, "clean", "untouched"),
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix(np.arange(20_000))
    bloom = BloomFilter.of(
        make_df(
            spark, "key bigint", [(key,) for key in keys[:5000].view(np.int64).tolist()]
        )
    )
    assert bloom.holds(keys[:5000]).all() and bloom.holds(keys[5000:]).mean() < 0.005


def test_handles_empty_input(spark, items):
    assert not records(find_contamination(documents(spark, []), items))
    assert collect_sorted(
        find_contamination(documents(spark, ROWS[:1]), items.limit(0)), "contaminated"
    ) == [(False,)]
