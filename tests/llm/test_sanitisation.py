"""Tests for PII detection and sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import re
from collections import Counter
from math import log
from random import Random

import pytest

from salesweave.llm.identifiers import PERSONAL_IDENTIFIERS, build_name_detector
from salesweave.llm.sanitisation import (
    SanitisationPolicy,
    find_personal_data,
    sanitise_documents,
    build_span_report,
    compute_term_disclosure,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import (
    LARGE_DATA_CONF,
    physical_plan,
    records,
    settings_of,
    collect_sorted,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a.@-+ (_)😀\n01",
    "255",
    "256",
    "b.org",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "x@y.z",
]
EDGE_CASES = [
    "a@b.c_d@e.f",
    "😀 é +1 (555) 010-9999. 999.1.1.1.1 0000000000001.2.3.4 99999999999999999999.1.1.1",
    "4111-1111-1111-1111 and 4111 1111 1111 1112 and 4111111111111111 2",
    "1 " * 20_000,
    "a@" + "b." * 10_000,
    "10.0.0.1, " * 5_000,
    *("".join(Random(seed).choices(FRAGMENTS, k=25)) for seed in range(300)),
]
ROWS = [*enumerate(EDGE_CASES), *EDGE_CASE_ROWS]

IDENTIFYING_ROWS = [
    (1, "Ask the Zorvath clinic: ada@example.org"),
    (2, "ADA@example.org runs the zorvath clinic."),
    (3, "The clinic, Zorvath and ada@example.org"),
    (4, "\ufeff😀 Zorvath shut the door."),
    (5, "Write to +15550109999@example.org or Mira Quell"),
    *((n, "the clinic is shut") for n in range(6, 401)),
]


def test_identifier_spans_match_reference_patterns(spark):
    expected = []
    for doc_id, text in ROWS:
        spans = {
            kind: [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        }
        serialised_spans = ",".join(
            span for kind_spans in spans.values() for span in kind_spans
        )
        expected.append(
            (
                doc_id,
                *map(len, spans.values()),
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    report_df = build_span_report(find_personal_data(documents(spark, ROWS)))
    actual = [
        (*row[:6], re.sub(",?(generalised|removed):[0-9:]+", "", row[6]))
        for row in collect_sorted(report_df)
    ]
    assert Counter(actual) == Counter(expected) and all(
        sum(row[kind] for row in actual) > 20 for kind in range(1, 5)
    )
    assert not re.search("Python|Pandas|MapInArrow", physical_plan(report_df))


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    with settings_of(spark, LARGE_DATA_CONF):
        actual = dict(
            collect_sorted(compute_term_disclosure(documents(spark, IDENTIFYING_ROWS)))
        )
    doc_frequencies = {"zorvath": 4, "the": 399, "clinic": 398}
    assert actual == pytest.approx(
        {
            term: log(400 / count) / log(400 / 3)
            for term, count in doc_frequencies.items()
        }
    )


@pytest.mark.parametrize(
    "between",
    ["exp 12/27 holder", "the clinic is shut " * 20],
    ids=["other digits", "far"],
)
def test_disclosure_uses_document_level_cooccurrence(spark, between):
    rows = [
        *((n, f"4111 1111 1111 1111 {between} Zorvath") for n in range(2)),
        *IDENTIFYING_ROWS[5:20],
    ]
    assert dict(collect_sorted(compute_term_disclosure(documents(spark, rows)))).get(
        "zorvath"
    ) == pytest.approx(1)


def test_disclosure_counts_identifier_substring_that_is_also_standalone_term(spark):
    rows = [
        *((n, "Ada: ada@example.org, ada@example.org") for n in range(2)),
        *IDENTIFYING_ROWS[5:20],
    ]
    assert dict(
        collect_sorted(compute_term_disclosure(documents(spark, rows)))
    ) == pytest.approx({"ada": 1})


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "screened"]
)
def test_generalises_quasi_identifier_even_when_entity_is_absent(spark, changes):
    policy = SanitisationPolicy(
        [*PERSONAL_IDENTIFIERS, build_name_detector(["mira quell", "Mira"])],
        generalise_from=0.9,
    )
    docs_df = documents(
        spark, [*IDENTIFYING_ROWS, (None, None), (4, ""), IDENTIFYING_ROWS[4]]
    )
    with settings_of(spark, changes):
        sanitised_df = sanitise_documents(docs_df, policy)
    assert sanitised_df.columns == docs_df.columns
    assert collect_sorted(sanitised_df, "doc_id", "text") == [
        (None, None),
        (1, "Ask the [name] clinic: [EMAIL]"),
        (2, "[EMAIL] runs the [word] clinic."),
        (3, "The clinic, [name] and [EMAIL]"),
        (4, ""),
        (4, "\ufeff😀 [name] shut the door."),
        *[(5, "  [EMAIL]  [ENTITY]")] * 2,
        *IDENTIFYING_ROWS[5:],
    ]


def test_uses_configured_generalisation_and_code_point_offsets(spark):
    policy = SanitisationPolicy(generalise_from=0.9, broader={"zorvath": "a town"})
    (row,) = records(
        find_personal_data(documents(spark, IDENTIFYING_ROWS), policy).where(
            "doc_id = 4"
        )
    )
    assert (row["spans"], row["text"]) == (
        [{"kind": "generalised", "start": 3, "end": 10}],
        "\ufeff😀 a town shut the door.",
    )


def test_handles_empty_input(spark):
    assert not records(build_span_report(find_personal_data(documents(spark, []))))
