"""Compute text statistics and apply a fixed baseline filter and learned rules, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from salesweave.llm.corpus import (
    read_documents,
    read_quality_labels,
    resolve_labels,
    select_texts,
)
from salesweave.llm.decision_list import DecisionList, learn_decision_list
from salesweave.operators.joins import salted_join
from salesweave.storage import checkpoint_as_table, scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to learned rules, as (numerator column, denominator column, threshold step).
RATIO_SPECS = {
    "mean_word_length": ("word_chars", "n_words", 0.1),
    "symbols_per_word": ("n_symbols", "n_words", 0.01),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.01),
    "repeat_word_share": ("n_repeat_words", "n_words", 0.01),
    "distinct_word_share": ("n_distinct_words", "n_words", 0.01),
    "capital_share": ("n_capitals", "word_chars", 0.01),
    "non_letter_share": ("n_non_letters", "word_chars", 0.01),
    "words_per_line": ("n_words", "n_lines", 1),
}

_SORTED_WINDOWS_SQL = """
    sort_array(transform(
        slice(words, 3, size(words)),
        (last, i) -> struct(concat_ws(' ', words[i], words[i + 1], last) AS gram, i AS place)
    ))
"""
# Sorting makes duplicate trigrams adjacent. Each one that equals a neighbour contributes its three word positions.
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (own, i) -> own.gram = get(windows, i - 1).gram OR own.gram = get(windows, i + 1).gram),
        own -> array(own.place, own.place + 1, own.place + 2)
    ))))
"""


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, COUNT_COLUMNS, the RATIO_SPECS ratios and `base_failed` for each row.

    Counts are checkpointed so that learning and applying rules do not recompute them. `n_symbols` counts `#*$%&|<>`,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by
    a repeated trigram. A text fails the baseline filter if it has fewer than MIN_WORDS words or its repeated words
    exceed MAX_REPEAT_PERCENT. All counts and ratios are 0 for null or empty text.
    """
    tokenized = select_texts(docs).selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
    )
    counts = tokenized.selectExpr("*", f"{_SORTED_WINDOWS_SQL} AS windows").selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "length(concat_ws('', words)) AS word_chars",
        "regexp_count(text, '[#*$%&|<>]') AS n_symbols",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        f"{_REPEAT_WORDS_SQL} AS n_repeat_words",
        "size(lines) AS n_lines",
        "size(array_distinct(words)) AS n_distinct_words",
        r"regexp_count(text, r'\p{Lu}') AS n_capitals",
        r"regexp_count(text, r'[^\p{L}\s]') AS n_non_letters",
    )
    return checkpoint_as_table(counts).selectExpr(
        "doc_id",
        *(f"bigint({name}) AS {name}" for name in COUNT_COLUMNS),
        *(
            f"{numerator} / greatest({denominator}, 1) AS {name}"
            for name, (numerator, denominator, _) in RATIO_SPECS.items()
        ),
        f"n_words < {MIN_WORDS} OR 100L * n_repeat_words > {MAX_REPEAT_PERCENT}L * n_words AS base_failed",
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn a decision list from all labelled texts that pass the baseline filter.

    `labels` has columns (doc_id, label), where 0 marks a low-quality text. Null labels and labels with no matching
    document are ignored, and conflicting labels resolve to 0. If either class is missing, no rules are learned.
    """
    labelled = salted_join(
        statistics.filter("NOT base_failed"),
        resolve_labels(labels),
        ["doc_id"],
        "inner",
    )
    examples = labelled.selectExpr(
        *RATIO_SPECS, "label = 0 AS bad", "pmod(xxhash64(doc_id), 3) = 0 AS pruning"
    )
    with scratch_table(examples) as persisted_examples:
        return learn_decision_list(
            persisted_examples,
            {name: step for name, (_, _, step) in RATIO_SPECS.items()},
        )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Return doc_id, COUNT_COLUMNS, base_failed, kept and rejected_by (the rejecting learned rule, if any) per row."""
    rejected_by = when(~col("base_failed"), rules.rejection())
    is_accepted = ~col("base_failed") & rejected_by.isNull()
    return statistics.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_accepted.alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def learn_and_apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute text statistics, learn rules from the labelled documents and apply them to all documents.

    Texts are never truncated, and null or empty texts fail the baseline filter. Each row is evaluated on its text
    alone, so null and duplicate ids pass through. Empty input returns no rows, and other columns are ignored.
    """
    statistics = compute_text_statistics(docs)
    return apply_quality_rules(statistics, learn_quality_rules(statistics, labels))


def decision_list_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a keep/reject decision for every document, using rules learned from the quality labels."""
    return learn_and_apply_quality_rules(
        read_documents(spark, data_dir), read_quality_labels(spark, data_dir)
    )
