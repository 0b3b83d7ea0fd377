"""Find all string pairs within a small edit distance, using lossless blocking to avoid an all-pairs comparison.

Both sides emit signatures such that any matching pair shares one; only those candidates are compared. Rows are
(text, is_probe, part, scope), where `part` is the remaining text used to distinguish strings in the block `scope`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, least, length, levenshtein, lit

from salesweave.operators.joins import Lookup, lookup_join, salted_join
from salesweave.storage import checkpoint_as_table

# Deletion signatures are more selective than segment signatures, but their count grows polynomially with length.
_MAX_DELETION_TEXT_LENGTH = 64
# A signature is refined if it would generate more than this many candidate pairs per string on average.
_HOT_SIGNATURE_THRESHOLD = 16


def _deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate symmetric delete signatures: matching strings are equal after at most `max_edits` deletions from each."""
    short_texts = df.filter(
        f"length(part) <= {_MAX_DELETION_TEXT_LENGTH} + if(is_probe, 0, {max_edits})"
    )
    variants = short_texts.withColumn("at", lit(0))
    for _ in range(max_edits):
        # Deletion positions are non-decreasing, and the position past the end is a no-op.
        variants = variants.withColumn(
            "at", expr("explode(sequence(at, length(part)))")
        )
        variants = variants.withColumn(
            "part", expr("overlay(part PLACING '' FROM at + 1 FOR 1)")
        )
    return variants.selectExpr("text", "is_probe", "xxhash64(scope, part) AS signature")


def _segment_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for `max_edits` + 1 segments, at least one of which appears unchanged in any match.

    Probes cover every length and shift that the edits could cause. The returned `part` has the segment removed.
    """
    tolerance = f"if(is_probe, {max_edits}, 0)"
    segments = (
        df.filter(
            f"length(part) > {_MAX_DELETION_TEXT_LENGTH - max_edits} + {tolerance}"
        )
        .withColumn(
            "size",
            expr(
                f"explode(sequence(length(part) - {tolerance}, length(part) + {tolerance}))"
            ),
        )
        .withColumn("piece", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("shift", expr(f"explode(sequence(-{tolerance}, {tolerance}))"))
        .withColumn("width", expr(f"int(size DIV {max_edits + 1})"))
        .withColumn("at", expr("piece * width + shift + 1"))
    )
    return segments.filter("at >= 1").selectExpr(
        "text",
        "is_probe",
        "xxhash64(scope, size, piece, substr(part, at, width)) AS signature",
        "overlay(part PLACING '' FROM at FOR width) AS part",
    )


def _common_prefix_length(text_expr: str) -> Column:
    """Return an aggregate for a group's longest common prefix length, found by comparing its min and max strings."""
    char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (first, last) -> first <=> last)"
    return least(
        expr(f"int(array_position(array_append({char_matches}, false), false)) - 1"),
        F.min(length("part")),
    )


def _strip_common_affixes(hot_blocks: DataFrame) -> DataFrame:
    """Make each hot signature a scope and strip its parts' common prefix and suffix, which add no edit distance."""
    prefix_length = _common_prefix_length("part")
    suffix_length = least(
        _common_prefix_length("reverse(part)"), F.min(length("part")) - prefix_length
    )
    affixes = hot_blocks.groupBy("signature").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped_part = "substr(part, head + 1, length(part) - head - tail) AS part"
    return lookup_join(hot_blocks, affixes, ["signature"]).selectExpr(
        "text", "is_probe", stripped_part, "signature AS scope"
    )


def blocking_signatures(
    probes: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Return (text, is_probe, signature) blocking keys for both inputs.

    Long strings that share a frequent segment, such as a legal entity suffix, are re-blocked on the remaining text.
    """
    df = (
        probes.toDF("text")
        .withColumn("is_probe", lit(True))
        .union(reference.withColumn("is_probe", lit(False)))
    )
    df = df.selectExpr("*", "text AS part", "0L AS scope")
    signature_dfs = []
    while True:
        segments = _segment_signatures(df, max_edits)
        counts = segments.groupBy("signature").agg(
            count_if("is_probe").alias("probes"), count("*").alias("texts")
        )
        hot_keys = Lookup.of(
            counts.filter(
                f"probes * (texts - probes) > {_HOT_SIGNATURE_THRESHOLD} * texts"
            ),
            ["signature"],
        )
        signature_dfs += [
            _deletion_signatures(df, max_edits),
            hot_keys.join(segments.drop("part"), "left_anti"),
        ]
        if hot_keys.is_empty:
            return reduce(DataFrame.union, signature_dfs)
        df = checkpoint_as_table(
            _strip_common_affixes(hot_keys.join(segments, "left_semi").distinct())
        )


def find_fuzzy_matches(
    probes: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Return (probe, known, distance) for all pairs within `max_distance`. Each input is one column of distinct strings."""
    signatures = blocking_signatures(probes, reference, max_distance)
    probe_signatures = signatures.filter("is_probe").selectExpr(
        "text AS probe", "signature"
    )
    reference_signatures = signatures.filter("NOT is_probe").selectExpr(
        "text AS known", "signature"
    )
    candidates = salted_join(
        probe_signatures, reference_signatures, ["signature"], "inner"
    )
    distances = candidates.groupBy("probe", "known").agg(
        levenshtein("probe", "known", max_distance).alias("distance")
    )
    return distances.filter("distance >= 0")
