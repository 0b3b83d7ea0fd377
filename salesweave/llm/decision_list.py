"""Learn an ordered list of interpretable rejection rules by sequential covering, using Spark aggregations.

Each rule is grown on two thirds of the rows, one threshold at a time by FOIL gain, and pruned to the prefix that
performs best on the other third. The rows it covers are then removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, expr, floor, lead

_MAX_STEPS = 1000


@dataclass(frozen=True)
class Threshold:
    statistic: str
    operator: str
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.operator} {self.value:g}"


Rule = tuple[Threshold, ...]


def format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A row is rejected by the first rule it matches and kept if it matches none."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Return a CASE expression that evaluates to the text of the first matching rule, or null."""
        branches = [
            f"WHEN {format_rule(rule)} THEN '{format_rule(rule)}'"
            for rule in self.rules
        ]
        return (
            "\n".join(["CASE", *branches, "END"])
            if branches
            else "CAST(NULL AS STRING)"
        )

    def rejection(self) -> Column:
        return expr(self.sql())


def _find_best_threshold(
    df: DataFrame, bin_widths: Mapping[str, float]
) -> tuple[Threshold, bool] | None:
    """Return the threshold with the highest FOIL gain and whether it covers only bad rows, or None if no gain is positive.

    A single aggregation counts the rows per statistic and bin. Thresholds lie midway between two non-empty bins.
    """
    bin_exprs = [
        f"'{name}', least(floor({name} / {width}D), {_MAX_STEPS})"
        for name, width in bin_widths.items()
    ]
    histogram = df.selectExpr(
        "bad", f"stack({len(bin_exprs)}, {', '.join(bin_exprs)}) AS (statistic, level)"
    )
    histogram = histogram.groupBy("statistic", "level").agg(
        count_if("bad").alias("bad"), count("*").alias("rows")
    )
    total_window = Window.partitionBy("statistic")
    cumulative_window = Window.partitionBy("statistic").orderBy("level")
    splits = histogram.select(
        "statistic",
        floor((col("level") + 1 + lead("level").over(cumulative_window)) / 2).alias(
            "cut"
        ),
        ((lead("level").over(cumulative_window) + 1) / (col("level") + 2)).alias(
            "margin"
        ),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_below")
            for name in ("bad", "rows")
        ),
        *(
            F.sum(name).over(total_window).alias(f"all_{name}")
            for name in ("bad", "rows")
        ),
    )
    candidates = splits.filter("cut IS NOT NULL").selectExpr(
        "*",
        "stack(2, '<', bad_below, rows_below, '>=', all_bad - bad_below, all_rows - rows_below) AS (side, bad, rows)",
    )
    gains = candidates.withColumn(
        "gain", expr("bad * (log2(bad / rows) - log2(all_bad / all_rows))")
    ).filter("gain > 0")
    best = gains.orderBy(
        desc("gain"), desc("margin"), "statistic", "cut", "side"
    ).first()
    if best is None:
        return None
    return (
        Threshold(
            best.statistic, best.side, round(best.cut * bin_widths[best.statistic], 9)
        ),
        best.bad == best.rows,
    )


def _grow_rule(
    df: DataFrame, bin_widths: Mapping[str, float], max_thresholds: int
) -> Rule:
    rule, is_pure = (), False
    while (
        not is_pure
        and len(rule) < max_thresholds
        and (best := _find_best_threshold(df.filter(format_rule(rule)), bin_widths))
    ):
        rule, is_pure = (*rule, best[0]), best[1]
    return rule


def _count_rule_coverage(
    df: DataFrame, rules: Sequence[Rule], predicate: str
) -> list[tuple[int, int]]:
    """Count the (bad, good) rows that each rule covers, among the rows matching `predicate`."""
    conditions = [expr(f"{predicate} AND {format_rule(rule)}") for rule in rules]
    counts = df.agg(
        *(
            array(count_if(c & col("bad")), count_if(c & ~col("bad")))
            for c in conditions
        )
    )
    return [tuple(pair) for pair in counts.first()]


def _prune_rule(df: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """Return the shortest prefix with the best smoothed precision on the pruning set, or () if below `min_precision`."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    prefix_counts = zip(prefixes, _count_rule_coverage(df, prefixes, "pruning"))
    best, (num_bad, num_good) = max(
        prefix_counts, key=lambda entry: (entry[1][0] + 1) / (sum(entry[1]) + 2)
    )
    return best if num_bad >= min_precision * (num_bad + num_good) else ()


def learn_decision_list(
    examples: DataFrame,
    bin_widths: Mapping[str, float],
    max_rules: int = 16,
    max_thresholds: int = 4,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> DecisionList:
    """Learn a decision list from all rows of `examples`, which is scanned many times and should be persisted.

    It needs boolean `bad` and `pruning` columns and a non-negative column for each statistic in `bin_widths`. Candidate
    thresholds are the first 1,000 multiples of the bin width. Learning stops at the first rule that covers fewer than
    `min_support` bad rows or falls below `min_precision`. Ties in gain are broken by wider margin, then by name.
    """
    rules = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter("NOT pruning"), bin_widths, max_thresholds
        )
        if not (
            rule := unpruned_rule
            and _prune_rule(examples, unpruned_rule, min_precision)
        ):
            break
        ((num_bad, num_good),) = _count_rule_coverage(examples, [rule], "true")
        if num_bad < max(min_support, min_precision * (num_bad + num_good)):
            break
        rules.append(rule)
        examples = examples.filter(f"NOT ({format_rule(rule)})")
    return DecisionList(tuple(rules))
