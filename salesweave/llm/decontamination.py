"""Find documents that contain benchmark items, either verbatim or with different numbers, names and units.

Token windows from both sides are hashed verbatim and as templates, then joined on the hash. A template match is
consistent if its slot values map one-to-one: values repeated in the item must be repeated in the document, and
distinct values in the item must be distinct in the document. Overlapping and nearby matches are merged into passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    mode,
    struct,
    when,
)

from salesweave.llm.bloom import BloomFilter
from salesweave.llm.corpus import (
    DOCUMENT_KEYS,
    read_corpus_table,
    read_documents,
    select_texts,
    version,
    wrap_rows,
)
from salesweave.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from salesweave.llm.templates import Lexicon, Templates, Tokens
from salesweave.operators.joins import Lookup
from salesweave.storage import scratch_table

_WINDOW_SCHEMA = "id long, version long, tokens int, start int, end int, key long, verbatim boolean, inner long, outer long"
# A window's slot pattern is packed into a single long, at four bits per token.
_MAX_WIDTH = 15

# (templates, width, verbatim, keys) -> start indices of the selected windows
WindowSelector = Callable[[Templates, int, bool, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection. Lengths are in tokens.

    A passage is a leak if its windows cover `min_covered` tokens, or all of a shorter item, and either that many tokens
    match verbatim or at least `min_consistency` of the windows are consistent. Items shorter than `window` are matched
    whole. Items shorter than `min_item` are skipped, as they are indistinguishable from common phrases. A template that
    is mostly slots must match the full leak length contiguously and have at least `min_item / 2` literal tokens.
    """

    window: int = 8
    min_covered: int = 13
    min_item: int = 4
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_item <= self.window <= _MAX_WIDTH:
            raise ValueError(
                f"min_item and window must rise from 1 to at most {_MAX_WIDTH}"
            )


def _build_lexicon(items: DataFrame) -> Lexicon:
    def tokenize(batches: Batches) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches):
            tokens = Tokens(texts)
            yield tokens.hashes.view(np.int64), tokens.capitalised

    with scratch_table(
        map_batches(items, tokenize, "key long, capitalised boolean").distinct()
    ) as words:
        return Lexicon(
            BloomFilter.of(words.filter("NOT capitalised")),
            BloomFilter.of(words.filter("capitalised")),
        )


def _extract_windows(
    df: DataFrame, lexicon: Broadcast, widths: Sequence[int], selector: WindowSelector
) -> DataFrame:
    """Extract the selected windows from (id, text, version) rows, with slot patterns for template windows."""

    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            templates = Templates(texts, lexicon.value)
            for width, verbatim, keys in templates.window_keys(widths):
                starts, text_indices = templates.place(
                    selector(templates, width, verbatim, keys), width
                )
                patterns = (
                    np.zeros((2, len(starts)), np.int64)
                    if verbatim
                    else templates.slot_patterns(starts, width)
                )
                offsets = starts - templates.bounds[text_indices]
                text_metadata = (
                    batch["id"].take(text_indices),
                    batch["version"].take(text_indices),
                    np.diff(templates.bounds)[text_indices],
                )
                yield *text_metadata, offsets, offsets + width, keys[starts].view(
                    np.int64
                ), [verbatim] * len(starts), *patterns

    return map_batches(df, generate_windows, _WINDOW_SCHEMA)


def _prepare_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        col(id_column).cast("long").alias("id"),
        make_valid_utf8("text").alias("text"),
        version(),
    )


def _build_benchmark_index(
    items: DataFrame, lexicon: Broadcast, config: MatchConfig
) -> Lookup:
    """Build a lookup with one row per window hash, even if items share it, so that the join never fans out."""
    max_width = min(max(config.min_covered, config.window), _MAX_WIDTH)

    def select_distinctive_windows(
        templates: Templates, width: int, verbatim: bool, keys: np.ndarray
    ) -> np.ndarray:
        whole_item_starts = templates.bounds[:-1][np.diff(templates.bounds) == width]
        all_starts = np.arange(len(keys))
        starts = (
            all_starts
            if width == config.window
            else whole_item_starts if width < config.window else all_starts[:0]
        )
        if verbatim:
            return starts
        # Short templates that are mostly slots would match across any numeric table, so they only count within long ones.
        long_starts = all_starts if width == max_width else whole_item_starts
        short_width = min(width, config.window)
        is_slot_heavy = (
            2
            * templates.slot_counts(
                long_starts[:, None] + np.arange(width - short_width + 1), short_width
            )
            > short_width
        ).any(axis=1)
        has_enough_literals = (
            2 * (width - templates.slot_counts(long_starts, width)) >= config.min_item
        )
        return np.union1d(
            starts[2 * templates.slot_counts(starts, width) <= width],
            long_starts[is_slot_heavy & has_enough_literals],
        )

    windows = _extract_windows(
        items,
        lexicon,
        range(config.min_item, max_width + 1),
        select_distinctive_windows,
    )
    index = windows.groupBy("key").agg(
        F.min("id").alias("item_id"),
        F.min("tokens").alias("item_tokens"),
        F.min(col("end") - col("start")).alias("width"),
        collect_set(struct("inner", "outer")).alias("patterns"),
    )
    return Lookup.of(index, ["key"])


def _merge_matched_windows(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Merge each document's matched windows into passages, bridging gaps shorter than one window."""
    is_consistent = expr(
        "exists(patterns, item -> item.inner = `inner` AND item.outer & ~`outer` = 0)"
    )
    windows = matches.groupBy(col("id").alias("doc_id"), "version", "start", "end").agg(
        bool_or("verbatim").alias("verbatim"),
        bool_or(is_consistent).alias("consistent"),
        coalesce(F.min(when(col("verbatim"), col("item_id"))), F.min("item_id")).alias(
            "item_id"
        ),
        F.min("item_tokens").alias("item_tokens"),
    )
    by_position = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "end")
    preceding_rows = by_position.rowsBetween(Window.unboundedPreceding, -1)
    max_end = F.max("end").over(preceding_rows)
    max_verbatim_end = F.max(when(col("verbatim"), col("end"))).over(preceding_rows)
    windows = windows.withColumns(
        {
            "opens": col("start") >= max_end + config.window,
            "added": greatest("end", max_end) - greatest("start", max_end),
            "added_verbatim": greatest("end", max_verbatim_end)
            - greatest("start", max_verbatim_end),
        }
    )
    return (
        windows.withColumn("passage", count_if("opens").over(by_position))
        .groupBy(*DOCUMENT_KEYS, "passage")
        .agg(
            F.sum("added").alias("covered"),
            F.sum(expr("if(verbatim, added_verbatim, 0)")).alias("covered_verbatim"),
            avg(col("consistent").cast("int")).alias("consistency"),
            least(F.min("item_tokens"), lit(config.min_covered)).alias("needed"),
            mode("item_id", deterministic=True).alias("item_id"),
        )
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> Lookup:
    """Return one row per contaminated document. Windows are prefiltered map-side by a Bloom filter of benchmark hashes."""
    sc = docs.sparkSession.sparkContext
    items = _prepare_texts(benchmark, "item_id")
    lexicon = sc.broadcast(_build_lexicon(items))
    index = _build_benchmark_index(items, lexicon, config)
    bloom_filter = sc.broadcast(BloomFilter.of(index.rows))
    widths = index.rows.agg(collect_set("width")).first()[0]

    def select_candidate_windows(
        templates: Templates, width: int, verbatim: bool, keys: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(bloom_filter.value.holds(keys))

    with scratch_table(
        _extract_windows(
            _prepare_texts(docs, "doc_id"), lexicon, widths, select_candidate_windows
        )
    ) as candidates:
        passages = _merge_matched_windows(index.join(candidates, "inner"), config)
        is_consistent_match = expr("covered >= needed") & (
            col("consistency") >= config.min_consistency
        )
        leaks = passages.filter(
            is_consistent_match | expr("covered_verbatim >= needed")
        ).groupBy(*DOCUMENT_KEYS)
        leaks = leaks.agg(
            F.sum("covered").alias("leaked_tokens"),
            bool_or(expr("covered_verbatim < covered")).alias("reparameterised"),
            max_by("item_id", struct("covered", -col("passage"))).alias("item_id"),
        )
        return Lookup.of(leaks, DOCUMENT_KEYS)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each document against a benchmark of (item_id, text) rows.

    Returns doc_id, contaminated, leaked_tokens, reparameterised and item_id for each input row. `reparameterised`
    means a leak has different values in some slots. `item_id` identifies the item with the longest leak, with ties
    going to the first leak and, among items with matching text, to the smallest id.

    Texts of any length are searched in full; null and empty texts on either side match nothing. Null and duplicate
    ids pass through, and each row is evaluated on its own text. An empty benchmark flags nothing, empty `docs` yields
    no rows, and other columns are ignored.
    """
    return (
        _find_leaks(docs, benchmark, config)
        .join(select_texts(docs, version()))
        .selectExpr(
            "doc_id",
            "leaked_tokens IS NOT NULL AS contaminated",
            "ifnull(leaked_tokens, 0) AS leaked_tokens",
            "ifnull(reparameterised, false) AS reparameterised",
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    return (
        _find_leaks(docs, benchmark, config)
        .join(wrap_rows(docs), "left_anti")
        .select("row.*")
    )


def template_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document contains an item from the benchmark table, verbatim or with different values."""
    return find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
