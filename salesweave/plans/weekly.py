"""Weekly pipeline that reads provider feeds and writes the curated, aggregate and dead-letter tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesweave.operators.enrich import Masters
from salesweave.operators.harmonize import with_row_id
from salesweave.operators.validate import rejected_rows, valid_rows
from salesweave.plans.curation import Curator, drop_count_columns
from salesweave.plans.publication import Publication
from salesweave.plans.remainder import SecondaryOutputs
from salesweave.plans.report import (
    Counts,
    count_files,
    count_rows_by_partition,
    count_intake,
    load_report,
    save_report,
)
from salesweave.plans.settings import DEFAULT_SETTINGS, Outputs, Settings
from salesweave.schema import LAYOUTS, PROVIDERS
from salesweave.session import run_concurrently
from salesweave.sinks.partitioned import in_place
from salesweave.sources.folders import read_feed_files
from salesweave.storage import ORIGIN

log = logging.getLogger(__name__)

ALL_WRITES = frozenset({"curated", "aggregate", "dead_letters"})


@dataclass(frozen=True)
class RunResult:
    """A run's output tables and counts. See `plans.report` for the count definitions."""

    tables: Publication
    counts: Counts


def run_weekly(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame | str | None],
    masters: Masters | Curator,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    run_date: date | None = None,
    run_id: str | None = None,
    writes: Collection[str] = ALL_WRITES,
) -> RunResult:
    """Harmonize, enrich, deduplicate and validate the feeds, then append each non-empty output.

    Args:
        feeds: A raw DataFrame or file glob for each provider. Any provider may be omitted.
        masters: The raw master tables, or a reusable curator prepared from them with the same `settings`.
        run_date: The date used to name the dead-letter directory. Defaults to today in UTC.
        run_id: Makes the run idempotent. A retry with the same ID and input writes only the missing data, and a
            completed run just returns its saved report. Without an ID, every call appends again.
            An attempt that stops after the curated write leaves the other outputs staged in the shared directory,
            and the next attempt repeats curation only if that staged data is missing.
        writes: The outputs to write in this call. A later call with the same `run_id` can write the rest.
    """
    if not ALL_WRITES.issuperset(writes):
        raise ValueError(
            f"Unknown outputs in {writes!r}; choose from {sorted(ALL_WRITES)}."
        )
    saved_report = load_report(spark, outputs.report(run_id)) if run_id else None

    raw_feeds = load_raw_feeds(spark, feeds)
    curator = (
        masters
        if isinstance(masters, Curator)
        else Curator.prepare(spark, masters, settings, lean=True)
    )
    if curator.settings != settings:
        raise ValueError(
            "The curator was prepared for other settings than those of this run."
        )
    harmonized = curator.harmonize(raw_feeds)
    tables = Publication.plan(curator.shape(harmonized), outputs, settings, run_date)
    if saved_report:
        log.info("Run %s has already finished.", run_id)
        return RunResult(tables, saved_report)

    append = partial(_append_outputs, tables, settings, run_id, writes)
    cleanup_callbacks = ()
    if (
        run_id
        and tables.curated.has_run(run_id)
        and (secondary := SecondaryOutputs.load(spark, outputs.remainder(run_id)))
    ):
        append(secondary.rows, secondary.counts)
    else:
        with curator.staged(
            harmonized, has_units_column(raw_feeds), in_pieces=True
        ) as staged:
            curated, secondary = _derive_outputs(harmonized, staged, tables, curator)
            cleanup_callbacks = (
                secondary.save(spark, outputs.remainder(run_id)) if run_id else ()
            )
            append({"curated": curated, **secondary.rows}, secondary.counts)
    counts = secondary.counts
    if not counts["joined", "all"]:
        log.warning("No feed has rows; nothing is written.")
    if counts["rejected", "all"]:
        log.warning(
            "Quarantined %d row(s) in %s.",
            counts["rejected", "all"],
            outputs.dead_letters,
        )
    log.info(
        "Run counts: %s",
        ", ".join(f"{metric}[{scope}]={n}" for (metric, scope), n in counts.items()),
    )
    if run_id and counts["joined", "all"] and ALL_WRITES.issubset(writes):
        save_report(spark, outputs.report(run_id), counts)
    if ALL_WRITES.issubset(writes):
        for cleanup in cleanup_callbacks:
            cleanup()
    return RunResult(tables, counts)


def load_raw_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame | str | None]
) -> dict[str, DataFrame]:
    """Load each provider's feed from a DataFrame or file glob and ensure it has a `row_id` column."""
    sources = dict(feeds) or {PROVIDERS[0]: None}
    patterns = {
        provider: feed
        for provider, feed in sources.items()
        if not isinstance(feed, DataFrame)
    }
    return {
        provider: with_row_id(feed)
        for provider, feed in (sources | read_feed_files(spark, patterns)).items()
    }


def has_units_column(feeds: Mapping[str, DataFrame]) -> bool:
    columns = (
        (provider, name.lower())
        for provider, feed in feeds.items()
        for name in feed.columns
    )
    return any(
        name in ("units", LAYOUTS[provider]["units"]) for provider, name in columns
    )


def _derive_outputs(
    harmonized: DataFrame, staged: DataFrame, tables: Publication, curator: Curator
) -> tuple[DataFrame, SecondaryOutputs]:
    spark = staged.sparkSession
    settings = curator.settings
    deduped = drop_count_columns(staged)
    counts, derived = run_concurrently(
        spark, lambda: count_intake(staged), lambda: tables.derive(valid_rows(deduped))
    )
    totals, curated, aggregate = derived
    rejected = rejected_rows(
        deduped if ORIGIN in deduped.columns else drop_count_columns(in_place(staged))
    )
    counts |= count_rows_by_partition(totals, settings.partition_column)
    if "__source_file" not in settings.dedupe_key:
        counts |= count_files(harmonized)
    return curated, SecondaryOutputs(
        counts, {"aggregate": aggregate, "dead_letters": curator.with_details(rejected)}
    )


def _append_outputs(
    tables: Publication,
    settings: Settings,
    run_id: str | None,
    writes: Collection[str],
    rows: Mapping[str, DataFrame],
    counts: Counts,
) -> None:
    def append(output: str) -> None:
        if (
            output not in writes
            or not counts["rejected" if output == "dead_letters" else "curated", "all"]
        ):
            return
        if run_id:
            key_columns = tables.keys if output == "aggregate" else settings.dedupe_key
            getattr(tables, output).append_once(rows[output], run_id, key_columns)
        else:
            getattr(tables, output).append(rows[output])

    run_concurrently(
        tables.curated.spark, *(partial(append, output) for output in rows)
    )
