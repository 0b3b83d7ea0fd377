"""Core curation steps for every run: enrich, deduplicate, validate.

The order matters. Enrichment runs first because master data can fill null key columns and a missing channel.
Validation runs last, so an invalid row with more units is kept over a valid duplicate and is then rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from salesweave.functions.columns import provider_rank
from salesweave.operators.dedupe import (
    keep_last,
    keep_most_units,
    reduce_duplicate_keys,
)
from salesweave.operators.enrich import CondensedMaster, Masters, require_unique_keys
from salesweave.operators.harmonize import harmonize
from salesweave.operators.joins import KeySkewProfile
from salesweave.operators.pieces import choose_split_count
from salesweave.operators.validate import valid_rows, with_rejection_reason
from salesweave.plans.settings import DEFAULT_SETTINGS, Settings
from salesweave.schema import DEDUPE_KEY, LINEAGE, PRODUCT, PROVIDERS, REQUIRED_FIELDS
from salesweave.session import enable_concurrent_writers, run_concurrently
from salesweave.sources.tables import read_feeds, read_masters
from salesweave.storage import checkpoint_as_table, scratch_table

# Columns required for curation with the default settings.
ESSENTIAL_COLUMNS = tuple(dict.fromkeys((*LINEAGE, *DEDUPE_KEY, *REQUIRED_FIELDS)))


@dataclass(frozen=True)
class Curator:
    """Curates rows using run settings and master tables prepared for them. Reusable across batches."""

    settings: Settings
    before_dedupe: tuple[CondensedMaster, ...]
    after_dedupe: tuple[CondensedMaster, ...]

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        masters: Masters,
        settings: Settings = DEFAULT_SETTINGS,
        *,
        lean: bool = False,
    ) -> Curator:
        """Build and size the master lookups, skipping masters that are unset, empty or missing their join key.

        With `lean`, master columns that appear only in dead letters are deferred to `with_details`, so that much
        larger masters can still be broadcast.
        """
        cleaned = masters.cleaned()
        if settings.fail_on_repeated_master_keys:
            for spec, master in cleaned.items():
                require_unique_keys(master, spec)
        needed_cols = (
            (*settings.dimensions, *settings.required_fields) if lean else None
        )
        jobs = (
            partial(CondensedMaster.of, df, spec, settings.dedupe_key, needed_cols)
            for spec, df in cleaned.items()
        )
        before_dedupe, after_dedupe = [], []
        for master in run_concurrently(spark, *jobs):
            if not master.lookup.is_empty:
                # Masters that cannot affect deduplication are joined afterwards to keep them out of the shuffle.
                affects_dedupe = (
                    master.key_attributes or master.spec.key not in settings.dedupe_key
                )
                (before_dedupe if affects_dedupe else after_dedupe).append(master)
        return cls(settings, tuple(before_dedupe), tuple(after_dedupe))

    def harmonize(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Harmonize the feeds and rename columns to match the case used in the settings."""
        settings = self.settings
        df = harmonize(
            feeds, settings.week_offset, settings.offset_mode, settings.date_formats
        )
        case_map = {
            name.lower(): name
            for name in (
                *settings.dimensions,
                *settings.required_fields,
                *settings.dedupe_key,
            )
        }
        renames = {
            name: case_map[name.lower()]
            for name in df.columns
            if case_map.get(name.lower(), name) != name
        }
        return df.withColumnsRenamed(renames) if renames else df

    @property
    def master_order(self) -> list[str]:
        """Row ID columns of the masters joined before deduplication."""
        return [f"row_id{master.spec.suffix}" for master in self.before_dedupe]

    @property
    def reading_order(self) -> list[Column | str]:
        """Tie-breakers for rows with equal units: provider rank, then row position in the feed and the masters."""
        order_cols = ("row_id", "__source_file", *self.master_order)
        return [
            provider_rank(),
            *(name for name in order_cols if name not in self.settings.dedupe_key),
        ]

    def profile(self, df: DataFrame) -> KeySkewProfile:
        """Profile join key skew for all masters that are too large to broadcast, in one pass over `df`."""
        masters = (*self.before_dedupe, *self.after_dedupe)
        return KeySkewProfile(
            df,
            *(
                master.lookup.keys
                for master in masters
                if not master.lookup.fits_broadcast
            ),
        )

    def candidates(
        self, df: DataFrame, profile: KeySkewProfile | None = None
    ) -> DataFrame:
        """Fill harmonized rows' null key columns from the masters. A feed row appears at most once per dedupe key."""
        joined_df = df.withColumns({"_pairings": lit(1), "_is_original": lit(True)})
        for master in self.before_dedupe:
            joined_df = master.fill(joined_df, profile)
        return joined_df

    def _best(self, candidates_df: DataFrame, by_units: bool) -> DataFrame:
        return (keep_most_units if by_units else keep_last)(
            candidates_df,
            self.settings.dedupe_key,
            self.reading_order,
            _pairings=F.sum("_pairings"),
            _feed_rows=array(*map(count_if, _feed_row_flags())),
        )

    def _completed(
        self, df: DataFrame, masters: Sequence[CondensedMaster], profile: KeySkewProfile
    ) -> DataFrame:
        for master in masters:
            df = master.fill(df, profile)
        return with_rejection_reason(
            df.drop("_is_original"), self.settings.required_fields
        )

    def settle(
        self, candidates_df: DataFrame, profile: KeySkewProfile, by_units: bool = True
    ) -> DataFrame:
        """Deduplicate, enrich and validate the candidates, counting `_pairings` and per-provider `_feed_rows` by key.

        For feeds without units, set `by_units` to False to keep the last row per key. See Lookup.join for
        `profile`.
        """
        return self._completed(
            self._best(candidates_df, by_units), self.after_dedupe, profile
        )

    def settle_stored(
        self, candidates_df: DataFrame, by_units: bool = True
    ) -> DataFrame:
        """Like `settle`, for materialized candidates. Only duplicates and rows with a rare master key are shuffled."""
        row_counts = array(
            *(when(flag, 1).otherwise(0).cast("long") for flag in _feed_row_flags())
        )
        deduplicate = partial(self._best, by_units=by_units)
        deduped_df, *masters = run_concurrently(
            candidates_df.sparkSession,
            lambda: reduce_duplicate_keys(
                candidates_df,
                self.settings.dedupe_key,
                deduplicate,
                _feed_rows=row_counts,
            ),
            *(partial(master.favouring, candidates_df) for master in self.after_dedupe),
        )
        return self._completed(deduped_df, masters, self.profile(candidates_df))

    def stored_winners(self, df: DataFrame, by_units: bool = True) -> DataFrame:
        """Like `counted_winners`, but checkpoint the candidates to a table that remains in the shared directory."""
        return self.settle_stored(
            checkpoint_as_table(self.candidates(df, self.profile(df))), by_units
        )

    @contextmanager
    def staged(
        self, df: DataFrame, by_units: bool = True, *, in_pieces: bool = False
    ) -> Iterator[DataFrame]:
        """Yield `counted_winners` staged by `stage_deduped_rows`. The candidates table is dropped after staging.

        With `in_pieces`, large results have an additional ORIGIN column. See `scratch_table`.
        """
        tuned_curator = replace(
            self,
            before_dedupe=tuple(master.favouring(df) for master in self.before_dedupe),
        )
        with ExitStack() as stack:
            with scratch_table(
                tuned_curator.candidates(df, self.profile(df))
            ) as candidates_df:
                splits = choose_split_count(candidates_df) if in_pieces else 0
                staged_df = stack.enter_context(
                    stage_deduped_rows(
                        self.settle_stored(candidates_df, by_units), splits
                    )
                )
            yield staged_df

    def shape(self, df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the schema of the deduplicated rows, including all master columns."""
        return self.with_details(self.winners(df.limit(0)))

    def counted_winners(self, df: DataFrame, by_units: bool = True) -> DataFrame:
        """Like `winners`, but include the count columns used for the run report."""
        profile = self.profile(df)
        return self.settle(self.candidates(df, profile), profile, by_units)

    def winners(self, df: DataFrame) -> DataFrame:
        """Return one enriched row per dedupe key of the harmonized `df`, with its `rejection_reason`."""
        return drop_count_columns(self.counted_winners(df))

    def with_details(self, deduped_df: DataFrame) -> DataFrame:
        """Add the master columns deferred by `lean`, so the result matches that of a non-lean curator."""
        for master in self.after_dedupe:
            deduped_df = master.with_details(deduped_df)
        return deduped_df


def _feed_row_flags() -> list[Column]:
    return [
        col("_is_original") & (col("__source") == provider) for provider in PROVIDERS
    ]


def drop_count_columns(deduped_df: DataFrame) -> DataFrame:
    return deduped_df.drop("_pairings", "_feed_rows")


def stage_deduped_rows(
    deduped_df: DataFrame, num_splits: int = 0
) -> AbstractContextManager[DataFrame]:
    """Materialize deduplicated rows for several writes, partitioned so valid and rejected rows are read separately."""
    enable_concurrent_writers(deduped_df.sparkSession)
    return scratch_table(deduped_df, ["rejection_reason"], num_splits)


def read_curated(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Return the rows that a default run over `data_dir` would publish, for reports that do not publish output.

    Only ESSENTIAL_COLUMNS and `columns` are read, cleaned and stored.
    """
    masters = read_masters(spark, data_dir)
    if set(columns).isdisjoint(PRODUCT.attributes):
        masters = replace(masters, product=None)
    df = harmonize(read_feeds(spark, data_dir, providers)).select(
        *ESSENTIAL_COLUMNS, *columns
    )
    return valid_rows(
        drop_count_columns(
            Curator.prepare(spark, masters, lean=True).stored_winners(df)
        )
    )
