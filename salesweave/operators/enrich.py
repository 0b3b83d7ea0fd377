"""Fill missing attributes in sales rows from the product and customer master tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    struct,
    when,
)

from salesweave.functions.parsing import clean_text
from salesweave.operators.dedupe import keep_first
from salesweave.operators.harmonize import with_canonical_names, with_row_id
from salesweave.operators.joins import KeySkewProfile, Lookup
from salesweave.schema import CUSTOMER, LAYOUTS, PRODUCT, MasterSpec

log = logging.getLogger(__name__)

# Master tables are exported from the ERP, so they may use its column names as well as the canonical ones.
_MASTER_COLUMN_MAPPING = LAYOUTS["internal"]


class DuplicateMasterKeyError(ValueError):
    """Raised when a master table has duplicate keys and the run requires unique keys."""


@dataclass(frozen=True)
class Masters:
    """The raw master tables, both optional. Rows are ranked by `row_id`, or by read order if it is absent."""

    product: DataFrame | None = None
    customer: DataFrame | None = None

    def cleaned(self) -> dict[MasterSpec, DataFrame]:
        """Return the cleaned master tables, skipping any that are unset or lack their key column."""
        cleaned_masters = {}
        for spec, raw in ((PRODUCT, self.product), (CUSTOMER, self.customer)):
            if raw is None:
                continue
            if {spec.key, _MASTER_COLUMN_MAPPING[spec.key]}.isdisjoint(
                name.lower() for name in raw.columns
            ):
                log.warning(
                    "The %s master has no %s column and is not used.",
                    spec.name,
                    spec.key,
                )
                continue
            cleaned_masters[spec] = clean_master(raw, spec)
        return cleaned_masters


def clean_master(raw: DataFrame, spec: MasterSpec) -> DataFrame:
    """Rename a master's key and attributes and apply the same text cleaning as for feeds, so padded keys match."""
    names = (spec.key, *spec.attributes)
    renamed = with_canonical_names(
        with_row_id(raw), {name: _MASTER_COLUMN_MAPPING[name] for name in names}
    )
    return renamed.withColumns({name: clean_text(name) for name in names})


def first_known(name: str) -> Column:
    """Return an aggregate expression for the first non-null value of a master column, ordered by `row_id`."""
    return min_by(name, when(col(name).isNotNull(), col("row_id"))).alias(name)


def require_unique_keys(master: DataFrame, spec: MasterSpec) -> None:
    """Raise DuplicateMasterKeyError if the cleaned master contains duplicate keys."""
    examples = master.groupBy(spec.key).count().filter("count > 1").take(5)
    if examples:
        raise DuplicateMasterKeyError(
            f"The {spec.name} master repeats keys, such as {[row[0] for row in examples]}."
        )


def _fill_from_master(
    rows: DataFrame,
    lookup: Lookup,
    spec: MasterSpec,
    profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Left-join the master and fill null attributes. Other master columns get a suffix if their names collide."""
    existing_cols = {name.lower() for name in rows.columns}
    suffixed = {
        n: n + spec.suffix
        for n in lookup.rows.columns
        if n.lower() in existing_cols and n not in lookup.keys
    }
    joined = lookup.renamed(suffixed).join(
        rows.drop(*suffixed.values()), profile=profile
    )
    fallback_cols = {
        name: suffixed[name] for name in spec.attributes if name in suffixed
    }
    return joined.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallback_cols.items()}
    ).drop(*fallback_cols.values())


def enrich(rows: DataFrame, masters: Masters) -> DataFrame:
    """Left-join `rows` to each master table and fill null attributes. Unmatched rows are kept.

    Duplicate master keys cause join fan-out. Before deduplication, use CondensedMaster instead.
    """
    for spec, master in masters.cleaned().items():
        lookup = Lookup.of(master, [spec.key])
        if not lookup.is_empty:
            rows = _fill_from_master(rows, lookup, spec)
    return rows


@dataclass(frozen=True)
class CondensedMaster:
    """A master reduced to one row per key and variant (a combination of the attributes used for deduplication).

    Two variants give a sales row different deduplication keys only if they differ in an attribute that is null in
    that row. For each null pattern, a variant therefore stores the number of master rows it represents, or null if
    an earlier variant fills in the same values. A row with no null attributes then keeps a single match, however
    many duplicates its key has in the master.

    Two tracking columns keep the run's counts exact: `_pairings` is the number of rows of a plain join that a row
    represents, and `_is_original` marks exactly one output row per sales row.

    `details` holds columns that `fill` omits, such as long descriptions, so they can be joined to fewer rows later.
    """

    spec: MasterSpec
    key_attributes: tuple[str, ...]
    lookup: Lookup
    details: Lookup | None = None

    @classmethod
    def of(
        cls,
        master: DataFrame,
        spec: MasterSpec,
        dedupe_key: Sequence[str],
        required_cols: Sequence[str] | None = None,
    ) -> CondensedMaster:
        """Condense `master`. Given `required_cols`, other extras go to `details` if it cannot affect deduplication."""
        attributes = tuple(name for name in spec.attributes if name in dedupe_key)
        if attributes:
            return cls(
                spec,
                attributes,
                Lookup.of(
                    _aggregate_variants(master, spec.key, attributes), [spec.key]
                ),
            )
        first_rows = keep_first(
            master, [spec.key], ["row_id"], _copies=array(count("*"))
        )
        if required_cols is None or spec.key not in dedupe_key:
            return cls(spec, attributes, Lookup.of(first_rows, [spec.key]))
        lookup_cols = {
            name.lower() for name in (spec.key, *spec.attributes, *required_cols)
        }
        detail_cols = [
            name
            for name in master.columns
            if lookup_cols.isdisjoint({name.lower(), name.lower() + spec.suffix})
        ]
        return cls(spec, attributes, *Lookup.split(first_rows, [spec.key], detail_cols))

    def favouring(self, rows: DataFrame) -> CondensedMaster:
        """Return a copy of this master optimised for joining to materialised `rows`. See Lookup.favouring."""
        return replace(self, lookup=self.lookup.favouring(rows))

    def with_details(self, rows: DataFrame) -> DataFrame:
        """Join the columns that `fill` omitted onto enriched `rows`, which should be materialised."""
        return (
            rows
            if self.details is None
            else _fill_from_master(rows, self.details.favouring(rows), self.spec)
        )

    def fill(self, rows: DataFrame, profile: KeySkewProfile | None = None) -> DataFrame:
        """Enrich `rows` from the master and update their tracking columns. See Lookup.join for `profile`."""
        null_bits = [
            f"if({name} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(self.key_attributes)
        ]
        joined = _fill_from_master(
            rows.withColumn("_gaps", expr(" + ".join(["0", *null_bits]))),
            self.lookup,
            self.spec,
            profile,
        )
        tracking_cols = {
            "_pairings": expr("_pairings * coalesce(_copies[_gaps], 1)"),
            "_is_original": expr(
                "_is_original AND (_copies IS NULL OR _copies[0] IS NOT NULL)"
            ),
        }
        filtered = joined.filter("_copies IS NULL OR _copies[_gaps] IS NOT NULL")
        return filtered.withColumns(tracking_cols).drop("_gaps", "_copies")


def _aggregate_variants(
    master: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each variant's first row, with `_copies` indexed by null bitmask. Only one mask carries the full row."""
    masks = list(range(2 ** len(attributes)))
    null_mask = col("_gaps")
    expanded = master.select(
        "*", struct("*").alias("_row"), explode(lit(masks)).alias("_gaps")
    )
    fill_values = (
        expr(f"if(getbit(_gaps, {bit}) = 1, {name}, null)")
        for bit, name in enumerate(attributes)
    )
    first_rows = expanded.groupBy(key, null_mask, *fill_values).agg(
        F.min(struct("row_id", *attributes)).alias("_variant"),
        min_by(when(null_mask == masks[-1], col("_row")), "row_id").alias("_row"),
        count("*").alias("_copies"),
    )
    copies = array(
        *(F.max(when(null_mask == mask, col("_copies"))) for mask in masks)
    ).alias("_copies")
    variants = first_rows.groupBy(key, "_variant").agg(
        first("_row", ignorenulls=True).alias("_row"), copies
    )
    return variants.select("_row.*", "_copies")
