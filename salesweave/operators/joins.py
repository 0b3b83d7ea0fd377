"""Null-safe, skew-tolerant joins using broadcasts, Bloom filters and salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from salesweave.functions.columns import quoted
from salesweave.session import shuffle_partitions
from salesweave.storage import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.salesweave.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys outside the top 1,000 each account for under 0.1% of the rows and are joined unsalted.
_HOT_KEYS_TRACKED = 1000
# Storing this many hashes per word gives a Bloom filter false positive rate of about 0.5%.
_HASHES_PER_WORD = 3
_MAX_CELL_WORDS = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. The join keys appear once, with the left side's values.

    Both sides are reshuffled on the null-safe key, so adaptive query execution can still broadcast a small side
    or split a skewed partition at runtime.
    """
    key_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper estimate of a row's size in a broadcast hash table."""
    size_exprs = [str(32 + 16 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(4 * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, stored as at most 2 ** `cell_bits` rows of `words` 64-bit words."""

    cells: DataFrame
    cell_bits: int
    words: int

    @staticmethod
    def _place(
        hash_col: Column, cell_bits: int, words: int
    ) -> tuple[Column, Column, Column]:
        bits = (
            shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits
        )
        word = shiftright(hash_col, 18).bitwiseAND(0xFFFF).cast("int") % words
        return (
            shiftrightunsigned(hash_col, 64 - cell_bits),
            word,
            first.bitwiseOR(second).bitwiseOR(third),
        )

    @classmethod
    def of(
        cls, rows: DataFrame, hash_col: Column, cell_bits: int = 20, words: int = 1
    ) -> BloomFilter:
        cell, word, mask = cls._place(hash_col, cell_bits, words)
        word_aggs = (
            bit_or(when(word == n, mask).otherwise(0)).alias(f"_marks_{n}")
            for n in range(words)
        )
        return cls(rows.groupBy(cell.alias("_cell")).agg(*word_aggs), cell_bits, words)

    @classmethod
    def sized_for(
        cls, rows: DataFrame, hash_col: Column, cell_bits: int = 20
    ) -> BloomFilter:
        """Build a checkpointed filter sized for the row count, capped so that it can still be broadcast."""
        hashes, metrics = checkpoint_with_metrics(
            rows.select(hash_col.alias("_hash")), count=count("*")
        )
        words = min(
            metrics["count"] // (_HASHES_PER_WORD << cell_bits) + 1, _MAX_CELL_WORDS
        )
        return cls.of(hashes, col("_hash"), cell_bits, words).saved()

    def saved(self) -> BloomFilter:
        """Return a checkpointed copy of this filter for reuse across joins."""
        return replace(self, cells=checkpoint(self.cells))

    def join(self, facts: DataFrame, hash_col: Column, how: str) -> DataFrame:
        """Filter `facts` on `hash_col`: left_semi keeps possible matches and left_anti keeps definite non-matches."""
        cell, word, mask = self._place(hash_col, self.cell_bits, self.words)
        stored_bits = coalesce(
            *(when(word == n, col(f"_marks_{n}")) for n in range(self.words))
        )
        might_contain = (cell == col("_cell")) & (
            mask.bitwiseAND(bitwise_not(stored_bits)) == 0
        )
        return facts.join(broadcast(self.cells), might_contain, how)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once along with its estimated size.

    `favouring` sets `favourites`, the most frequently matched rows, and `rare`, a Bloom filter of the remaining keys.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    favourites: DataFrame | None = None
    rare: BloomFilter | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Lookup:
        checkpointed, metrics = checkpoint_with_metrics(
            rows, size=F.sum(_estimate_row_bytes(rows.schema))
        )
        return cls(checkpointed, tuple(keys), metrics["size"] or 0)

    @classmethod
    def split(
        cls, rows: DataFrame, keys: Sequence[str], split_cols: Sequence[str]
    ) -> tuple[Lookup, Lookup]:
        """Build two separately sized lookups in one pass: one without `split_cols`, one with only those and `keys`."""
        projections = [
            quoted(name) for name in rows.columns if name not in split_cols
        ], [*map(quoted, [*keys, *split_cols])]
        sizes = {
            f"size_{n}": F.sum(_estimate_row_bytes(rows.select(cols).schema))
            for n, cols in enumerate(projections)
        }
        df, metrics = checkpoint_with_metrics(rows, **sizes)
        return tuple(
            cls(df.select(cols), tuple(keys), metrics[name] or 0)
            for cols, name in zip(projections, sizes)
        )

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def _limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= self._limit

    def renamed(self, mapping: dict[str, str]) -> Lookup:
        """Return a copy with columns renamed. `mapping` must not include join keys."""
        hot_rows = (
            None
            if self.favourites is None
            else self.favourites.withColumnsRenamed(mapping)
        )
        return replace(
            self, rows=self.rows.withColumnsRenamed(mapping), favourites=hot_rows
        )

    def favouring(self, facts: DataFrame) -> Lookup:
        """If the lookup is too large to broadcast, prepare a partial broadcast of the rows `facts` matches most often.

        A left join then shuffles only facts that match the remaining rows, plus a few Bloom filter false positives.
        That join scans `facts` twice, so it should be materialized.
        """
        if self.fits_broadcast:
            return self
        key_tiers = facts.groupBy(key_hash(self.keys).alias("_hash")).agg(
            floor(4 * log2(count("*"))).alias("_grade")
        )
        tiered = checkpoint(
            self.rows.join(key_tiers, key_hash(self.keys) == col("_hash")).drop("_hash")
        )
        sizes = dict(
            sorted(
                tiered.groupBy("_grade")
                .agg(F.sum(_estimate_row_bytes(self.rows.schema)))
                .collect(),
                reverse=True,
            )
        )
        broadcast_tiers = [
            tier
            for tier, size in zip(sizes, accumulate(sizes.values()))
            if size <= self._limit
        ]
        if not broadcast_tiers:
            return self
        hot_rows = tiered.filter(col("_grade") >= broadcast_tiers[-1]).drop("_grade")
        cold_rows = null_safe_join(
            self.rows, broadcast(hot_rows), self.keys, "left_anti"
        )
        return replace(
            self,
            favourites=hot_rows,
            rare=BloomFilter.of(cold_rows, key_hash(self.keys)).saved(),
        )

    def _hashes_like(self, facts: DataFrame) -> bool:
        keys = [quoted(key) for key in self.keys]
        return facts.select(keys).dtypes == self.rows.select(keys).dtypes

    def join(
        self, facts: DataFrame, how: str = "left", profile: KeySkewProfile | None = None
    ) -> DataFrame:
        """Join onto `facts`, using a broadcast join within the size limit and a salted shuffle join above it.

        `how` is inner, left, left_semi or left_anti. Hot keys are taken from `profile`, if given. It should describe
        a DataFrame that is cheaper to compute than `facts` and has a similar key distribution.
        """
        if self.fits_broadcast:
            return null_safe_join(facts, broadcast(self.rows), self.keys, how)
        if self.favourites is None or how != "left" or not self._hashes_like(facts):
            return salted_join(facts, self.rows, self.keys, how, profile)
        map_side_facts, cold_facts = (
            self.rare.join(facts, key_hash(self.keys), mode)
            for mode in ("left_anti", "left_semi")
        )
        shuffle_joined = salted_join(cold_facts, self.rows, self.keys, how, profile)
        return null_safe_join(
            map_side_facts, broadcast(self.favourites), self.keys, how
        ).union(shuffle_joined)

    def screen(self, facts: DataFrame, cell_bits: int = 20) -> DataFrame:
        """Prefilter `facts` to rows that may match this lookup, without shuffling them, whatever the lookup's size.

        Broadcasts a Bloom filter of at most 2 ** `cell_bits` rows with one 64-bit cell each. The default gives a false
        positive rate of about 1 in 16 at ten million keys. The join keys must have the same types on both sides.
        """
        if not self._hashes_like(facts):
            raise TypeError(
                f"The types of {self.keys} differ, so equal keys would not hash alike."
            )
        return BloomFilter.of(self.rows, key_hash(self.keys), cell_bits).join(
            facts, key_hash(self.keys), "left_semi"
        )


class KeySkewProfile:
    """Lazily detects hot values for several keys of a table in a single pass, using approximate top-k sketches.

    A value is hot if its fraction of the rows exceeds `share`, which defaults to 1 / the number of shuffle partitions.
    """

    def __init__(
        self, rows: DataFrame, *keys: Sequence[str], share: float | None = None
    ) -> None:
        self._rows = rows
        self._keys = [tuple(key) for key in keys]
        self._share = (
            1 / shuffle_partitions(rows.sparkSession) if share is None else share
        )

    @cached_property
    def _hot_hashes(self) -> dict[tuple[str, ...], list[int]]:
        hashes = self._rows.select(
            *(key_hash(key).alias(f"key_{n}") for n, key in enumerate(self._keys))
        )
        sketches = (
            expr(f"approx_top_k({name}, {_HOT_KEYS_TRACKED})")
            for name in hashes.columns
        )
        total, *top_k = hashes.agg(count("*"), *sketches).first()
        hot_hashes = (
            [entry["item"] for entry in entries if entry["count"] > self._share * total]
            for entries in top_k
        )
        return dict(zip(self._keys, hot_hashes))

    def hot_hashes(self, key: Sequence[str]) -> list[int]:
        return self._hot_hashes[tuple(key)]

    def is_hot(self, key: Sequence[str]) -> Column:
        return key_hash(key).isin(self.hot_hashes(key))


def key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, key))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `facts` and replicates their `lookup` rows for every salt."""
    num_salts = shuffle_partitions(facts.sparkSession)
    is_hot = (profile or KeySkewProfile(facts, keys)).is_hot(keys)
    # Salting by input partition preserves a hot key's existing distribution, even if its rows are identical.
    salted = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table onto a large table without concentrating a hot key's rows in one task."""
    return Lookup.of(lookup, keys).join(facts, how)
