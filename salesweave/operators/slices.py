"""A shuffle join that clusters its rows by output partition, so that writing them needs no second shuffle."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from salesweave.functions.columns import quoted
from salesweave.operators.joins import KeySkewProfile, Lookup, key_hash

# A DataFrame that has this column is partitioned by it.
SLICE = "_slice"
# Lookup column with the number of fact rows per key, used to size the slices.
WEIGHT = "_weight"

# Target rows per slice, small enough for a task to sort in memory.
_SLICE_ROWS = 400_000
_SPREADING_TYPES = (NumericType, StringType)


@dataclass(frozen=True)
class SlicedLookup(Lookup):
    """A lookup that divides output partitions into slices (shuffle partitions) by row count. Small ones share a slice.

    Each key maps to one slice of its output partition, except hot keys, whose fact rows are salted across all of them.
    """

    folder_column: str = field(kw_only=True)
    folders: DataFrame = field(kw_only=True)
    slice_count: int = field(kw_only=True)

    @classmethod
    def around(cls, weighted: Lookup, partition_col: str) -> Lookup:
        """Build a sliced lookup. Skip slicing if it is broadcastable, empty or not keyed by `partition_col`."""
        lookup = replace(weighted, rows=weighted.rows.drop(WEIGHT))
        weight = col(WEIGHT)
        if lookup.fits_broadcast or lookup.is_empty or partition_col not in lookup.keys:
            return lookup
        hot_hashes = collect_list(
            when(weight > _SLICE_ROWS // 2, key_hash(lookup.keys))
        ).alias("_heavy")
        by_partition = weighted.rows.groupBy(key_hash([partition_col]).alias("_folder"))
        partition_stats = (
            by_partition.agg(F.sum(weight).alias(WEIGHT), hot_hashes)
            .toArrow()
            .sort_by("_folder")
        )
        sizes = partition_stats[WEIGHT].to_numpy()
        offsets = (sizes.cumsum() - sizes) // _SLICE_ROWS
        counts = -(-sizes // _SLICE_ROWS)
        layout = (
            partition_stats.drop_columns(WEIGHT)
            .append_column("_first", [offsets])
            .append_column("_count", [counts])
        )
        return cls(
            lookup.rows,
            lookup.keys,
            lookup.size_bytes,
            folder_column=partition_col,
            folders=lookup.rows.sparkSession.createDataFrame(layout),
            slice_count=int((offsets + counts).max()),
        )

    def _dealt(self, df: DataFrame, slice_index: Column) -> DataFrame:
        with_layout = df.join(
            broadcast(self.folders),
            key_hash([self.folder_column]) == col("_folder"),
            "left",
        )
        sliced = with_layout.withColumn("_place", slice_index).withColumn(
            SLICE, expr("coalesce(int(_first + _place), 0)")
        )
        return sliced.drop("_place", *self.folders.columns).repartitionById(
            self.slice_count, SLICE
        )

    def join(
        self, facts: DataFrame, how: str = "left", profile: KeySkewProfile | None = None
    ) -> DataFrame:
        """Join like `Lookup.join` and add the SLICE column. The weights identify hot keys, so `profile` is ignored."""
        hash_col = key_hash(self.keys)
        num_slices = col("_count")
        is_hot = array_contains("_heavy", hash_col)
        row_hash = xxhash64(
            hash_col,
            *(
                quoted(f.name)
                for f in facts.schema
                if isinstance(f.dataType, _SPREADING_TYPES)
            ),
        )
        salted = self._dealt(
            facts, pmod(when(is_hot, row_hash).otherwise(hash_col), num_slices)
        )
        slice_indices = when(is_hot, sequence(lit(0), num_slices - 1)).otherwise(
            array(pmod(hash_col, num_slices))
        )
        key_aliases = {
            name: f"_right_key_{position}"
            for position, name in enumerate((SLICE, *self.keys))
        }
        replicated = (
            self._dealt(self.rows, explode(slice_indices))
            .withColumnsRenamed(key_aliases)
            .hint("shuffle_hash")
        )
        # Spark preserves the partitioning of both sides only if SLICE is compared with `=` rather than `<=>`.
        conditions = (
            f"{quoted(name)} {'=' if name == SLICE else '<=>'} {alias}"
            for name, alias in key_aliases.items()
        )
        return salted.join(replicated, expr(" AND ".join(conditions)), how).drop(
            *key_aliases.values()
        )
