"""Load sales into a star schema with surrogate keys that are stable across loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    struct,
)

from salesweave.functions.columns import as_double, sum_columns
from salesweave.operators.joins import (
    KeySkewProfile,
    Lookup,
    null_safe_join,
    lookup_join,
)
from salesweave.operators.ordering import with_running_totals
from salesweave.schema import OUTLET, PRODUCT
from salesweave.session import run_concurrently
from salesweave.sinks.partitioned import PartitionedTable
from salesweave.sources.tables import read_history
from salesweave.storage import empty_table, exists, new_scratch_path, literal_path

DIMENSIONS = {"product_key": ("upc", *PRODUCT.attributes), "outlet_key": OUTLET}


@dataclass(frozen=True)
class Dimension:
    """An append-only dimension table with one row and positive surrogate `key` per tuple of string `attributes`."""

    spark: SparkSession
    path: str
    key: str
    attributes: Sequence[str]

    def read(self) -> DataFrame:
        schema = ", ".join(
            [*(f"{name} string" for name in self.attributes), f"{self.key} bigint"]
        )
        if not exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(literal_path(self.path))

    def extend(self, sales: DataFrame) -> Lookup:
        """Append new members from `sales` with sequential keys, check uniqueness, and return the full dimension."""
        existing = self.read()
        max_key = existing.agg(F.max(self.key)).first()[0] or 0
        new_members = null_safe_join(
            sales.select(*self.attributes).distinct(),
            existing,
            self.attributes,
            "left_anti",
        )
        numbered = with_running_totals(
            new_members, self.attributes, **{self.key: lit(1)}
        )
        numbered.withColumn(self.key, col(self.key) + max_key).write.parquet(
            self.path, mode="append"
        )

        lookup = Lookup.of(self.read(), self.attributes)
        counts = lookup.rows.agg(
            count("*"),
            count_distinct(self.key),
            count_distinct(struct(*self.attributes)),
        )
        if len(set(counts.first())) > 1:
            raise ValueError(
                f"{self.path} repeats a key or a combination; did two loads run at once?"
            )
        return lookup


class StarSchema:
    """A fact table partitioned by fiscal week, plus product and outlet dimensions, stored under one directory.

    Concurrent loads are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.dimensions = [
            Dimension(spark, f"{folder}/{key.removesuffix('_key')}s", key, names)
            for key, names in DIMENSIONS.items()
        ]

    def load(self, sales: DataFrame) -> PartitionedTable:
        """Append one fact per row of `sales`. Dimensions are loaded first to preserve referential integrity."""
        lookups = run_concurrently(
            sales.sparkSession,
            *(partial(dimension.extend, sales) for dimension in self.dimensions),
        )
        facts = sales
        skew_profile = KeySkewProfile(sales, *DIMENSIONS.values())
        for key, lookup in zip(DIMENSIONS, lookups):
            validated_key = coalesce(
                key,
                raise_error(f"A fact has no {key}: the sales changed during the load."),
            )
            facts = (
                lookup.join(facts, profile=skew_profile)
                .withColumn(key, validated_key)
                .drop(*lookup.keys)
            )
        table = PartitionedTable.like(
            facts, f"{self.folder}/facts", sort_by=("product_key",)
        )
        table.append(facts)
        return table


def publish_star_schema(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-07-01"
) -> DataFrame:
    """Load history in two batches split at `cutoff`, then aggregate the stored facts by product and outlet."""
    history = read_history(spark, data_dir)
    star = StarSchema(spark, new_scratch_path(spark, "warehouse"))
    is_before_cutoff = col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
    star.load(history.filter(is_before_cutoff))
    facts = star.load(history.filter(~is_before_cutoff)).read()
    totals = facts.groupBy(*DIMENSIONS).agg(
        count("*").alias("fact_rows"), *sum_columns("units", "net_sales")
    )
    for dimension in star.dimensions:
        totals = lookup_join(totals, dimension.read(), [dimension.key], "inner")
    attributes = (name for names in DIMENSIONS.values() for name in names)
    return totals.select(
        *attributes, *DIMENSIONS, "fact_rows", "units", as_double("net_sales")
    )
