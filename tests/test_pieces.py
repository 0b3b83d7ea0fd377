"""Tests that sales already clustered by week are published without a shuffle and match the shuffled results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from salesweave.operators.enrich import Masters
from salesweave.operators.harmonize import harmonize
from salesweave.operators.joins import BROADCAST_LIMIT_SETTING
from salesweave.plans.curation import Curator
from salesweave.plans.settings import Outputs, Settings
from salesweave.plans.weekly import run_weekly
from salesweave.schema import DEFAULT_DIMENSIONS
from salesweave.sinks.partitioned import PartitionedTable
from salesweave.sources.formats import repartition_if_needed
from salesweave.sources.tables import FEED_TABLES, read_feeds, table_path
from salesweave.storage import ORIGIN, scratch_table
from tests.support import (
    data_files,
    make_df,
    physical_plan,
    settings_of,
    collect_sorted,
)
from tests.test_data_movement import shuffling_fewer_than

ROW_COUNT = 60_000
LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_LIMIT_SETTING: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def two_week_sales(spark) -> DataFrame:
    """Build a feed of two weekly files, each with a few third-week rows, null regions and brands, and invalid rows."""
    return spark.range(0, ROW_COUNT, numPartitions=2).selectExpr(
        "id AS row_id",
        f"concat('file', id DIV {ROW_COUNT // 2}) AS source_file",
        f"if(id % 101 = 0, '2020-12-07', if(id < {ROW_COUNT // 2}, '2021-01-04', '2021-01-11')) AS week_start",
        "string(id DIV 50) AS upc",
        "string(id % 50) AS retailer",
        "nullif(string(id % 4), '0') AS region",
        "nullif(string(id % 3), '0') AS brand",
        "'Grocery' AS channel",
        "string(id % 997 - 1) AS units",
        "string(id % 7 / 2) AS dollar_sales",
    )


@pytest.mark.parametrize(
    "dimensions", [DEFAULT_DIMENSIONS, ("__source", "channel", "brand")]
)
def test_sales_clustered_by_week_are_published_without_shuffle(
    spark, tmp_path, monkeypatch, dimensions
):
    def run_pipeline(output_subdir: str):
        outputs = Outputs.under(str(tmp_path / output_subdir))
        return run_weekly(
            spark,
            {"circana": two_week_sales(spark)},
            Masters(),
            outputs,
            Settings(dimensions=dimensions),
        )

    # The key hash is the only data shuffled for every row.
    with settings_of(spark, LOW_BROADCAST_LIMIT_CONF), shuffling_fewer_than(
        spark, 1.2 * ROW_COUNT
    ):
        in_place_run = run_pipeline("in_place")
    monkeypatch.setattr("salesweave.operators.pieces._TASK_KEYS", 0)
    shuffled_run = run_pipeline("shuffled")
    assert (
        in_place_run.counts == shuffled_run.counts
        and in_place_run.counts["rejected", "all"] == 61
    )
    for output in ("curated", "aggregate", "dead_letters"):
        assert collect_sorted(
            getattr(in_place_run.tables, output).read()
        ) == collect_sorted(getattr(shuffled_run.tables, output).read())
    assert spark.sql("SHOW TABLES LIKE 'scratch_*'").isEmpty()


def test_large_customer_master_join_does_not_shuffle_hot_key_rows(spark):
    customers = [
        {"row_id": n, "customer_name": str(n), "retailer_banner": f"B{n % 2}"}
        for n in range(2000)
    ]
    with settings_of(spark, LOW_BROADCAST_LIMIT_CONF):
        curator = Curator.prepare(
            spark, Masters(customer=make_df(spark, "customer_master", customers))
        )
        with shuffling_fewer_than(spark, 1.2 * ROW_COUNT), curator.staged(
            harmonize({"circana": two_week_sales(spark)})
        ) as staged_df:
            assert collect_sorted(staged_df.groupBy("banner").count()) == [
                ("B0", ROW_COUNT // 2),
                ("B1", ROW_COUNT // 2),
            ]


def test_repartition_is_skipped_when_split_count_is_near_default_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    for num_splits, expected_partitions in ((11, 11), (8, 12)):
        feed_df = repartition_if_needed(
            spark.range(0, 1000, numPartitions=num_splits), by=["id"]
        )
        assert (
            feed_df.select(spark_partition_id()).distinct().count()
            == expected_partitions
        )


def test_partition_spanning_many_weeks_is_written_without_shuffle(spark, tmp_path):
    sales_df = spark.range(0, 520_000, numPartitions=1).selectExpr(
        "id", "nullif(string(id % 52), '0') AS fiscal_week"
    )
    with scratch_table(sales_df, pieces=1) as staged_df, shuffling_fewer_than(
        spark, 1000
    ):
        table = PartitionedTable.like(staged_df.drop(ORIGIN), str(tmp_path))
        table.append(staged_df)
    actual_df, expected_df = (
        df.groupBy("fiscal_week").agg(F.sum("id"), count("*"))
        for df in (table.read(), sales_df)
    )
    assert (
        collect_sorted(actual_df) == collect_sorted(expected_df)
        and len(data_files(tmp_path)) == 52
    )


def test_repartition_is_skipped_when_combined_feed_splits_reach_default_parallelism(
    spark, tmp_path, monkeypatch
):
    for name in FEED_TABLES.values():
        spark.range(0, 100, numPartitions=4).selectExpr("id AS row_id").write.parquet(
            table_path(tmp_path, name)
        )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    with settings_of(spark, {"spark.sql.files.minPartitionNum": "12"}):
        assert "Exchange" not in physical_plan(harmonize(read_feeds(spark, tmp_path)))
        assert "Exchange" in physical_plan(
            harmonize(read_feeds(spark, tmp_path, ["circana"]))
        )
