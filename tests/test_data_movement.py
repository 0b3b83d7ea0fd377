"""Test that operators avoid unnecessary shuffles and still match the results of a full shuffle."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from salesweave.analytics.providers import blend
from salesweave.operators.dedupe import (
    keep_last,
    reduce_duplicate_keys,
    split_duplicate_candidates,
)
from salesweave.operators.enrich import Masters
from salesweave.operators.harmonize import harmonize
from salesweave.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, null_safe_join
from salesweave.operators.metrics import (
    totals_by_partition,
    with_market_share,
    with_share_of_totals,
)
from salesweave.plans import history
from salesweave.plans.curation import Curator
from salesweave.plans.settings import Outputs
from salesweave.plans.weekly import run_weekly
from salesweave.quality.run_audit import compute_dedupe_losses
from salesweave.sinks.partitioned import PartitionedTable, in_place
from salesweave.storage import checkpoint_as_table
from salesweave.streaming.ingest import CuratedRows
from salesweave.streaming.totals import BrandShare
from tests.support import (
    LARGE_DATA_CONF,
    data_files,
    make_df,
    physical_plan,
    settings_of,
    collect_sorted,
)

ROW_COUNT = 40_000


@contextmanager
def shuffling_fewer_than(spark, limit: float) -> Iterator[None]:
    """Assert that the Spark jobs in the block write fewer than `limit` shuffle records in total."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if sc.statusTracker().getStageInfo(stage)
    }
    assert (
        stages
        and sum(
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
        < limit
    )


@pytest.fixture
def tight_broadcasts(spark) -> Iterator[None]:
    """Set a broadcast limit that fits a few products, but not the full product master or all market totals."""
    with settings_of(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def panel(spark) -> DataFrame:
    """Build one week of sales for 50 products at 800 retailers in four files. The first 100 keys appear twice."""
    return (
        spark.range(ROW_COUNT + 100)
        .withColumn("n", col("id") % ROW_COUNT)
        .selectExpr(
            "id AS row_id",
            "concat('file', n DIV 10000) AS source_file",
            "'2021-01-04' AS week_start",
            "string(n % 50) AS upc",
            "string(n DIV 50) AS retailer",
            "'Grocery' AS channel",
            "string(id % 7) AS units",
            "'2.5' AS dollar_sales",
        )
    )


def products(spark, brand: str) -> Masters:
    rows = [(n, str(n), brand) for n in range(300)]
    return Masters(
        product=make_df(
            spark, "row_id bigint, upc_code string, prod_brand string", rows
        )
    )


def test_reduces_only_rows_with_duplicate_keys(spark):
    df = spark.range(5000).selectExpr(
        "id", "nullif(string(id % 4900), '0') AS `odd.key`"
    )

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return keep_last(input_df, ["odd.key"], ["id"], copies=F.count("*"))

    assert collect_sorted(
        reduce_duplicate_keys(df, ["odd.key"], deduplicate, copies=lit(1))
    ) == collect_sorted(deduplicate(df))
    assert 200 <= split_duplicate_candidates(df, ["odd.key"])[1].count() < 210


def test_large_lookup_joins_hot_keys_without_shuffle(spark, tight_broadcasts):
    facts_df = spark.range(ROW_COUNT).selectExpr(
        "id", "nullif(if(id % 20 = 0, id, id % 10), 1) AS key"
    )
    lookup_df = spark.range(4000).selectExpr(
        "nullif(if(id < 20, id % 10, id * 10), 1) AS key", "id AS value"
    )
    lookup = Lookup.of(lookup_df, ["key"]).favouring(facts_df)
    with shuffling_fewer_than(spark, ROW_COUNT / 4):
        joined = collect_sorted(lookup.join(facts_df))
    assert joined == collect_sorted(
        null_safe_join(facts_df, lookup_df, ["key"], "left")
    )


def test_totals_join_spreads_skewed_market_across_partition_slices(spark, monkeypatch):
    monkeypatch.setattr("salesweave.operators.slices._SLICE_ROWS", 500)
    market_keys = ["fiscal_week", "retailer"]
    df = spark.range(6000).selectExpr(
        "nullif(string(id % 2), '0') AS fiscal_week",
        "if(id < 4000, null, id % 99) AS retailer",
        "id AS net_sales",
    )
    with settings_of(spark, LARGE_DATA_CONF):
        shares_df = with_share_of_totals(
            df, totals_by_partition(df, market_keys, "fiscal_week")
        )
        assert not re.findall(
            "ENSURE_REQUIREMENTS|SortMergeJoin", physical_plan(shares_df)
        )
        assert (
            max(
                count
                for _, count in collect_sorted(
                    shares_df.groupBy(spark_partition_id()).count()
                )
            )
            < 1000
        )
        assert collect_sorted(shares_df.drop("_slice")) == collect_sorted(
            with_market_share(df, market_keys)
        )


def test_colocated_rows_are_written_without_shuffle(spark, tmp_path):
    week_expr = f"if(id % 100 = 0, nullif(string(id % 3), '0'), concat('w', id DIV {ROW_COUNT // 2})) AS fiscal_week"
    df = checkpoint_as_table(
        spark.range(0, ROW_COUNT, numPartitions=2).selectExpr("id", week_expr)
    )
    table = PartitionedTable.like(df, str(tmp_path))
    with shuffling_fewer_than(spark, ROW_COUNT / 50):
        table.append(in_place(df))
    assert (
        collect_sorted(table.read()) == collect_sorted(df)
        and len(data_files(tmp_path)) == 5
    )


def test_restart_does_not_shuffle_already_written_sales(
    spark, panel, tight_broadcasts, tmp_path
):
    args = (
        spark,
        {"circana": panel},
        products(spark, "Old"),
        Outputs.under(str(tmp_path)),
    )
    run_weekly(*args, run_id="once", writes=["curated"])
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        assert run_weekly(*args, run_id="once").counts["curated", "all"] == ROW_COUNT


def test_streaming_does_not_shuffle_rows_with_unique_keys(
    spark, panel, tight_broadcasts, tmp_path
):
    job = CuratedRows(
        {"circana": panel}, products(spark, "Old"), str(tmp_path), buckets=1
    )
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        job.process(job.rows, 0)
    assert collect_sorted(job.curated.read().groupBy("brand").count()) == [
        ("Old", ROW_COUNT)
    ]


@pytest.fixture(scope="module")
def loads(panel) -> DataFrame:
    df = harmonize({"circana": panel}).withColumnsRenamed(
        {"__source": "provider", "__source_file": "source_file"}
    )
    return checkpoint_as_table(
        df.withColumn("loaded_at", timestamp_seconds("row_id")).drop("row_id")
    )


def test_merge_does_not_shuffle_unchanged_rows(spark, loads, tmp_path):
    seed_df = history.current_values(loads)
    table = PartitionedTable.like(seed_df, str(tmp_path))
    table.append(seed_df)
    columns = (
        *history.CURRENT_KEY,
        *history.CURRENT_VALUES,
        "loaded_at AS arrived_at",
        "1 AS row_id",
    )
    updates_df = loads.filter("retailer = '7'").selectExpr(*columns)
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        history.merge_current(table, updates_df)
    assert dict(collect_sorted(table.read().groupBy("action").count())) == {
        "kept": ROW_COUNT - 50,
        "updated": 50,
    }


def test_compaction_shuffles_only_hashes_and_duplicates(spark, loads, tmp_path):
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        report_df = history.compact(
            loads.union(loads.filter("retailer = '7'")), str(tmp_path / "compacted")
        )
    assert collect_sorted(report_df, "rows_before", "rows_after") == [
        (ROW_COUNT + 150, ROW_COUNT + 100)
    ]


def test_blend_shuffles_sales_once_and_preaggregates_hot_keys(spark, loads):
    skewed_df = loads.withColumns(
        {
            "region": concat_ws("/", "upc", "retailer"),
            "upc": lit("1"),
            "retailer": lit("1"),
        }
    )
    for df, limit in ((loads, 2.5 * ROW_COUNT), (skewed_df, 1.5 * ROW_COUNT)):
        with shuffling_fewer_than(spark, limit):
            assert collect_sorted(blend(df), "net_sales", "market_share") == [
                (2.5 * ROW_COUNT, 1.0)
            ]


def test_stored_and_counted_deduplication_match_and_only_hashes_are_shuffled(
    spark, panel, tight_broadcasts
):
    curator = Curator.prepare(spark, products(spark, "Old"))
    df = harmonize({"circana": panel})
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        deduped_df = checkpoint_as_table(curator.stored_winners(df))
    assert (
        deduped_df.count() == ROW_COUNT
        and curator.counted_winners(df).exceptAll(deduped_df).isEmpty()
    )


def test_dedupe_losses_are_computed_from_duplicate_keys_only(
    spark, panel, tight_broadcasts
):
    with shuffling_fewer_than(spark, 1.5 * ROW_COUNT):
        losses = collect_sorted(
            compute_dedupe_losses(
                harmonize({"circana": panel}), Curator.prepare(spark, Masters())
            ),
            "lost_rows",
        )
    assert losses == [(1,)] * 100


def test_streaming_totals_use_one_shuffle_for_shares_and_partitioning(
    spark, loads, tight_broadcasts, tmp_path
):
    sales_df = loads.withColumn("brand", col("upc"))
    job = BrandShare(sales_df, str(tmp_path), buckets=2)
    with shuffling_fewer_than(spark, 3.5 * ROW_COUNT):
        job.process(sales_df, 0)
    assert collect_sorted(
        job.aggregate.read().agg(F.count("*"), F.round(F.sum("market_share"), 6))
    ) == [(ROW_COUNT, 800)]


def test_backfill_from_large_master_does_not_shuffle_hot_keys(
    spark, loads, tight_broadcasts
):
    with shuffling_fewer_than(spark, ROW_COUNT / 4):
        actual = collect_sorted(
            history.backfill(loads, products(spark, "Old"))
            .groupBy("brand", "filled_count")
            .count()
        )
    assert actual == [("Old", 1, ROW_COUNT + 100)]


def test_large_lookup_does_not_shuffle_unmatched_facts(spark, tight_broadcasts):
    key_expr = (
        "CASE WHEN id % 40 = 0 THEN id DIV 10 WHEN id % 4 = 1 THEN id % 10 ELSE -id END"
    )
    facts_df = spark.range(ROW_COUNT).selectExpr("id", f"nullif({key_expr}, 1) AS key")
    lookup_df = spark.range(4000).selectExpr(
        "nullif(id % 3000, 1) AS key", "id AS value"
    )
    lookup = Lookup.of(lookup_df, ["key"]).favouring(facts_df)
    with shuffling_fewer_than(spark, ROW_COUNT / 4):
        joined = collect_sorted(lookup.join(facts_df))
    assert joined == collect_sorted(
        null_safe_join(facts_df, lookup_df, ["key"], "left")
    )
    for unseen_df in (
        facts_df.withColumn("key", -col("key")),
        facts_df.withColumn("key", col("key").cast("int")),
    ):
        assert collect_sorted(lookup.join(unseen_df)) == collect_sorted(
            null_safe_join(unseen_df, lookup_df, ["key"], "left")
        )


@pytest.mark.parametrize("repeats", [0, 500, 5000])
def test_duplicate_candidates_have_low_false_positive_rate(spark, repeats):
    df = spark.range(ROW_COUNT + repeats).selectExpr(f"id % {ROW_COUNT} AS key")
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"], cell_bits=8)
    assert unique_df.filter(col("key") < repeats).isEmpty() and collect_sorted(
        unique_df.union(candidates_df)
    ) == collect_sorted(df)
    assert candidates_df.count() - 2 * repeats < ROW_COUNT / 100
