"""Tests for physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest

from salesweave.analytics import products, share
from salesweave.plans import steps
from salesweave.quality import plausibility
from salesweave.sinks.partitioned import PartitionedTable
from tests.support import data_files, make_df, physical_plan, collect_sorted


def test_curation_uses_single_shuffle_with_partial_aggregation(spark, small_dir):
    plan = physical_plan(steps.dedupe_best_rows(spark, small_dir))
    assert (
        plan.count("ENSURE_REQUIREMENTS") == 1
        and "partial_min_by" in plan
        and "Window" not in plan
    )


def test_row_share_of_week_avoids_window_functions(spark, small_dir):
    assert "Window" not in physical_plan(steps.row_share_of_week(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [products.top_products, share.market_concentration, plausibility.audit_sample],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, small_dir))
    )


def test_read_folders_prunes_unrequested_partitions(spark, tmp_path):
    df = make_df(spark, "n int, fiscal_week string", [(1, "wanted"), (2, "other")])
    table = PartitionedTable.like(df, str(tmp_path))
    table.append(df)
    for path in data_files(tmp_path / "fiscal_week=other"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    assert collect_sorted(table.read_folders(["wanted"])) == [(1, "wanted")]
