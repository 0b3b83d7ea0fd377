"""Test corrections to live outputs: idempotency, crash recovery and incremental cost."""

import json
from datetime import date, datetime

import pytest

from salesweave import Masters, Outputs
from salesweave.plans.history import current_values, merge_current
from salesweave.sinks.partitioned import PartitionedTable
from tests.support import data_files, make_df, make_sale, collect_sorted

HEADER = "week_start,upc,retailer,channel,brand,units,dollar_sales\n"
LATE = {"arrived_at": datetime(2025, 3, 1)}


@pytest.fixture
def outputs(tmp_path) -> Outputs:
    return Outputs.under(f"{tmp_path}/out")


@pytest.fixture
def crash_in(monkeypatch):
    """Run a job that crashes overwriting the table at `path`, after deleting old files and before adding new ones."""

    def run_with_crash(path: str, job) -> None:
        def failing_replace(
            table, df, covering=(), original_replace=PartitionedTable.replace_folders
        ):
            if table.path != path:
                return original_replace(table, df, covering)
            for file in data_files(table.path):
                file.unlink()
            raise RuntimeError("power cut")

        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patched.setattr(PartitionedTable, "replace_folders", failing_replace)
            job()

    return run_with_crash


def build_customer_masters(spark, **channels: str) -> Masters:
    rows = [
        {"row_id": n, "customer_name": name, "sales_channel": channels[name]}
        for n, name in enumerate(channels)
    ]
    return Masters(customer=make_df(spark, "customer_master", rows))


def get_allocation_shares(tables) -> list[tuple]:
    columns = ("brand", "net_sales", "market_share")
    curated, aggregate = (
        collect_sorted(table.read(), *columns)
        for table in (tables.curated, tables.aggregate)
    )
    assert curated == aggregate
    return curated


def test_merge_recovers_from_crash_during_partition_swap_without_data_loss(
    spark, tmp_path, crash_in
):
    seed_df = current_values(
        make_df(spark, "sales_history", [make_sale(), make_sale(upc="U2")])
    )
    table = PartitionedTable.like(seed_df, str(tmp_path))
    table.append(seed_df)
    updates_df = current_values(
        make_df(spark, "sales_history", [make_sale(units=5)])
    ).drop("action")
    updates_df = updates_df.selectExpr(
        "*", "TIMESTAMP_NTZ '1999-01-01' AS arrived_at", "1L AS row_id"
    )
    crash_in(table.path, lambda: merge_current(table, updates_df))
    merge_current(table, updates_df)
    assert collect_sorted(table.read(), "upc", "units") == [("U1", 5), ("U2", 1)]
