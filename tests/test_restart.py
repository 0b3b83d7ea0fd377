"""Tests that a restarted run resumes from the rows staged by the interrupted attempt."""

from salesweave.operators.enrich import Masters
from salesweave.plans.settings import Outputs
from salesweave.plans.weekly import run_weekly
from salesweave.storage import read_json_metadata, write_note
from tests.support import make_feed, collect_sorted
from tests.test_data_movement import shuffling_fewer_than
from tests.test_pieces import ROW_COUNT, two_week_sales


def test_restart_after_curated_write_skips_curation(spark, tmp_path):
    run_args = (spark, {"circana": two_week_sales(spark)}, Masters())
    outputs = Outputs.under(str(tmp_path / "stopped"))
    run_weekly(*run_args, outputs, run_id="once", writes=["curated"])
    with shuffling_fewer_than(spark, ROW_COUNT / 10):
        restarted_run = run_weekly(*run_args, outputs, run_id="once")
    full_run = run_weekly(*run_args, Outputs.under(str(tmp_path / "whole")))
    assert restarted_run.counts == full_run.counts
    for output in ("curated", "aggregate", "dead_letters"):
        assert collect_sorted(
            getattr(restarted_run.tables, output).read()
        ) == collect_sorted(getattr(full_run.tables, output).read())


def test_restart_reruns_curation_when_staged_rows_have_expired(spark, tmp_path):
    outputs = Outputs.under(str(tmp_path))
    run_args = (
        spark,
        {"circana": make_feed(spark, "circana", {}, {"upc": None})},
        Masters(),
        outputs,
    )
    run_weekly(*run_args, run_id="once", writes=["curated"])
    metadata = read_json_metadata(spark, outputs.remainder("once"))
    write_note(
        spark,
        outputs.remainder("once"),
        metadata | {"rows": metadata["rows"] | {"aggregate": f"{tmp_path}/gone"}},
    )
    tables = run_weekly(*run_args, run_id="once").tables
    assert [
        table.read().count()
        for table in (tables.curated, tables.aggregate, tables.dead_letters)
    ] == [1, 1, 1]
