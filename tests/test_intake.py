"""Tests for runs with malformed input files, unknown columns, or lookups too large to broadcast."""

import logging

import pytest

from salesweave import Masters, Outputs, Settings, run_weekly
from salesweave.plans.curation import Curator
from salesweave.plans.intake import with_output_row_counts, quarantine_malformed_files
from salesweave.plans.runs import weekly_run_curated
from salesweave.schema import REQUIRED_FIELDS
from salesweave.sources.landing import read_landed_feeds
from salesweave.statements import load_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    data_files,
    make_feed,
    make_df,
    settings_of,
    collect_sorted,
)

VALID_CSV = (
    b"week_start,upc,retailer,channel,units,dollar_sales\n2025-01-06,U1,Acme,Club,1,2\n"
)
# The malformed trailing records are synthetic.
DROP = {
    "a.csv": VALID_CSV + b'"x',
    "b.csv": VALID_CSV + b"x,x,x,x,x,x,x",
    "c.csv": VALID_CSV + b'x,x,x,x,x,x,x\n"\xe9',
    "d.csv": VALID_CSV + b"x",
    "e.txt": VALID_CSV,
}


def test_malformed_files_fail_run_unless_quarantined(spark, tmp_path, caplog):
    for name, content in DROP.items():
        (tmp_path / name).write_bytes(content)
    patterns = {"circana": f"{tmp_path}/*.*", "nielsen": None}
    outputs = Outputs.under(f"{tmp_path}/out")
    with pytest.raises(Exception, match=r"Cannot read .*[abc]\.csv"):
        run_weekly(spark, patterns, Masters(), outputs)
    assert not data_files(tmp_path)

    feeds, outcomes_df = quarantine_malformed_files(
        spark, patterns, f"{tmp_path}/aside"
    )
    audit_df = with_output_row_counts(
        outcomes_df, run_weekly(spark, feeds, Masters(), outputs).tables
    )
    assert [row[1:] for row in collect_sorted(audit_df)] == [
        ("open_quote", None, None, None),
        ("long_record", None, None, None),
        ("bad_encoding", None, None, None),
        ("read", 2, 1, 1),
        ("skipped", None, None, None),
    ]
    quarantined_files = collect_sorted(
        spark.read.parquet(f"{tmp_path}/aside"), "file_path", "content"
    )
    assert quarantined_files == [
        (f"{tmp_path}/{name}", DROP[name]) for name in ("a.csv", "b.csv", "c.csv")
    ]
    assert "a.csv: open_quote" in caplog.text


def test_extra_input_column_can_be_dimension_and_required_field(
    spark, tmp_path, caplog
):
    content = b"Store_Size,week_start,upc,retailer,channel,units,dollar_sales,note\n"
    content += b"S,2025-01-06,U0,Acme,Club,1,2,n0\nL,2025-01-06,U1,Acme,Club,1,2,n1\nNA,2025-01-06,U2,Acme,Club,1,2,n2"
    files_df = make_df(
        spark,
        "landing_files",
        [("circana/a.csv", None, content), ("circana/b.csv", None, VALID_CSV)],
    )
    settings = Settings(
        dimensions=("store_size",), required_fields=(*REQUIRED_FIELDS, "store_size")
    )
    with caplog.at_level(logging.INFO, "salesweave"):
        tables = run_weekly(
            spark,
            read_landed_feeds(files_df),
            Masters(),
            Outputs.under(str(tmp_path)),
            settings,
        ).tables
    assert collect_sorted(tables.aggregate.read(), "store_size") == [("L",), ("S",)]
    assert collect_sorted(tables.dead_letters.read(), "note") == [(None,), ("n2",)]
    assert (
        "Quarantined 2 row(s)" in caplog.text
        and "aggregate_written[202502]=2" in caplog.text
    )


def test_files_loaded_includes_files_with_only_duplicate_rows(spark, tmp_path):
    feeds = {
        "circana": make_feed(
            spark, "circana", *({"source_file": name} for name in "abc")
        )
    }
    settings = Settings(dedupe_key=("fiscal_week", "upc"))
    counts = run_weekly(
        spark, feeds, Masters(), Outputs.under(str(tmp_path)), settings
    ).counts
    assert (counts["files_loaded", "circana"], counts["curated", "all"]) == (3, 1)


def test_master_lookup_keeps_one_row_per_variant(spark):
    customers = [
        (1, "Plain", "A"),
        (2, "Plain", "A"),
        (3, "Varied", "A"),
        (4, "Varied", "B"),
    ]
    (master,) = Curator.prepare(
        spark, Masters(customer=make_df(spark, "customer_master", customers))
    ).before_dedupe
    assert collect_sorted(master.lookup.rows, "row_id") == [(1,), (3,), (4,)]


def test_weekly_run_matches_sql_without_broadcast_joins(spark, awkward_dir):
    with settings_of(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            weekly_run_curated(spark, awkward_dir),
            load_sql("weekly_run_curated"),
            awkward_dir,
        )
