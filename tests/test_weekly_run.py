"""End-to-end tests for the weekly job, using a dataset small enough to verify by hand."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesweave import Masters, Outputs, Settings, read_master, run_weekly
from salesweave.__main__ import main
from salesweave.operators.enrich import DuplicateMasterKeyError
from salesweave.schema import CURATED_COLUMNS, PROVIDERS
from salesweave.storage import shared_root
from tests.support import data_files, make_feed, make_df, collect_sorted

INPUT_FILES = {
    "internal/sales.csv": """\
id,week_start_date,upc_code,gtin_code,customer_name,prod_brand,quantity_units,net_revenue,on_promo
e1,2025-01-06,U1,G1," Acme   Mart ",,10,50,Y
e2,2025-01-07,U1,G1,Acme Mart,,4,20,N
e3,2025-01-08,U1,G1,Acme Mart,,10,99,N
e4,2025-01-06,U2,G2,Acme Mart,Gamma,0,10,maybe
e5,2025-01-06,,,Acme Mart,,-1,5,N
""",
    "circana/sales.csv": """\
id,week_start,upc,retailer,units,dollar_sales,promo
c1,2025-01-06,U1,Acme Mart,5,30,no
c2,2025-01-06,U2,Acme Mart,9,-3,no
c3,2025-01-06,U2,Acme Mart,2,8,no
c4,2025-01-06,U1,Nowhere,1,2,no
""",
    "nielsen/sales.csv": """\
id,week_beg_dt,upc,retlr,unit_sls,net_sls,promo_ind
n1,2025-01-06,U9,Acme Mart,4,10,
n2,2024-12-30,U2,Bolt,3,0,t
n3,2024-12-30,U1,Bolt,abc,7,f
""",
    "product.csv": """\
upc_code,prod_brand,prod_segment,prod_category,pack_size,description
U1,Alpha,Sauce,Condiments,20oz,Crème
U2,Beta,Slices,Cheese,12ct,
U2,Later,,,,
""",
    "customer.csv": """\
customer_name,retailer_banner,area,sales_channel
Acme Mart,Acme,East,Grocery
Bolt,Bolt Club,West,Club
""",
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, text in INPUT_FILES.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text(text, encoding="utf-8")
    return input_dir


@pytest.fixture(scope="module")
def result(spark, inputs, tmp_path_factory):
    masters = Masters(
        read_master(spark, f"{inputs}/product.csv"),
        read_master(spark, f"{inputs}/customer.csv"),
    )
    patterns = {provider: f"{inputs}/{provider}/*" for provider in PROVIDERS}
    outputs = Outputs.under(f"{tmp_path_factory.mktemp('outputs')}/week [2]")
    return run_weekly(spark, patterns, masters, outputs, run_date=date(2025, 1, 14))


@pytest.fixture
def outputs(tmp_path) -> Outputs:
    return Outputs.under(str(tmp_path))


@pytest.fixture
def feeds(spark):
    """Return a circana feed with valid rows in two different weeks and one invalid row."""
    return {
        "circana": make_feed(
            spark,
            "circana",
            {},
            {"retail_week_start": "2025-01-13"},
            {"upc": "U2", "units": "-1"},
        )
    }


def get_table_row_counts(result) -> list[int]:
    tables = result.tables
    return [
        table.read().count()
        for table in (tables.curated, tables.aggregate, tables.dead_letters)
    ]


def test_curated_rows(result):
    curated_df = result.tables.curated.read()
    columns = (
        "fiscal_week",
        "brand",
        "retailer",
        "units",
        "net_sales",
        "avg_price_per_unit",
        "promo_flag",
    )
    assert tuple(curated_df.columns) == CURATED_COLUMNS
    assert collect_sorted(curated_df, *columns, "market_share") == [
        ("202501", "Beta", "Bolt", 3, 0, 0, True, None),
        ("202502", None, "Acme Mart", 4, 10, 2.5, None, 0.1),
        ("202502", "Alpha", "Acme Mart", 5, 30, 6, False, 0.3),
        ("202502", "Alpha", "Acme Mart", 10, 50, 5, True, 0.5),
        ("202502", "Gamma", "Acme Mart", 0, 10, None, False, 0.1),
    ]


def test_aggregate(result):
    assert result.tables.aggregate.path.endswith("curated_agg")
    assert collect_sorted(result.tables.aggregate.read()) == [
        ("202501", "Bolt", "Club", "West", "Beta", 3, 0, 0, 0, None),
        ("202502", "Acme Mart", "Grocery", "East", None, 4, 10, 2.5, 100, 0.1),
        ("202502", "Acme Mart", "Grocery", "East", "Alpha", 15, 80, 80 / 15, 100, 0.8),
        ("202502", "Acme Mart", "Grocery", "East", "Gamma", 0, 10, None, 100, 0.1),
    ]


def test_dead_letters_are_json_lines_with_explicit_nulls_and_extra_columns(result):
    files = Path(result.tables.dead_letters.path).glob("run_date=20250114/*.json")
    records = {
        record["id"]: record
        for file in files
        for record in map(json.loads, file.read_bytes().splitlines())
    }
    assert {
        record_id: record["rejection_reason"] for record_id, record in records.items()
    } == {
        "e5": "missing_required,negative_values",
        "c2": "negative_values",
        "c4": "missing_required",
        "n3": "missing_required",
    }
    assert (records["n3"]["units"], records["n3"]["description"]) == (None, "Crème")
    assert [column for column in records["n3"] if column.startswith("_")] == [
        "__source_file",
        "__source",
    ]


def test_counts(result):
    # Of the 12 input rows, the 4 for product U2 each join to 2 master rows, giving 16 joined rows.
    assert result.counts == {
        **{
            ("rows_loaded", provider): row_count
            for provider, row_count in zip(PROVIDERS, (5, 4, 3))
        },
        **{("files_loaded", provider): 1 for provider in PROVIDERS},
        **{
            (name, "all"): n
            for name, n in dict(
                joined=16, dropped=7, rejected=4, curated=5, aggregated=4
            ).items()
        },
        ("curated_written", "202501"): 1,
        ("curated_written", "202502"): 4,
        ("aggregate_written", "202501"): 1,
        ("aggregate_written", "202502"): 3,
    }


def test_command_line(spark, inputs, tmp_path):
    arguments = f"--nielsen {inputs}/nielsen/*.csv --customer-master {inputs}/customer.csv --curated {tmp_path}/sales/"
    main(
        f"{arguments} --dead-letters {tmp_path}/bad --dimensions channel, --week-offset 1 --compression zstd".split()
    )
    files = sorted(data_files(tmp_path / "sales_agg"))
    assert [file.parent.name for file in files] == [
        "fiscal_week=202502",
        "fiscal_week=202503",
    ]
    assert pq.read_schema(files[0]).names[:2] == ["channel", "units"]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_empty_input_writes_nothing(spark, outputs, tmp_path, caplog):
    for feeds in (
        {},
        {
            "internal": None,
            "circana": f"{tmp_path}/none/*",
            "nielsen": make_feed(spark, "nielsen"),
        },
    ):
        result = run_weekly(spark, feeds, Masters(), outputs)
        assert set(result.counts.values()) == {0} and get_table_row_counts(result) == [
            0,
            0,
            0,
        ]
    assert "No feed has rows" in caplog.text and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("units", "written"), [("1", {"curated", "curated_agg"}), ("-1", {"dead_letters"})]
)
def test_empty_output_table_is_not_created(spark, outputs, tmp_path, units, written):
    run_weekly(
        spark,
        {"circana": make_feed(spark, "circana", {"units": units})},
        Masters(),
        outputs,
    )
    assert {path.name for path in tmp_path.iterdir()} == written


def test_partition_column_missing_from_aggregate_fails_before_any_write(
    spark, feeds, outputs, tmp_path
):
    with pytest.raises(ValueError, match="curated_agg by 'upc'"):
        run_weekly(spark, feeds, Masters(), outputs, Settings(partition_column="upc"))
    assert not list(tmp_path.iterdir())


def test_rejects_invalid_arguments(spark, feeds, outputs):
    with pytest.raises(ValueError, match="compression"):
        Settings(compression="zip")
    with pytest.raises(ValueError, match="Unknown outputs"):
        run_weekly(spark, feeds, Masters(), outputs, writes=["report"])
    with pytest.raises(ValueError, match="run id"):
        run_weekly(spark, feeds, Masters(), outputs, run_id="../up")


def test_duplicate_master_keys_fan_out_rows_unless_configured_to_fail(
    spark, feeds, outputs
):
    master_rows = [
        {"row_id": n, "customer_name": "Acme" + " " * n, "retailer_banner": f"B{n}"}
        for n in range(2)
    ]
    masters = Masters(customer=make_df(spark, "customer_master", master_rows))
    with pytest.raises(DuplicateMasterKeyError, match="Acme"):
        run_weekly(
            spark, feeds, masters, outputs, Settings(fail_on_repeated_master_keys=True)
        )
    assert run_weekly(spark, feeds, masters, outputs).counts["curated", "all"] == 4


def test_missing_units_column_deduplicates_to_last_row_and_rejects_it(spark, outputs):
    result = run_weekly(
        spark,
        {"circana": make_feed(spark, "circana", {}, {}, {}).drop("units")},
        Masters(),
        outputs,
    )
    assert collect_sorted(
        result.tables.dead_letters.read(), "row_id", "rejection_reason"
    ) == [(3, "missing_required")]


def test_dataframes_without_row_id_are_ranked_in_read_order(spark, outputs):
    feed_df = make_feed(
        spark, "circana", *({"net_sales": sales} for sales in "213")
    ).drop("row_id")
    master_df = make_df(
        spark, "upc string, brand string", [("U1", brand) for brand in "BAC"]
    )
    result = run_weekly(spark, {"circana": feed_df}, Masters(master_df), outputs)
    assert collect_sorted(result.tables.curated.read(), "net_sales", "brand") == [
        (2, "B")
    ]


def test_custom_dedupe_key_can_span_files_and_include_master_attributes(spark, outputs):
    master_rows = [
        {"row_id": n, "upc_code": "U1", "prod_brand": brand}
        for n, brand in enumerate("AAB")
    ]
    feeds = {
        provider: make_feed(spark, provider, {}) for provider in ("nielsen", "circana")
    }
    settings = replace(Settings(), dedupe_key=("fiscal_week", "upc", "brand"))
    result = run_weekly(
        spark,
        feeds,
        Masters(make_df(spark, "product_master", master_rows)),
        outputs,
        settings,
    )
    assert collect_sorted(result.tables.curated.read(), "brand", "__source") == [
        ("A", "circana"),
        ("B", "circana"),
    ]
    assert [
        result.counts["joined", "all"],
        result.counts["rows_loaded", "nielsen"],
    ] == [6, 1]


def test_append_runs_preserve_existing_files_and_clean_up_scratch_tables(
    spark, feeds, outputs, tmp_path
):
    scratch_root = Path(shared_root(spark).removeprefix("file:"))
    scratch_before = set(scratch_root.glob("scratch-*"))
    run_weekly(spark, feeds, Masters(), outputs)
    files_before = data_files(tmp_path)
    assert get_table_row_counts(run_weekly(spark, feeds, Masters(), outputs)) == [
        4,
        4,
        2,
    ]
    assert (
        files_before.items() < data_files(tmp_path).items()
        and set(scratch_root.glob("scratch-*")) <= scratch_before
    )


def test_restart_completes_partial_run_and_is_idempotent(
    spark, feeds, outputs, tmp_path
):
    assert get_table_row_counts(
        run_weekly(spark, feeds, Masters(), outputs, run_id="w2", writes=["curated"])
    ) == [2, 0, 0]
    assert get_table_row_counts(
        run_weekly(spark, feeds, Masters(), outputs, run_id="w2")
    ) == [2, 2, 1]
    files_before = data_files(tmp_path)
    run_weekly(spark, feeds, Masters(), outputs, run_id="w2", run_date=date(2030, 1, 1))
    assert data_files(tmp_path) == files_before
    assert get_table_row_counts(
        run_weekly(spark, feeds, Masters(), outputs, run_id="w")
    ) == [4, 4, 2]


def test_restart_recovers_from_partial_write(spark, feeds, outputs, tmp_path):
    run_weekly(spark, feeds, Masters(), outputs, run_id="w2")
    # Simulate a crash during commit: remove the report, the commit markers and one partition's data file.
    partition_files = data_files(tmp_path / "curated" / "fiscal_week=202503")
    for path in [
        Path(outputs.report("w2")),
        *tmp_path.glob("*/_runs/w2"),
        *partition_files,
    ]:
        path.unlink()
    assert get_table_row_counts(
        run_weekly(spark, feeds, Masters(), outputs, run_id="w2")
    ) == [2, 2, 1]
