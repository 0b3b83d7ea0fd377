"""Tests for reading provider files from directories and from a table of binary file contents."""

import csv
import gzip
import io
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesweave.operators.harmonize import harmonize
from salesweave.plans.runs import weekly_run_delivered_columns, weekly_run_from_files
from salesweave.plans.steps import scan_landing_files
from salesweave.quality.deliveries import landing_schema_drift
from salesweave.schema import CANONICAL_COLUMNS, LAYOUTS, PROVIDERS, REQUIRED_FIELDS
from salesweave.sources.folders import DIRECT_SCHEMES_SETTING, read_files, read_master
from salesweave.sources.formats import FORMATS, NULL_TOKENS
from salesweave.sources.landing import read_landed_feeds
from salesweave.sources.tables import table_path
from salesweave.statements import load_sql
from salesweave.streaming.ingest import stream_landing_ingest
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    records,
    settings_of,
    collect_sorted,
)


def to_parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def unpack(directory: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


@pytest.fixture(params=["folder", "connector", "table"])
def read(request, spark, tmp_path):
    """Return a function that reads a {file name: bytes} mapping as the circana feed."""

    def read_from_directory(files, pattern="*"):
        unpack(tmp_path, files)
        return read_files(spark, f"{tmp_path}/{pattern}")

    def read_via_connector(files, pattern="*"):
        with settings_of(spark, {DIRECT_SCHEMES_SETTING: ""}):
            return read_from_directory(files, pattern)

    def read_from_table(files, pattern="*"):
        files_df = make_df(
            spark, "file_path string, content binary", list(files.items())
        )
        return read_landed_feeds(files_df, {"circana": pattern})["circana"]

    return {
        "folder": read_from_directory,
        "connector": read_via_connector,
        "table": read_from_table,
    }[request.param]


def test_mixed_formats_and_schemas_are_aligned_by_column_name(read, caplog):
    files = {
        "a.csv": b"upc,units\n007,1\n",
        "b c+%41.CSV": b"\xef\xbb\xbfunits,brand,upc\r\n2,B,008\r\n",
        "d.Csv.GZ": gzip.compress(b"upc\n009"),
        "e.parquet": to_parquet_bytes(units=[4.5], upc=[12345678905.0]),
        "f[1].PARQUET": to_parquet_bytes(upc=[10], units=[math.nan]),
        "header only.csv": b"upc,units",
        "empty.csv": b"",
        "notes.txt": b"upc\n999\n",
    }
    rows = collect_sorted(
        harmonize({"circana": read(files)}), "__source_file", "upc", "units", "brand"
    )
    assert [(Path(path).name, *values) for path, *values in rows] == [
        ("a.csv", "007", 1, None),
        ("b c+%41.CSV", "008", 2, "B"),
        ("d.Csv.GZ", "009", None, None),
        ("e.parquet", "12345678905", 4.5, None),
        ("f[1].PARQUET", "10", None, None),
    ]
    assert (
        "Skipping 1 unsupported file(s)" in caplog.text and "notes.txt" in caplog.text
    )


def test_csv_quoting_null_tokens_blank_lines_and_short_records(read):
    content = b'\nupc,brand\n1,"a,""b""\nc\\"\n\n#N/A,"NA"\n3\n,\n5, NA\n'
    assert [
        row[1:]
        for row in collect_sorted(read({"a.csv": content}), "row_id", "upc", "brand")
    ] == [
        ("1", 'a,"b"\nc\\'),
        (None, None),
        ("3", None),
        (None, None),
        ("5", " NA"),
    ]


def test_large_files_and_fields_are_read_in_order_without_truncation(read):
    lines = [f"{n},{'x' * (3_000_000 if n == 90_000 else 20)}" for n in range(100_000)]
    feed_df = read({"a.csv": "\n".join(["upc,brand", *lines]).encode()})
    assert [
        f"{upc},{brand}"
        for _, upc, brand in collect_sorted(feed_df, "row_id", "upc", "brand")
    ] == lines


def test_reads_parquet_nanosecond_timestamps(read):
    timestamps = pa.array(
        [datetime(2025, 1, 6, 23, 30), datetime(1969, 12, 31, 23)], pa.timestamp("ns")
    )
    harmonized_df = harmonize(
        {"circana": read({"a.parquet": to_parquet_bytes(week_start=timestamps)})}
    )
    assert [
        str(day) for (day,) in collect_sorted(harmonized_df, "retail_week_start")
    ] == ["1969-12-31", "2025-01-06"]


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("*/?.csv", "1"),
        ("m/*.csv", "12"),
        ("m/[!a]*.csv", "2"),
        ("m/**/[a-c].csv", "13"),
        ("**", "123"),
        ("no/**", ""),
    ]
    + [("m/{a,b?}.csv", "12")],
)
def test_glob_patterns_select_files(read, pattern, found):
    feed_df = read(
        {"m/a.csv": b"upc\n1", "m/bb.csv": b"upc\n2", "m/deep/c.csv": b"upc\n3"},
        pattern,
    )
    assert collect_sorted(harmonize({"circana": feed_df}), "upc") == [
        (upc,) for upc in found
    ]


@pytest.mark.parametrize("name", ["broken.parquet", "broken.csv.gz"])
def test_corrupt_file_fails_job(read, name):
    with pytest.raises(Exception, match="broken"):
        # Synthetic corrupt content.
        read({name: b"not what the suffix says"}).collect()


# Synthetic malformed CSV files and their expected errors.
MALFORMED_CSV_CASES = {
    "stray comma": (b"upc,units,dollar_sales\n1,1,200,3600\n", "long_record"),
    "quote in the middle": (
        b'upc,brand,units\n1,"A,1\n' + b"2,B,1\n" * 1000,
        "open_quote",
    ),
    "quote in the last column": (b'upc,brand\n1,"A\n' + b"2,B\n" * 1000, "open_quote"),
    "quote that a later cell closes": (b'upc,brand\n1,"A\n2,B\n3,"C"\n', "open_quote"),
    "latin-1": (b"upc\n" + b"1\n" * 10_000 + b"caf\xe9\n", "bad_encoding"),
}


@pytest.mark.parametrize("case", MALFORMED_CSV_CASES)
def test_malformed_csv_error_includes_file_name(read, case):
    content, expected_error = MALFORMED_CSV_CASES[case]
    with pytest.raises(Exception, match=f"bad.csv: {expected_error}"):
        read({"bad.csv": content, "wide.csv": b"a,b,c,d,e\n1,2,3,4,5\n"}).collect()


def test_handles_irregular_headers_and_mixed_line_endings(read):
    files = {
        "a.csv": b'UPC,"store\nsize",Units,units,brand\n1,big,2,3,NA\r\n',
        "b.csv": b"upc,row_id,\n4,x,y,,\n",
    }
    columns = (
        "upc",
        "store\nsize",
        "units",
        "units_4",
        "brand",
        "delivered_row_id",
        "column_3",
    )
    assert collect_sorted(harmonize({"circana": read(files)}), *columns) == [
        ("1", "big", 2, "3", None, None, None),
        ("4", None, None, None, None, "x", "y"),
    ]


@pytest.mark.parametrize("read", ["folder", "table"], indirect=True)
def test_reads_hidden_nested_and_special_character_paths(read):
    names = ("_late.csv", ".hidden.csv", "a 10:30.csv", "_x/y/z/deep.csv")
    files = {name: b"upc\n1\n" for name in names} | {
        "m/_late.parquet": to_parquet_bytes(upc=["1"])
    }
    assert collect_sorted(read(files, "**"), "upc") == [("1",)] * 5


@pytest.mark.parametrize("read", ["connector"], indirect=True)
def test_connector_rejects_files_spark_treats_as_hidden(read):
    with pytest.raises(ValueError, match="_late.csv"):
        read({"_late.csv": b"upc\n1\n"})


def test_large_parquet_files_with_conflicting_types_are_split_by_row_group(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"n": range(20_000)}), tmp_path / "a.parquet", row_group_size=1000
    )
    unpack(tmp_path, {"b.parquet": to_parquet_bytes(n=["text"])})
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        feed_df = read_files(spark, f"{tmp_path}/*").selectExpr(
            "row_id", "n", "spark_partition_id() AS task"
        )
        rows = collect_sorted(feed_df.filter("n != 'text'"))
    assert [row[:2] for row in rows] == [
        (n + 1, str(n)) for n in range(20_000)
    ] and len({row[2] for row in rows}) > 1


def test_csv_split_across_partitions_preserves_row_order(spark, tmp_path):
    unpack(
        tmp_path,
        {
            "a.csv": "\n".join(["n", *map(str, range(20_000))]).encode(),
            "b.csv": b"m,n\n1,-1",
        },
    )
    with settings_of(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        feed_df = read_files(spark, f"{tmp_path}/*", multi_line=False)
        assert feed_df.rdd.getNumPartitions() > 10
        assert [
            int(n) for *_, n in collect_sorted(feed_df, "source_file", "row_id", "n")
        ] == [*range(20_000), -1]


def test_masters_use_existing_row_id_or_fall_back_to_file_order(spark, tmp_path):
    unpack(
        tmp_path,
        {
            "own.parquet": to_parquet_bytes(row_id=[9, 3], upc=["a", "b"]),
            "plain.csv": b"upc\nb\na\n",
        },
    )
    unpack(tmp_path, {"parts/1.csv": b"upc\nb\n", "parts/2.csv": b"upc\na\n"})
    for name in ("own.parquet", "plain.csv", "parts"):
        assert [
            upc
            for _, upc in collect_sorted(
                read_master(spark, f"{tmp_path}/{name}"), "row_id", "upc"
            )
        ] == ["b", "a"]
    assert read_master(spark, "") is None
    with pytest.raises(FileNotFoundError):
        read_master(spark, f"{tmp_path}/typo.csv")


def _to_str_or_none(value) -> str | None:
    if isinstance(value, float):
        return (
            None
            if math.isnan(value)
            else str(int(value) if value.is_integer() else value)
        )
    return None if value is None else str(value)


def decode_landed_files(data_dir: str):
    """Parse landed files without Spark, yielding (path, provider, format, header, records); format is None if skipped."""
    for file in pq.read_table(table_path(data_dir, "landing_files")).to_pylist():
        path, content, provider = (
            file["file_path"],
            file["content"],
            file["file_path"].split("/")[0],
        )
        file_format = next(
            (
                ext
                for ext in FORMATS
                if path.lower().endswith(f".{ext}") and provider in PROVIDERS
            ),
            None,
        )
        header, rows = [], []
        if file_format == "parquet":
            table = pq.read_table(io.BytesIO(content))
            header, rows = table.column_names, [
                map(_to_str_or_none, row.values()) for row in table.to_pylist()
            ]
        elif file_format:
            text = (
                gzip.decompress(content) if file_format == "csv.gz" else content
            ).decode("utf-8-sig")
            header, *lines = filter(None, csv.reader(io.StringIO(text, newline="")))
            rows = [
                [None if field in NULL_TOKENS else field for field in line]
                for line in lines
            ]
        yield path, provider, file_format, header, [
            dict(zip(header, row)) for row in rows
        ]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def over_landed_records(data_dir, tmp_path):
    """Return a SQL loader that rewrites queries to read landed file records instead of the feed tables."""
    rows = []
    for path, provider, _, _, file_records in decode_landed_files(data_dir):
        for row_id, record in enumerate(file_records, 1):
            non_null = {
                name: value for name, value in record.items() if value is not None
            }
            values = {
                name: non_null.get(name, non_null.get(LAYOUTS[provider].get(name)))
                for name in CANONICAL_COLUMNS
            }
            # Pass store_count, the only extra column a test needs, through remark, since neither is cleaned.
            values["remark"] = non_null.get("store_count")
            rows.append(
                values | {"__source": provider, "__source_file": path, "row_id": row_id}
            )
    columns = (
        *CANONICAL_COLUMNS,
        "__source",
        "__source_file",
        "arrived_at",
        "flow_type",
        "remark",
    )
    pq.write_table(
        arrow_table(f"row_id bigint, {' string, '.join(columns)} string", rows),
        tmp_path / "raw.parquet",
    )
    return lambda name: load_sql(name).replace(
        load_sql("raw_feed_rows"), f"SELECT * FROM '{tmp_path}/raw.parquet'"
    )


def test_landing_file_scan_matches_sql(spark, data_dir, over_landed_records):
    select_list = (
        "* EXCLUDE (arrived_at, flow_type, remark) RENAME (row_id AS record_no)"
    )
    expected_sql = (
        f"SELECT {select_list} FROM ({over_landed_records('harmonize_feeds')})"
    )
    assert_matches_sql(scan_landing_files(spark, data_dir), expected_sql, data_dir)


def test_directory_scan_matches_sql(spark, data_dir, over_landed_records, tmp_path):
    files = pq.read_table(table_path(data_dir, "landing_files")).to_pylist()
    unpack(tmp_path, {file["file_path"]: file["content"] for file in files})
    harmonized_df = harmonize(
        {
            provider: read_files(spark, f"{tmp_path}/{provider}/*/*")
            for provider in PROVIDERS
        }
    )
    select_list = f"{', '.join(CANONICAL_COLUMNS)}, '{tmp_path}/' || __source_file AS __source_file"
    expected_sql = (
        f"SELECT {select_list} FROM ({over_landed_records('harmonize_feeds')})"
    )
    assert_matches_sql(
        harmonized_df.select(*CANONICAL_COLUMNS, "__source_file"),
        expected_sql,
        data_dir,
    )


def test_weekly_run_from_files_matches_sql(spark, data_dir, over_landed_records):
    assert_matches_sql(
        weekly_run_from_files(spark, data_dir),
        over_landed_records("weekly_run_curated"),
        data_dir,
    )


@pytest.mark.parametrize("data_dir", ["medium_dir"], indirect=True)
def test_weekly_run_aggregates_by_extra_source_column(
    spark, data_dir, over_landed_records
):
    totals_sql = f"""
        SELECT fiscal_week, channel, remark AS store_count, brand, sum(units) AS units, sum(net_sales) AS net_sales,
               sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, channel, remark) AS bucket_total_sales
        FROM ({over_landed_records("valid_winners")}) WHERE remark != '' GROUP BY fiscal_week, channel, remark, brand"""
    result_df = weekly_run_delivered_columns(spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df,
        f"WITH totalled AS ({totals_sql}) {load_sql('price_and_share')}",
        data_dir,
    )


def test_streaming_landing_ingest_matches_sql(spark, data_dir, over_landed_records):
    assert_matches_sql(
        stream_landing_ingest(spark, data_dir),
        over_landed_records("file_outcomes"),
        data_dir,
    )


def test_schema_drift(spark, data_dir):
    expected = []
    for path, provider, file_format, header, file_records in decode_landed_files(
        data_dir
    ):
        column_mapping = LAYOUTS.get(provider, {})
        missing = sorted(
            name
            for name in column_mapping
            if name not in header and column_mapping[name] not in header
        )
        drift_report = {
            "record_count": len(file_records),
            "missing_columns": missing,
            "extra_columns": sorted(
                set(header) - {*column_mapping.values(), *CANONICAL_COLUMNS}
            ),
            "lacks_required": any(name in missing for name in REQUIRED_FIELDS),
        }
        drift_report = drift_report if file_format else dict.fromkeys(drift_report)
        expected.append(
            {"file_path": path, "format": file_format or "skipped"} | drift_report
        )
    assert_same_rows(records(landing_schema_drift(spark, data_dir)), expected)
