"""Tests for column expressions. All malformed values in this file are synthetic."""

import math
import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit, struct

from salesweave.functions.columns import safe_divide
from salesweave.functions.packs import parse_pack
from salesweave.functions.parsing import (
    DATE_FORMATS,
    as_text,
    clean_text,
    parse_date,
    parse_flag,
    parse_number,
)
from salesweave.functions.weeks import (
    fiscal_week,
    monday_of,
    nearest_monday,
    week_number,
)
from salesweave.operators.leave_one_out import with_leave_one_out_sum
from tests.support import make_df, settings_of, collect_sorted


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return (
        df.select("position", expression.alias("result"))
        .toArrow()
        .sort_by("position")["result"]
        .to_pylist()
    )


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def test_clean_text_normalizes_whitespace_and_preserves_content(spark):
    cases = dict.fromkeys(
        ["  a \t b\n", "a\x00b", "a\xa0b", "a  b", "a b ", " a b", "a b\n", "a b"],
        "a b",
    )
    cases |= {"": None, "   ": None, "\u3000\x7f": None, None: None}
    cases |= {
        text: text for text in ("0012", "NA", "e\u0301", "a\u200bb", "x" * 100_000)
    }
    assert_expression_results(spark, clean_text("value"), cases)


def test_clean_text_replaces_only_ascii_controls_and_unicode_whitespace(spark):
    characters = [
        chr(codepoint)
        for codepoint in range(0x10000)
        if unicodedata.category(chr(codepoint)) != "Cs"
    ]
    expected = [
        "a b" if c.isspace() or c < " " or c == "\x7f" else f"a{c}b" for c in characters
    ]
    assert (
        evaluate_expression(spark, clean_text("value"), [f"a{c}b" for c in characters])
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(spark, ansi):
    cases = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "-4.5": -4.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1.E-1\t": 0.1,
        "\xa07": 7.0,
    }
    cases |= {"INF": math.inf, "-Infinity": -math.inf, "1e999": math.inf}
    cases |= dict.fromkeys(
        [
            "1,200",
            "$5",
            "NaN",
            "5d",
            "5f",
            "0x1p3",
            "1_0",
            "1 2",
            "٣",
            ".",
            "e1",
            "1e",
            "",
            None,
        ]
    )
    with settings_of(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(spark, parse_number("value"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date(spark, ansi):
    valid = [
        "2025-01-06",
        "2025-1-6 10:00",
        "2025-01-06Tnoon",
        " 01/06/2025\n",
        "1/6/2025",
    ]
    valid += ["20250106", "2025/1/06"]
    invalid = [
        "2025-02-30",
        "13/1/2025",
        "1/6/25",
        "2025",
        "2025-01",
        "2025-01-06x",
        "1/6/2025 10:00",
        "0000-01-01",
    ]
    cases = dict.fromkeys(valid, date(2025, 1, 6)) | dict.fromkeys(
        [*invalid, "TBD", "", None]
    )
    cases |= {
        "2/29/2024": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
        "12/30/2011": date(2011, 12, 30),
    }
    with settings_of(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    ):
        assert_expression_results(spark, parse_date("value"), cases)


def test_parse_date_accepts_custom_formats(spark):
    cases = dict.fromkeys(
        ["1/6/25", "06.01.2025", "6 Jan 2025", "1/6/2025 9:30"], date(2025, 1, 6)
    )
    formats = (*DATE_FORMATS, "M/d/yy", "dd.MM.yyyy", "d MMM yyyy", "M/d/yyyy H:mm")
    assert_expression_results(
        spark, parse_date("value", formats), cases | {"06x01x2025": None}
    )


def test_parse_flag(spark):
    cases = dict.fromkeys(["1", "t", "TRUE", " y\t", "Yes"], True) | {None: None}
    assert_expression_results(
        spark,
        parse_flag("value"),
        cases | dict.fromkeys(["0", "no", "maybe", "2", "", " ", "y es"], False),
    )


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "double",
            {
                12345678905.0: "12345678905",
                0.1 + 0.2: "0.30000000000000004",
                math.inf: "Infinity",
                None: None,
            },
        ),
        ("double", {math.nan: None, 1e300: "1.0E300"}),
        ("decimal(18,4)", {Decimal("12.0000"): "12", Decimal("1.5000"): "1.5000"}),
        ("boolean", {True: "true"}),
        ("date", {date(2025, 1, 6): "2025-01-06"}),
    ],
)
def test_as_text_converts_typed_values_losslessly(spark, data_type, cases):
    spark_type = make_df(spark, f"value {data_type}", []).schema[0].dataType
    assert_expression_results(spark, as_text("value", spark_type), cases, data_type)


def test_week_functions_match_iso_calendar(spark):
    days = [date(1960, 1, 1) + timedelta(days=n) for n in range(30_000)]
    weeks = struct(
        *(
            f("value").alias(f.__name__)
            for f in (fiscal_week, monday_of, nearest_monday, week_number)
        )
    )
    for day, actual in zip(days, evaluate_expression(spark, weeks, days, "date")):
        assert actual["fiscal_week"] == f"{day:%G%V}"
        assert actual["monday_of"] == day - timedelta(days=day.weekday())
        assert (
            actual["nearest_monday"].weekday() == 0
            and abs(actual["nearest_monday"] - day).days <= 3
        )
        assert actual["week_number"] == (day - date(1969, 12, 29)).days // 7


@pytest.mark.parametrize(
    ("day", "offset", "simple", "calendar"),
    [
        ("2024-12-30", 0, "202501", "202501"),
        ("2020-12-28", 1, "202101", "202101"),
        ("2024-12-30", -1, "202452", "202452"),
        ("2025-01-06", -1, "202501", "202501"),
        ("2025-12-22", 1, "202553", "202601"),
        ("2025-12-22", 2, "202601", "202602"),
        ("2021-01-04", -1, "202052", "202053"),
        ("2025-01-06", -60, "202401", "202346"),
        ("2025-01-06", 110, "202606", "202707"),
    ],
)
def test_fiscal_week_offsets(spark, day, offset, simple, calendar):
    labels = array(
        fiscal_week("value", offset), fiscal_week("value", offset, "calendar")
    )
    assert evaluate_expression(
        spark, labels, [date.fromisoformat(day), None], "date"
    ) == [[simple, calendar], [None, None]]


def test_fiscal_week_rejects_unknown_offset_mode():
    with pytest.raises(ValueError, match="offset mode"):
        fiscal_week("value", 1, "lunar")


def test_safe_divide_returns_null_for_non_positive_divisor_or_undefined_result(spark):
    assert evaluate_expression(
        spark, safe_divide("value", "value"), [2.0, 0.0, -1.0, None, math.inf], "double"
    ) == [1, *[None] * 4]


@pytest.mark.parametrize(
    "values",
    [[0.1, 9e9], [1e300, 0.001], [math.inf, 2.5], [math.inf] * 2, [None, 0.0]]
    + [[1e30, 2e10], [1.0, 1e-16], [2.0, 2.0, 0.5]],
)
def test_leave_one_out_sum_is_exact_with_large_and_infinite_values(spark, values):
    df = make_df(
        spark, "position int, value double", list(enumerate(values))
    ).withColumn("team", lit(1))
    actual = collect_sorted(
        with_leave_one_out_sum(df, ["team"], "value", "others"), "position", "others"
    )
    assert actual == [
        (i, sum(filter(None, values[:i] + values[i + 1 :]))) for i in range(len(values))
    ]


def test_parse_pack(spark):
    valid_cases = {
        "6 x 12 FL OZ": ("l", 72 * 0.0295735295625),
        "1.5lb": ("kg", 1.5 * 0.45359237),
        "0 ct": ("ct", 0),
    }
    cases = valid_cases | dict.fromkeys(
        ["bulk", ".5l", "2x", "1.5x2g", "8oz\n", "12", "", None], ("unknown", None)
    )
    actual = evaluate_expression(spark, struct(*parse_pack("value")), list(cases))
    assert [tuple(pack.values()) for pack in actual] == list(cases.values())
