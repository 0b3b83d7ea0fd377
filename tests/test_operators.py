"""Unit tests for individual pipeline operators."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import expr

from salesweave.operators.dedupe import dedupe, distinct_rows
from salesweave.operators.enrich import Masters, enrich
from salesweave.operators.harmonize import harmonize, union_by_name
from salesweave.operators.metrics import (
    promotion_split,
    weekly_summary,
    with_market_share,
    with_unit_price,
)
from salesweave.operators.validate import with_rejection_reason
from salesweave.plans.curation import Curator
from tests.support import make_feed, make_df, physical_plan, records, collect_sorted


def test_union_aligns_by_name_and_casts_conflicting_types_to_string(spark):
    dfs = [
        make_df(spark, "code double, a int", [(12345678905.0, 1)]),
        make_df(spark, "b int, code string", [(2, "007")]),
    ]
    assert collect_sorted(union_by_name(dfs), "code", "a", "b") == [
        ("007", None, 2),
        ("12345678905", 1, None),
    ]


def test_harmonize_converts_typed_columns_and_keeps_unknown_columns(spark):
    schema = "WEEK_START timestamp_ntz, upc double, units float, dollar_sales decimal(9,2), promo int, `a.b` int"
    raw_df = make_df(spark, schema, [(None, 12345678905.0, math.nan, 3, 1, 7)])
    raw_df = raw_df.withColumn("WEEK_START", expr("TIMESTAMP_NTZ '2024-12-30 23:00'"))
    (row,) = records(harmonize({"circana": raw_df}))
    assert {name: value for name, value in row.items() if value is not None} == {
        "retail_week_start": date(2024, 12, 30),
        "fiscal_week": "202501",
        "upc": "12345678905",
        "net_sales": 3.0,
        "promo_flag": True,
        "a.b": 7,
        "__source": "circana",
    }


def test_canonical_column_takes_precedence_over_alias_unless_null(spark):
    raw_df = make_df(
        spark,
        "row_id int, market string, region string",
        [(1, "a", "b"), (2, "a", None), (3, "a", " ")],
    )
    assert collect_sorted(harmonize({"circana": raw_df}), "row_id", "region") == [
        (1, "b"),
        (2, "a"),
        (3, None),
    ]


def test_week_offset_applies_only_to_derived_fiscal_weeks(spark):
    raw_df = make_feed(
        spark,
        "internal",
        {"fiscal_week": " 199901"},
        {"fiscal_week": ""},
        {"retail_week_start": "TBD"},
    )
    harmonized_df = harmonize({"internal": raw_df}, week_offset=1)
    assert collect_sorted(harmonized_df, "row_id", "fiscal_week") == [
        (1, "199901"),
        (2, "202503"),
        (3, None),
    ]


def test_harmonize_avoids_shuffle_and_rejects_unknown_provider(spark):
    raw_df = make_feed(spark, "circana", {})
    assert "Exchange" not in physical_plan(harmonize({"circana": raw_df}))
    with pytest.raises(ValueError, match="Unknown provider"):
        harmonize({"corner shop": raw_df})


def test_enrich_fills_only_nulls_and_keeps_extra_master_columns(spark):
    df = make_df(
        spark,
        "id int, upc string, brand string, gtin string",
        [
            (1, "U1", None, None),
            (2, "U1", "Own", None),
            (3, "u1", None, None),
            (4, None, None, None),
        ],
    )
    master_df = make_df(
        spark,
        "row_id int, upc_code string, brand string, gtin string, note string",
        [(1, " U1\t", "Alpha ", "G", "n"), (2, "", "Nameless", None, None)],
    )
    assert collect_sorted(
        enrich(df, Masters(product=master_df)), "id", "brand", "gtin", "gtin_pm", "note"
    ) == [
        (1, "Alpha", None, "G", "n"),
        (2, "Own", None, "G", "n"),
        (3, None, None, None, None),
        (4, "Nameless", None, None, None),
    ]


def test_enrich_skips_master_when_unset_empty_or_missing_join_key(spark, caplog):
    df = make_df(spark, "upc string, retailer string", [("U1", "Acme")])
    masters = Masters(
        make_df(spark, "product_master", []),
        make_df(spark, "row_id int, area string", [(1, "East")]),
    )
    assert enrich(df, masters) is df and enrich(df, Masters()) is df
    assert "customer master has no retailer column" in caplog.text


def test_duplicate_master_keys_fan_out_only_when_enriched_values_differ(spark):
    customers = [(n, "Acme", f"B{n % 2}", f"A{n}") for n in range(500)]
    curator = Curator.prepare(
        spark, Masters(customer=make_df(spark, "customer_master", customers))
    )
    df = harmonize(
        {
            "circana": make_feed(
                spark,
                "circana",
                {"banner": "Own", "region": "East"},
                {"region": "East"},
            )
        }
    )
    assert collect_sorted(
        curator.candidates(df),
        "row_id",
        "banner",
        "row_id_cm",
        "_pairings",
        "_is_original",
    ) == [
        (1, "Own", 0, 500, True),
        (2, "B0", 0, 250, True),
        (2, "B1", 1, 250, False),
    ]


def test_dedupe_keeps_max_units_and_breaks_ties_by_first_row(spark):
    cases = [
        (1, "a", None),
        (2, "a", -5.0),
        (3, None, 1.0),
        (4, None, 1.0),
        (5, "b", -0.0),
        (6, "b", 0.0),
    ]
    df = make_df(spark, "id int, key string, units double", cases[::-1])
    assert collect_sorted(dedupe(df, ["key", "absent"], ["id"]), "id") == [
        (2,),
        (3,),
        (5,),
    ]


def test_dedupe_keeps_last_row_without_units_and_distinct_rows_without_keys(spark):
    df = make_df(
        spark, "id int, key string", [(1, "a"), (2, "a"), (2, "a"), (None, None)]
    )
    assert collect_sorted(dedupe(df, ["key"], ["id"])) == [(None, None), (2, "a")]
    assert collect_sorted(dedupe(df, ["absent"], ["id"])) == [
        (None, None),
        (1, "a"),
        (2, "a"),
    ]
    assert collect_sorted(distinct_rows(df, ["id"])) == [(None, 1), ("a", 3)]


def test_rejection_reasons(spark):
    cases = {
        ("U", 0.0, -0.0): None,
        ("U", 1.0, None): None,
        ("", 1.0, 1.0): "missing_required",
        ("U", math.nan, 1.0): "missing_required",
        ("U", 1.0, -1.0): "negative_values",
        (None, -1.0, None): "missing_required,negative_values",
    }
    df = make_df(
        spark,
        "id int, upc string, units double, net_sales double",
        [(n, *c) for n, c in enumerate(cases)],
    )
    validated_df = with_rejection_reason(df, ["upc", "units"])
    assert collect_sorted(validated_df, "id", "rejection_reason") == list(
        enumerate(cases.values())
    )
    assert all(
        "missing_required" in row["rejection_reason"]
        for row in records(with_rejection_reason(df, ["gtin"]))
    )


def test_metrics_are_noop_when_input_columns_are_missing(spark):
    df = make_df(spark, "fiscal_week string, units double", [])
    assert with_unit_price(df) is df and with_market_share(df, ["fiscal_week"]) is df


@pytest.fixture
def sales(spark):
    schema = "fiscal_week string, brand string, `store.size` string, units double, net_sales double, promo_flag boolean"
    rows = [
        ("1", "A", None, 1, 1, True),
        ("1", None, None, 3, 9, None),
        ("2", "A", "L", 0, 0, False),
    ]
    return make_df(spark, schema, rows)


def test_weekly_summary_uses_group_total_as_market_without_brand_dimension(
    sales, caplog
):
    summary_df = weekly_summary(
        sales, ["store.size", "fiscal_week", "colour", "store.size"]
    )
    assert collect_sorted(summary_df) == [
        ("1", None, 4, 10, 2.5, 10, 1),
        ("2", "L", 0, 0, None, 0, None),
    ]
    assert "colour" in caplog.text


def test_promotion_split_treats_null_flag_as_not_promoted(sales):
    assert collect_sorted(promotion_split(sales, [])) == [
        ("1", 1, 3, 1, 9, 0.1),
        ("2", 0, 0, 0, 0, None),
    ]
