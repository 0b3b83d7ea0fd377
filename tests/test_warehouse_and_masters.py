"""Test star schema surrogate keys and master data consolidation and diffs against hand-computed results."""

from salesweave import Masters, read_master
from salesweave.operators.enrich import enrich
from salesweave.operators.harmonize import harmonize
from salesweave.plans.master_upkeep import consolidate, diff_master_versions
from salesweave.plans.warehouse import DIMENSIONS, StarSchema, publish_star_schema
from tests.support import (
    assert_matches_sql,
    data_files,
    make_feed,
    make_df,
    make_sale,
    collect_sorted,
)


def test_incremental_load_assigns_higher_surrogate_keys_and_preserves_existing_files(
    spark, tmp_path
):
    star = StarSchema(spark, str(tmp_path))
    star.load(
        make_df(
            spark,
            "sales_history",
            [make_sale(upc="B"), make_sale(upc="B"), make_sale(upc="B", brand="X")],
        )
    )
    files_before = data_files(tmp_path)
    fact_table = star.load(
        make_df(
            spark,
            "sales_history",
            [make_sale(upc="A", region="West"), make_sale(upc="B")],
        )
    )
    products_df = star.dimensions[0].read()
    assert collect_sorted(products_df, "product_key", "upc", "brand") == [
        (1, "B", None),
        (2, "B", "X"),
        (3, "A", None),
    ]
    assert collect_sorted(fact_table.read(), *DIMENSIONS) == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert files_before.items() < data_files(tmp_path).items()


def test_star_schema_totals_match_sales_history(spark, awkward_dir):
    attributes = ", ".join(
        column for columns in DIMENSIONS.values() for column in columns
    )
    aggregates = "count(*) AS fact_rows, sum(units) AS units, sum(net_sales)::DOUBLE AS net_sales"
    expected_sql = f"SELECT {attributes}, {aggregates} FROM sales_history GROUP BY ALL"
    assert_matches_sql(
        publish_star_schema(spark, awkward_dir).drop(*DIMENSIONS),
        expected_sql,
        awkward_dir,
    )


def build_customer_masters(spark, *rows: tuple) -> Masters:
    """Rows are (retailer, banner, region, channel), in order."""
    return Masters(
        customer=make_df(
            spark,
            "customer_master",
            [(row_id, *row) for row_id, row in enumerate(rows)],
        )
    )


def test_feeds_fill_missing_master_attributes_without_overwriting(spark, tmp_path):
    masters = build_customer_masters(
        spark,
        ("Acme",),
        (" Acme", None, None, "Club"),
        ("Acme", None, None, "Drug"),
        ("",),
    )
    feed_df = harmonize(
        {
            "circana": make_feed(
                spark, "circana", {"banner": "Z"}, {"banner": "Y"}, {"channel": "Club"}
            )
        }
    )
    assert [
        row[2:] for row in collect_sorted(consolidate(masters, feed_df, str(tmp_path)))
    ] == [
        ("banner", "Y", "feeds", 2, 1),
        ("channel", "Club", "master", 3, 1),
        ("region", None, "none", 0, 0),
    ]
    rebuilt_masters = Masters(
        customer=read_master(spark, f"{tmp_path}/customer_master")
    )
    assert collect_sorted(enrich(feed_df, rebuilt_masters), "row_id", "banner") == [
        (1, "Z"),
        (2, "Y"),
        (3, "Y"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/customer_without_key"), "row_id"
    ) == [(3,)]


def test_master_diff_detects_changed_and_reordered_variants(spark):
    old = build_customer_masters(
        spark,
        ("Same", "A"),
        ("Acme", "A"),
        ("Acme", "B"),
        ("Gone", "A", "West"),
        (None, "A"),
    )
    new = build_customer_masters(
        spark,
        ("Acme", "B"),
        ("Acme", "A"),
        (" Same ", "A"),
        ("Same", "A"),
        ("New",),
        (" ", "B"),
    )
    feed_df = harmonize(
        {
            "circana": make_feed(
                spark,
                "circana",
                {},
                {"banner": "A", "region": "West"},
                {"retailer": None},
            )
        }
    )
    assert [
        row[1:] for row in collect_sorted(diff_master_versions(old, new, feed_df))
    ] == [
        (None, "changed", "banner", 1, 1),
        ("Acme", "changed", "", 2, 1),
        ("Gone", "removed", "banner,region", 0, 0),
        ("New", "added", "", 0, 0),
    ]
