"""Tests for reports using hand-calculated cases and non-default settings."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col
from salesweave.analytics.prices import (
    compute_like_for_like_index,
    compute_sales_bridge,
)
from salesweave.analytics.products import assign_abc_classes
from salesweave.analytics.promotions import compute_cannibalization, find_promo_episodes
from salesweave.analytics.providers import calibrate
from salesweave.analytics.share import compute_rolling_share
from salesweave.models.elasticity import estimate_elasticities
from salesweave.sources.tables import read_history
from salesweave.statements import load_sql
from tests.support import (
    FIRST_MONDAY,
    assert_matches_sql,
    make_df,
    records,
    make_sale,
    collect_sorted,
)


@pytest.fixture
def history(spark):
    return lambda rows: make_df(spark, "sales_history", list(rows))


def get_week_start(week: int):
    return FIRST_MONDAY + timedelta(weeks=week)


def test_abc_class_b_starts_at_exactly_80_percent_preceding_share(history):
    sales = {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.05, "e": 0.05, "f": 0}
    result_df = assign_abc_classes(
        history(make_sale(upc=upc, net_sales=amount) for upc, amount in sales.items())
    )
    assert collect_sorted(result_df, "sales_rank", "upc", "abc_class") == list(
        zip(range(1, 7), sales, "AABBCC")
    )


def test_missing_week_ends_promo_episode(history):
    flags_by_week = {0: False, 1: True, 2: True, 4: True, 5: None}
    result_df = find_promo_episodes(
        history(
            make_sale(week, units=10 + week, promo_flag=flag)
            for week, flag in flags_by_week.items()
        )
    )
    assert collect_sorted(
        result_df, "start_week", "week_count", "units", "units_before", "units_after"
    ) == [
        (get_week_start(1), 2, 23, 10, None),
        (get_week_start(4), 1, 14, None, 15),
    ]


def test_price_index_tracks_price_changes_and_ignores_product_mix(history):
    # Rows are weeks, columns are products. Soup changes only in mix; the pricier tea costs 50% more in the last week.
    units = np.array([[9, 1], [1, 9], [0, 3]])
    sales = {"Soup": units * [1, 2], "Tea": units * [[1, 2], [1, 2], [1, 3]]}
    price_levels = np.ones(3)
    for _ in range(20):
        base_prices = (sales["Tea"] / price_levels[:, None]).sum(axis=0) / units.sum(
            axis=0
        )
        price_levels = sales["Tea"].sum(axis=1) / (units @ base_prices)
    rows = (
        make_sale(
            week,
            units_sold,
            sales[category][week, product],
            upc=f"{category}{product}",
            category=category,
        )
        for category in sales
        for (week, product), units_sold in np.ndenumerate(units)
    )
    actual = [
        row[2] for row in collect_sorted(compute_like_for_like_index(history(rows)))
    ]
    assert actual == pytest.approx(
        [1, 1, 1, *price_levels / price_levels[0]], rel=1e-12
    )


def test_calibration_applies_retailer_factor_to_competitor_products(history):
    rows = [
        make_sale(net_sales=10, provider="internal"),
        make_sale(net_sales=8),
        make_sale(net_sales=4, upc="rival", category="Tea"),
    ]
    assert collect_sorted(
        calibrate(history([*rows, make_sale(retailer="Bolt")]), passes=2)
    ) == [
        ("circana", "Acme", None, 8, 1, 1.25, 10),
        ("circana", "Acme", "Tea", 4, 0, 1.25, 5),
        ("circana", "Bolt", None, 1, 0, 1, 1),
    ]


def test_elasticity_controls_for_retailer_fixed_effects(history):
    retailers = {"Small": (1, [1, 2] * 8), "Large": (100, [2, 4] * 8)}
    rows = [
        make_sale(
            units=16 * size / price**2, net_sales=16 * size / price, retailer=name
        )
        for name, (size, prices) in retailers.items()
        for price in prices
    ]
    assert collect_sorted(estimate_elasticities(history(rows))) == [
        ("U1", 32, 2, pytest.approx(-2), pytest.approx(1))
    ]


def test_sales_bridge_reconciles_to_net_sales(spark, medium_dir):
    rows = records(compute_sales_bridge(read_history(spark, medium_dir)).dropna())
    assert rows
    for row in rows:
        growth = row["volume_index"] * row["mix_index"] * row["price_index"]
        assert row["net_sales"] == pytest.approx(
            (row["prior_sales"] - row["lost_sales"]) * growth + row["new_sales"]
        )


def test_cannibalization_matches_sql_with_small_tile_size(spark, awkward_dir):
    result_df = compute_cannibalization(read_history(spark, awkward_dir), tile_size=2)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, load_sql("promo_cannibalization"), awkward_dir)


def test_rolling_share_matches_sql_with_double_typed_sales(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir).withColumn(
        "net_sales", col("net_sales").cast("double")
    )
    assert_matches_sql(
        compute_rolling_share(history_df), load_sql("rolling_brand_share"), awkward_dir
    )
