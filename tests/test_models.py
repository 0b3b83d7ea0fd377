"""Tests for model accuracy on held-out data, data leakage and determinism."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesweave.models.categories import infer_product_category, predict_categories
from salesweave.models.forecast import backtest, demand_forecast
from salesweave.models.promo_flags import infer_promo_flag, predict_promo_probabilities
from salesweave.models.recommendations import assortment_recommendations, recommend
from salesweave.models.segments import (
    compute_category_shares,
    retailer_segments,
    segment_retailers,
    build_sparse_features,
)
from salesweave.sources.tables import read_history
from salesweave.statements import load_sql
from tests.support import (
    assert_matches_sql,
    make_df,
    records,
    run_sql,
    make_sale,
    collect_sorted,
)


def test_forecast_beats_naive_baseline(spark, medium_dir):
    result_df = demand_forecast(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("forecast_units"), load_sql("forecast_actuals"), medium_dir
    )
    actual, naive, forecast = np.array(
        collect_sorted(result_df, "actual_units", "naive_units", "forecast_units")
    ).T
    assert abs(actual - forecast).sum() < 0.85 * abs(actual - naive).sum()


def test_forecast_captures_seasonality_without_test_set_leakage(spark):
    def seasonal_units(week):
        return 100 * math.exp(0.5 * math.sin(2 * math.pi * week / 52.18))

    train_rows = [
        make_sale(week, seasonal_units(week), upc=f"U{n}")
        for week in range(104)
        for n in range(10)
    ]
    train_rows += [
        make_sale(103, seasonal_units(103)),
        make_sale(95, upc="stopped"),
        make_sale(103, 0, upc="idle"),
        make_sale(103, math.inf, upc="wild"),
    ]
    forecasts = [
        collect_sorted(
            backtest(make_df(spark, "sales_history", [*train_rows, test_row])),
            "upc",
            "week",
            "forecast_units",
        )
        for test_row in (
            make_sale(111),
            make_sale(111, 5000, promo_flag=True, category="new"),
        )
    ]
    assert forecasts[0] == forecasts[1]
    units_by_upc = defaultdict(list)
    for upc, _, units in forecasts[0]:
        units_by_upc[upc].append(units)
    assert units_by_upc["U1"] == pytest.approx(
        [seasonal_units(week) for week in range(104, 112)], rel=0.02
    )
    assert (
        units_by_upc["stopped"]
        == units_by_upc["idle"]
        == units_by_upc["wild"]
        == [0] * 8
    )


def test_promo_model_has_high_auc_on_held_out_weeks(spark, medium_dir):
    result_df = infer_promo_flag(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("promo_probability"), load_sql("promo_labels"), medium_dir
    )
    test_pdf = pd.DataFrame(
        records(result_df.where("is_test AND known_promo IS NOT NULL"))
    )
    positives = test_pdf.known_promo.sum()
    u_statistic = (
        test_pdf.promo_probability.rank()[test_pdf.known_promo].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * (len(test_pdf) - positives)) > 0.9


def test_held_out_labels_do_not_affect_promo_probabilities(spark, small_dir):
    history_df = read_history(spark, small_dir)
    columns = ("provider", "retailer", "upc", "week", "promo_probability")
    baseline_df = predict_promo_probabilities(history_df)
    is_held_out = (
        col("retail_week_start")
        >= baseline_df.where("is_test").agg(F.min("week")).first()[0]
    )
    flipped_df = history_df.withColumn(
        "promo_flag", col("promo_flag") != is_held_out
    ).repartition(3)
    assert collect_sorted(
        predict_promo_probabilities(flipped_df), *columns
    ) == collect_sorted(baseline_df, *columns)


@pytest.mark.parametrize("flag", [None, True])
def test_promo_probabilities_are_valid_with_degenerate_training_data(spark, flag):
    rows = [
        make_sale(0, 0, 0, promo_flag=flag),
        make_sale(1, math.inf),
        make_sale(20),
        make_sale(0, math.inf, upc="U2"),
    ]
    result_df = predict_promo_probabilities(make_df(spark, "sales_history", rows))
    assert all(0 < row["promo_probability"] < 1 for row in records(result_df))


def test_category_predictions_are_accurate_for_held_out_products(spark, medium_dir):
    labelled = [
        row
        for row in records(infer_product_category(spark, medium_dir))
        if row["known_category"]
    ]
    assert len(labelled) > 300 and all(0 < row["confidence"] <= 1 for row in labelled)
    assert sum(
        row["known_category"] == row["predicted_category"] for row in labelled
    ) > 0.85 * len(labelled)


def get_category_predictions(spark, *products) -> list[tuple]:
    rows = [
        dict(zip(("row_id", "upc_code", "prod_category", "description"), (n, *p)))
        for n, p in enumerate(products)
    ]
    return collect_sorted(
        predict_categories(make_df(spark, "product_master", rows)),
        "upc",
        "predicted_category",
        "confidence",
    )


def test_category_prediction_ignores_own_label_and_is_case_insensitive(spark):
    others = [
        ("b", "Soup", "süße soup"),
        ("c", "Soup", "hot soup"),
        ("d", "Tea", "hot tea"),
        ("e", "Tea", "tea"),
    ]
    variants = [
        ("Soup", "süße broth"),
        ("Tea", "SÜSSE BROTH"),
        ("Unique", "Süße Broth"),
        (None, "süße broth"),
    ]
    (prediction,) = {
        get_category_predictions(spark, ("a", *variant), *others)[0]
        for variant in variants
    }
    assert prediction[:2] == ("a", "Soup")


def test_category_prediction_is_null_only_without_other_labelled_products(spark):
    products = [
        ("a", "Soup", " "),
        (" a", None, "soup"),
        ("b", None, "?"),
        ("c", "Tea", None),
        (None, "Tea", "tea"),
    ]
    assert get_category_predictions(spark, *products) == [
        ("a", None, None),
        ("b", "Soup", 1),
    ]


def _kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:5]
    for _ in range(30):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )
    return distances.min(axis=1).sum()


def test_segmentation_is_converged_near_optimal_and_deterministic(spark, medium_dir):
    sales_pdf = run_sql(
        "SELECT retailer, category, net_sales::DOUBLE AS sales FROM sales_history",
        medium_dir,
    ).to_pandas()
    pivot_pdf = sales_pdf[sales_pdf.sales > 0].pivot_table(
        "sales", "retailer", "category", aggfunc="sum", fill_value=0
    )
    shares_pdf = pivot_pdf.div(pivot_pdf.sum(axis=1), axis=0)
    result = collect_sorted(retailer_segments(spark, medium_dir))
    retailers, totals, segments, actual_distances = map(np.array, zip(*result))
    distances = (
        (
            shares_pdf.to_numpy()[:, None]
            - shares_pdf.groupby(segments).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)

    assert list(retailers) == list(pivot_pdf.index) and totals == pytest.approx(
        pivot_pdf.sum(axis=1)
    )
    assert set(segments) == {1, 2, 3, 4, 5} and list(segments) == list(
        distances.argmin(axis=1) + 1
    )
    assert actual_distances == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert actual_distances.sum() < 1.1 * min(
        _kmeans_cost(shares_pdf.to_numpy(), seed) for seed in range(100)
    )
    assert result == collect_sorted(
        segment_retailers(read_history(spark, medium_dir).repartition(5))
    )


@pytest.mark.parametrize("mixes", [0, 1, 3, 5, 6])
def test_one_segment_per_distinct_category_mix_up_to_five(spark, mixes):
    rows = [
        make_sale(net_sales=size * weight, retailer=f"R{mix}-{size}", category=category)
        for mix in range(mixes)
        for size in (0.1, 7, 30)
        for category, weight in (("Soup", 1), ("Tea", 4**mix - 1), (None, 5))
    ]
    result_df = segment_retailers(
        make_df(
            spark,
            "sales_history",
            [*rows, make_sale(net_sales=0, category="Soup"), make_sale()],
        )
    )
    assert result_df.count() == 3 * mixes
    assert {row["segment_id"] for row in records(result_df)} == set(
        range(1, min(mixes, 5) + 1)
    )


def test_recommendations_beat_popularity_baseline_on_held_out_listings(
    spark, medium_dir
):
    history_df = read_history(spark, medium_dir)
    assortments, rng = defaultdict(list), Random(1)
    for retailer, upc in collect_sorted(
        history_df.where("units > 0").select("retailer", "upc").distinct()
    ):
        assortments[retailer].append(upc)
    held_out = {
        (name, upcs.pop(rng.randrange(len(upcs))))
        for name, upcs in assortments.items()
        if len(upcs) >= 4
    }
    train_df = history_df.join(
        make_df(spark, "retailer string, upc string", list(held_out)),
        ["retailer", "upc"],
        "left_anti",
    )
    popular_upcs = [
        upc
        for upc, _ in Counter(
            upc for upcs in assortments.values() for upc in upcs
        ).most_common()
    ]
    baseline = {
        (name, upc)
        for name in assortments
        for upc in [u for u in popular_upcs if u not in assortments[name]][:10]
    }
    assert len(
        held_out & set(collect_sorted(recommend(train_df), "retailer", "upc"))
    ) > len(held_out & baseline)


def test_recommendations_are_ranked_and_exclude_existing_listings(spark, awkward_dir):
    result = collect_sorted(
        assortment_recommendations(spark, awkward_dir),
        "retailer",
        "rank",
        "upc",
        "score",
    )
    existing_listings = set(
        collect_sorted(
            read_history(spark, awkward_dir).where("units > 0"), "retailer", "upc"
        )
    )
    assert result and existing_listings.isdisjoint(
        (retailer, upc) for retailer, _, upc, _ in result
    )
    for name in {row[0] for row in result}:
        _, ranks, products, scores = zip(*(row for row in result if row[0] == name))
        assert ranks == tuple(range(1, len(set(products)) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)


def test_recommendations_cover_every_retailer_missing_a_product(spark):
    rows = [
        make_sale(retailer="Giant", upc=f"U{n}", category="Soup", net_sales=n + 1)
        for n in range(400)
    ]
    rows += [
        make_sale(retailer="Kiosk", upc="U7"),
        make_sale(retailer="Loner", upc="own", category="Soup"),
    ]
    rows += [make_sale(retailer="Odd", upc="rare", category="Tea")]
    recommendations_df = recommend(make_df(spark, "sales_history", rows), count=1)
    assert collect_sorted(recommendations_df, "retailer", "upc", "basis") == [
        ("Giant", "own", "category_best_sellers"),
        ("Kiosk", "U399", "co_listing_retailer"),
        ("Loner", "U399", "category_best_sellers"),
        ("Odd", "U399", "best_sellers"),
    ]


def test_sparse_features_store_only_categories_sold_by_retailer(spark):
    rows = [make_sale(retailer=f"R{n}", category=f"C{n}") for n in range(2000)]
    shares_df = compute_category_shares(make_df(spark, "sales_history", rows))
    vectors = [row.features for row in build_sparse_features(shares_df, 2000).collect()]
    assert sorted((*vector.indices, *vector.values) for vector in vectors) == [
        (index, 1) for index in range(2000)
    ]
