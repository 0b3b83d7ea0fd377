"""Test sketches, samples and name suggestions against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand
from salesweave.analytics.prices import approx_price_quantiles
from salesweave.quality.deliveries import approx_heavy_keys, find_heavy_hitters
from salesweave.quality.masters import retailer_name_suggestions
from salesweave.quality.plausibility import audit_sample, stratified_sample
from salesweave.statements import load_sql
from tests.support import edit_distance, make_df, records, run_sql, collect_sorted


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir) -> list[dict]:
    return run_sql("FROM sales_history", data_dir).to_pylist()


@pytest.fixture
def feed_rows(data_dir) -> list[dict]:
    return run_sql(load_sql("harmonize_feeds"), data_dir).to_pylist()


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir, history):
    groups = defaultdict(list)
    for row in history:
        if row["units"] > 0:
            price = float(row["net_sales"]) / row["units"]
            groups[row["category"], row["channel"], bool(row["promo_flag"])].append(
                price
            )
    actual = collect_sorted(approx_price_quantiles(spark, data_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*key, len(prices)) for key, prices in groups.items()
    )
    for row in actual:
        prices, count = sorted(groups[row[:3]]), row[3]
        assert list(row[4:]) == sorted(row[4:])
        for estimate, quantile in zip(row[4:], (0.05, 0.25, 0.5, 0.75, 0.95)):
            ranks = range(
                bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def assert_heavy_hitter_estimates(result_df, rows: list[dict]) -> None:
    totals = Counter(row["__source"] for row in rows)
    counts = Counter(
        (row["__source"], name, row[name])
        for row in rows
        for name in ("retailer", "upc")
        if row[name]
    )
    estimates = {row[:3]: row[3:] for row in collect_sorted(result_df)}
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert (
            total == totals[key[0]]
            and counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_are_within_error_bound(spark, data_dir, feed_rows):
    assert_heavy_hitter_estimates(approx_heavy_keys(spark, data_dir), feed_rows)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    upc_expr = "CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id % 251 = 1 THEN 'just light' ELSE string(id) END AS upc"
    df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "'circana' AS __source", "string(null) AS retailer", upc_expr
    )
    assert_heavy_hitter_estimates(find_heavy_hitters(df), records(df))


def test_audit_sample_covers_every_stratum_with_correct_weights(
    spark, data_dir, history
):
    sample = records(audit_sample(spark, data_dir))
    common_columns = [name for name in sample[0] if name in history[0]]
    sampled, population = (
        Counter(tuple(row[name] for name in common_columns) for row in rows)
        for rows in (sample, history)
    )
    stratum_sizes, sample_sizes = (
        Counter((row["provider"], row["fiscal_week"]) for row in rows)
        for rows in (history, sample)
    )
    assert sampled <= population and sample_sizes == {
        stratum: min(size, 25) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        stratum = row["provider"], row["fiscal_week"]
        assert (row["stratum_rows"], row["weight"]) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )

    error = sum(row["weight"] * float(row["net_sales"]) for row in sample) - float(
        sum(r["net_sales"] for r in history)
    )
    assert (
        abs(error)
        <= 5 * run_sql(load_sql("sample_standard_error"), data_dir)[0][0].as_py()
    )


def test_stratified_sample_is_unbiased_for_duplicates_and_independent_of_partitioning(
    spark,
):
    values = [None] * 30 + [-1] * 3 + list(range(27))
    df = make_df(
        spark,
        "stratum int, value int",
        [(stratum, value) for stratum in range(1000) for value in values],
    )
    sample = collect_sorted(stratified_sample(df, ["stratum"], 10))
    assert sample == collect_sorted(
        stratified_sample(df.orderBy(rand(1)).repartition(5), ["stratum"], 10)
    )
    value_counts = Counter(row[1] for row in sample)
    assert value_counts[None] == pytest.approx(5000, abs=200) and value_counts[
        -1
    ] == pytest.approx(500, abs=90)


def test_retailer_name_suggestions_match_brute_force(spark, data_dir, feed_rows):
    known_names = set(
        run_sql(load_sql("clean_customers"), data_dir)["retailer"].to_pylist()
    ) - {None}
    expected = []
    for retailer, count in Counter(row["retailer"] for row in feed_rows).items():
        if retailer is not None and retailer not in known_names:
            candidates = (
                name
                for name in known_names
                if abs(len(name.lower()) - len(retailer.lower())) <= 2
            )
            matches = [
                (dist, name)
                for name in candidates
                if (dist := edit_distance(name.lower(), retailer.lower())) <= 2
            ]
            distance, suggestion = min(matches, default=(None, None))
            expected.append((retailer, count, suggestion, distance, len(matches)))
    assert collect_sorted(retailer_name_suggestions(spark, data_dir)) == sorted(
        expected
    )
