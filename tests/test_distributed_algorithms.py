"""Test the distributed operators against brute-force implementations, forcing their large-data code paths."""

import statistics
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    levenshtein,
    lit,
    spark_partition_id,
)

from salesweave.operators.graphs import (
    connected_components,
    pointer_doubling_step,
    resolve_hierarchy,
)
from salesweave.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from salesweave.operators.ordering import exact_medians, with_running_totals
from salesweave.operators.similarity import find_similar_sets
from salesweave.operators.spelling import find_fuzzy_matches, blocking_signatures
from tests.support import (
    LARGE_DATA_CONF,
    edit_distance,
    make_df,
    physical_plan,
    settings_of,
    collect_sorted,
)


@pytest.fixture
def as_if_large(spark):
    with settings_of(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed_facts(spark):
    return spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, null, id % 1000) AS key"
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed_facts):
    small_df, large_df = (
        make_df(spark, "key bigint, text string", [(1, "x" * size)])
        for size in (10, 2000)
    )
    with settings_of(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(skewed_facts, small_df, ["key"])
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(skewed_facts, large_df, ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, skewed_facts, how):
    lookup_df = make_df(
        spark,
        "key bigint, text string",
        [(None, "a"), (None, "b"), (1, "c"), (5000, "d")],
    )
    expected = collect_sorted(lookup_join(skewed_facts, lookup_df, ["key"], how))
    with settings_of(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted(lookup_join(skewed_facts, lookup_df, ["key"], how))
            == expected
        )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed_facts, as_if_large
):
    joined_df = lookup_join(
        skewed_facts, make_df(spark, "key bigint, text string", [(None, "a")]), ["key"]
    )
    partition_sizes = [
        count
        for _, count in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 24_000 / 5


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_accumulate_across_range_partitions(spark, as_if_large, within):
    rng = Random(1)
    rows = [
        (n, rng.choice(["big"] * 8 + [None, "small"]), rng.randint(0, 9))
        for n in range(3000)
    ]
    running_totals = defaultdict(lambda: (0, 0))
    expected = []
    for n, team, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        group = team if within else None
        running_totals[group] = (
            running_totals[group][0] + 1,
            running_totals[group][1] + value,
        )
        expected.append((n, *running_totals[group]))
    df = make_df(spark, "n int, team string, value int", rows)
    result_df = with_running_totals(
        df, [desc("value"), "n"], within, rank=lit(1), total=col("value")
    )
    assert collect_sorted(result_df, "n", "rank", "total") == sorted(expected)


@pytest.mark.parametrize("group_limit", [20, 1_000_000])
def test_medians_are_exact_above_and_below_group_limit(spark, group_limit):
    rng = Random(2)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(20_000)],
        "odd": [rng.random() for _ in range(5001)],
        "split": [1.0] * 500 + [9.0] * 500,
        "barely large": [float(n) for n in range(22)],
        "tiny": [1.0, 4.0],
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected = sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
    assert (
        collect_sorted(exact_medians(df.repartition(7), ["key"], "value", group_limit))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(2000, 2001)] * 2
    )
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(170)]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        expected.update(dict.fromkeys(merged := expected[a] | expected[b], merged))
    actual = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("chain", [1, 2, 4, 130])
def test_resolve_hierarchy_handles_long_chains_and_cycles(spark, chain):
    rng = Random(chain)
    parents = {0: None} | {n: n - 1 for n in range(1, chain + 1)}
    parents |= {500 + n: 500 + (n + 1) % 4 for n in range(4)} | {
        600: 601,
        601: 602,
        602: 600,
        700: 600,
        701: 700,
    }
    parents |= {1000 + n: rng.randrange(chain) for n in range(50)}
    expected = {node: [None, None, None] for node in parents}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            expected[node][:2] = path[-1], len(path) - 1
            for ancestor in path:
                expected[ancestor][2] = (expected[ancestor][2] or 0) + node + 1
    nodes_df = make_df(
        spark,
        "node int, parent int, amount bigint",
        [(n, parent, n + 1) for n, parent in parents.items()],
    )
    actual = collect_sorted(
        resolve_hierarchy(nodes_df), "node", "root", "depth", "subtree_amount"
    )
    assert actual == sorted((node, *values) for node, values in expected.items())


def test_graph_algorithms_converge_on_very_long_chains(spark):
    edges_df = spark.range(1, 5000).selectExpr("id AS a", "id - 1 AS b")
    assert collect_sorted(
        connected_components(edges_df).agg(F.count("*"), count_distinct("component"))
    ) == [(5000, 1)]
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "1L AS amount"
    )
    matches_expected = "root = 0 AND depth = node AND subtree_amount = 20000 - node"
    assert resolve_hierarchy(nodes_df).filter(matches_expected).count() == 20_000


def _add_typos(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_fuzzy_matches_equal_brute_force_across_string_lengths(spark):
    rng = Random(4)
    base_texts = [
        "".join(rng.choices("abéè商😀😁", k=size))
        for size in (0, 1, 2, 3, 8, 8, 62, 63, 64, 65, 66, 67, 120)
    ]
    probes, references = (
        {_add_typos(rng, base, rng.randint(0, 2)) for base in base_texts * 5}
        for _ in range(2)
    )
    candidates = (
        pair
        for pair in product(probes, references)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    expected = sorted(
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    )
    dfs = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (probes, references)
    )
    assert collect_sorted(find_fuzzy_matches(*dfs, 2)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1])
def test_similar_sets_match_brute_force_jaccard(
    spark, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr("salesweave.operators.similarity._OWNERS_PER_SHARE", 3)
    rng = Random(5)
    sets = {
        owner: {0, *rng.sample(range(14), rng.randint(0, 8))} for owner in range(120)
    }
    sets |= {200 + i: {1, 2, 3} for i in range(8)}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
    ]
    items_df = make_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner in sets for item in sets[owner]] * 2,
    )
    assert collect_sorted(find_similar_sets(items_df, threshold, 3)) == [
        pair for pair in expected if pair[3] >= threshold
    ]


def test_pointer_doubling_avoids_skew_from_resolved_nodes(spark, as_if_large):
    ancestor_expr = "if(id < 12000, null, if(id < 20000, 0L, id - 12000)) AS above"
    state_df = spark.range(0, 24_000, numPartitions=8)
    state_df = state_df.selectExpr(
        "id AS node",
        "1 AS amount",
        ancestor_expr,
        "id AS root",
        "0L AS depth",
        "1 AS subtree_amount",
    )
    partition_sizes = [
        count
        for _, count in collect_sorted(
            pointer_doubling_step(state_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 24_000 / 5


def test_blocking_avoids_all_pairs_comparison_for_long_common_prefix(spark):
    rng = Random(4)
    prefix = "The Amalgamated Wholesale and Retail Grocery Cooperative Society of "
    names = [prefix + "".join(rng.choices("abcdefghij", k=9)) for _ in range(200)]
    typos = [
        name[:pos] + "x" + name[pos + 1 :]
        for name in names
        for pos in [rng.randrange(len(name))]
    ]
    probe_df, reference_df = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (typos, names)
    )
    blocks = (
        blocking_signatures(probe_df, reference_df, 2).distinct().groupBy("signature")
    )
    pair_counts_df = blocks.agg(
        expr("count_if(is_probe) * count_if(NOT is_probe) AS pairs")
    )
    assert pair_counts_df.agg(F.max("pairs")).first()[0] < 200 * 200 / 10
    all_pairs_df = (
        probe_df.toDF("probe")
        .crossJoin(reference_df.toDF("known"))
        .withColumn("d", levenshtein("probe", "known"))
    )
    assert collect_sorted(
        find_fuzzy_matches(probe_df, reference_df, 2)
    ) == collect_sorted(all_pairs_df.filter("d <= 2"))
