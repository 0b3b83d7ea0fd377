from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from salesweave.llm.bk_trees import (
    BKForest,
    build_trees,
    hamming_distance,
    find_spanning_edges,
)
from salesweave.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    with_components,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import LARGE_DATA_CONF, make_df, records, settings_of, collect_sorted

LONG_TEXT = generate_text(1, 4000)
NEAR_DUPLICATES = [
    (3, LONG_TEXT),
    (2, f"{LONG_TEXT} more"),
    (4, LONG_TEXT.replace(" ", "\n ")),
    (5, "A b"),
    (6, "a\tB"),
]
ROWS = [*NEAR_DUPLICATES, (7, "a b c d"), *EDGE_CASE_ROWS]


def fingerprint(text: str | None) -> int:
    words = words_of(text, fold_case=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(ids: list, fingerprints: list[int], radius: int = 3) -> list:
    groups = []
    for row, value in enumerate(fingerprints):
        connected = [
            group
            for group in groups
            if any(
                ((value ^ fingerprints[i]) % 2**64).bit_count() <= radius for i in group
            )
        ]
        groups = [
            *(group for group in groups if group not in connected),
            {row}.union(*connected),
        ]
    component_ids = {
        row: min({ids[i] for i in group} - {None}, default=None)
        for group in groups
        for row in group
    }
    return [component_ids[row] for row in range(len(ids))]


def generate_fingerprint_chains() -> list[int]:
    """Generate fingerprint chains that flip up to 5 bits per step, plus a dense cluster varying only in the low 12 bits."""
    rng, fingerprints = Random(1), []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(30):
            fingerprints.append(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            )
    return (
        np.array(fingerprints + [rng.getrandbits(12) for _ in range(150)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def test_fingerprints_and_components_match_brute_force(spark):
    ids = [doc_id for doc_id, _ in ROWS]
    fingerprints = [fingerprint(text) for _, text in ROWS]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            brute_force_components(ids, fingerprints),
        )
    )
    assert [row[2] for row in expected[:5]] == [2, 2, 2, 5, 5]
    assert Counter(
        collect_sorted(find_near_duplicates(documents(spark, ROWS)))
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("radius", "shard_size", "changes"), [(3, 2048, {}), (2, 8, LARGE_DATA_CONF)]
)
def test_finds_connected_components_within_and_across_shards(
    spark, radius, shard_size, changes
):
    fingerprints = generate_fingerprint_chains()
    ids = Random(2).sample(range(len(fingerprints)), len(fingerprints))
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", list(zip(ids, fingerprints))
    )
    with settings_of(spark, changes):
        components_df = with_components(fingerprints_df, radius, shard_size)
        assert collect_sorted(components_df, "doc_id", "component_id") == sorted(
            zip(ids, brute_force_components(ids, fingerprints, radius))
        )


def test_bk_tree_search_finds_all_neighbours_and_visits_few_nodes():
    values = np.unique(
        [
            *generate_fingerprint_chains(),
            *np.random.default_rng(0).integers(-(2**63), 2**63, 2000),
        ]
    )
    sizes = np.array([len(values)])
    tree_ids = np.zeros(len(values), int)
    parents = build_trees(values, sizes)
    assert len(set(zip(parents, hamming_distance(values, values[parents])))) == len(
        values
    )
    forest = BKForest(values, parents, sizes)
    queries, nodes, distances = map(
        np.concatenate, zip(*forest.walk(values, tree_ids, 3))
    )
    expected_pairs = set(
        zip(*np.nonzero(hamming_distance(values[:, None], values[None, :]) <= 3))
    )
    assert (
        set(zip(queries[distances <= 3], nodes[distances <= 3])) == expected_pairs
        and len(queries) < 0.2 * len(values) ** 2
    )
    assert (
        len(find_spanning_edges(forest, values, tree_ids, 3)[0])
        < 510
        < len(expected_pairs) - len(values)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_rows = {
        (3, LONG_TEXT),
        ROWS[2],
        (6, "a\tB"),
        (9001, ""),
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert deduplicated_df.columns == docs_df.columns and Counter(
        collect_sorted(deduplicated_df, "doc_id", "text")
    ) == Counter(set(ROWS) - dropped_rows)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark, doc_id
):
    variants = (f"{LONG_TEXT} {generate_text(seed, 6)}" for seed in range(50))
    near_duplicate = next(
        text
        for text in variants
        if 1 <= (fingerprint(text) ^ fingerprint(LONG_TEXT)).bit_count() <= 3
    )
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [(doc_id, text) for text in (LONG_TEXT, near_duplicate, "a b c", "a b c")],
        )
    )
    assert sorted(
        text[: len(LONG_TEXT)] for (text,) in collect_sorted(deduplicated_df, "text")
    ) == sorted([LONG_TEXT, "a b c"])


def test_handles_empty_input(spark):
    assert not records(find_near_duplicates(documents(spark, [])))
