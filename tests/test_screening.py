import pytest

from salesweave.operators.joins import Lookup
from tests.support import physical_plan, collect_sorted


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS `odd.key`")


@pytest.fixture(scope="module")
def lookup(facts) -> Lookup:
    return Lookup.of(facts.filter("id < 1000").drop("id"), ["odd.key"])


@pytest.mark.parametrize(
    ("cell_bits", "most_strangers"), [(20, 5), (8, 400), (1, 19_000)]
)
def test_prefilter_has_no_false_negatives_and_bounded_false_positives(
    facts, lookup, cell_bits, most_strangers
):
    filtered_df = lookup.screen(facts, cell_bits)
    assert collect_sorted(filtered_df.filter("id < 1000")) == collect_sorted(
        facts.filter("id < 1000")
    )
    assert filtered_df.filter("id >= 1000").count() <= most_strangers


def test_prefilter_does_not_shuffle_fact_table(facts, lookup):
    plan = physical_plan(lookup.screen(facts))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_prefilter_rejects_mismatched_join_key_types(facts, lookup):
    with pytest.raises(TypeError, match="odd.key"):
        lookup.screen(facts.selectExpr("id AS `odd.key`"))
