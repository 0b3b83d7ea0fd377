"""Tests that master columns needed only for dead-letter output are pruned from the main enrichment join."""

import pytest

from salesweave.operators.enrich import Masters
from salesweave.operators.joins import BROADCAST_LIMIT_SETTING
from salesweave.plans.curation import Curator
from salesweave.plans.settings import Outputs, Settings
from salesweave.plans.weekly import run_weekly
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_feed,
    make_df,
    records,
    settings_of,
    collect_sorted,
)

LONG_DESCRIPTION = "long " * 2000


@pytest.fixture
def masters(spark) -> Masters:
    schema = "row_id bigint, upc_code string, prod_brand string, gtin string, description string, shelf string"
    rows = [
        (1, "1", "A", "g1", LONG_DESCRIPTION, "top"),
        (2, "1", "B", "g2", "later", "low"),
        (3, None, "C", None, "", "x"),
    ]
    return Masters(product=make_df(spark, schema, rows))


@pytest.fixture
def feeds(spark) -> dict:
    rows = (
        {"upc": "1"},
        {"upc": "1", "retailer": "Other", "units": "-1"},
        {"upc": None},
        {"upc": "unlisted"},
    )
    return {"circana": make_feed(spark, "circana", *rows)}


def test_deferred_detail_join_matches_full_curation(spark, masters, feeds):
    lean_curator = Curator.prepare(spark, masters, lean=True)
    full_curator = Curator.prepare(spark, masters)
    deduped_df = lean_curator.winners(lean_curator.harmonize(feeds))
    assert {"description", "shelf", "gtin_pm"}.isdisjoint(deduped_df.columns)
    expected_df = full_curator.winners(full_curator.harmonize(feeds))
    assert_same_rows(
        records(lean_curator.with_details(deduped_df).select(expected_df.columns)),
        records(expected_df),
    )
    with settings_of(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert (
            lean_curator.after_dedupe[0].lookup.fits_broadcast
            and not full_curator.after_dedupe[0].lookup.fits_broadcast
        )


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_master_column_can_be_dimension_and_dead_letters_keep_all_columns(
    spark, masters, feeds, tmp_path, changes
):
    outputs = Outputs(
        curated=str(tmp_path / "sales"), dead_letters=str(tmp_path / "rejected")
    )
    with settings_of(spark, changes):
        tables = run_weekly(
            spark, feeds, masters, outputs, Settings(dimensions=("shelf",))
        ).tables
    assert set(collect_sorted(tables.aggregate.read(), "shelf")) == {("top",), (None,)}
    dead_letters = collect_sorted(
        tables.dead_letters.read(), "upc", "gtin_pm", "description", "shelf"
    )
    assert len(dead_letters) == 2 and set(dead_letters) == {
        ("1", "g1", LONG_DESCRIPTION, "top"),
        (None, None, "", "x"),
    }
