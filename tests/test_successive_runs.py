"""Tests for reusing prepared master data across successive runs."""

import pytest

from salesweave.operators.enrich import CondensedMaster, Masters
from salesweave.plans import runs
from salesweave.plans.curation import Curator
from salesweave.plans.settings import Outputs, Settings
from salesweave.plans.weekly import run_weekly


def test_two_append_runs_prepare_each_master_once(spark, awkward_dir, monkeypatch):
    master_names, original_of = [], CondensedMaster.of
    monkeypatch.setattr(
        CondensedMaster,
        "of",
        lambda *args: master_names.append(args[1].name) or original_of(*args),
    )
    assert not runs.weekly_run_append(spark, awkward_dir).isEmpty()
    assert sorted(master_names) == ["customer", "product"]


def test_rejects_curator_with_mismatched_settings(spark, tmp_path):
    curator = Curator.prepare(spark, Masters(), Settings(week_offset=1))
    with pytest.raises(ValueError, match="other settings"):
        run_weekly(spark, {}, curator, Outputs.under(str(tmp_path)))
