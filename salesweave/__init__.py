"""Harmonize, curate and analyse weekly retail sales from a manufacturer's ERP and two retail panels on Spark."""

from salesweave.operators.enrich import Masters
from salesweave.plans.settings import Outputs, Settings
from salesweave.plans.weekly import RunResult, run_weekly
from salesweave.session import build_session
from salesweave.sources.folders import read_feed_files, read_master

__all__ = [
    "Masters",
    "Outputs",
    "RunResult",
    "Settings",
    "build_session",
    "read_feed_files",
    "read_master",
    "run_weekly",
]
