"""Load monthly medicine-supply workbooks into clean tables with Apache Spark, and analyse them."""

from medtally.layouts import Layout
from medtally.plans.checks import LoadOptions, ReportCheck
from medtally.plans.ingest import drain_inbox
from medtally.plans.journal import current_rejects, latest_entries, present_states
from medtally.plans.loads import load_reports
from medtally.plans.withdrawals import withdraw_files
from medtally.session import build_session
from medtally.sources.store import Store
from medtally.streaming.workbooks import start_ingestion

__all__ = [
    "Layout",
    "LoadOptions",
    "ReportCheck",
    "Store",
    "build_session",
    "current_rejects",
    "drain_inbox",
    "latest_entries",
    "load_reports",
    "present_states",
    "start_ingestion",
    "withdraw_files",
]
