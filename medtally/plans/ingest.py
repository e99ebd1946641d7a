"""Ingest pending workbook files from an inbox into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from medtally.layouts import sheet_names
from medtally.operators.outcomes import COMPLETED
from medtally.plans.checks import DEFAULT_OPTIONS, LoadOptions
from medtally.plans.journal import latest_entries
from medtally.plans.loads import load_reports
from medtally.plans.routing import route_files
from medtally.sources.inbox import Inbox, open_inbox
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.sources.workbooks import decode_workbooks
from medtally.tables import MANIFEST


def drain_inbox(
    inbox: str,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    outbox: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Load the pending workbooks from an inbox folder or table, and return their manifest entries.

    The inbox is never modified; the manifest tracks which files have been processed. If ``outbox``
    is given, each workbook is also copied to a completed or failed folder there.
    """
    source = open_inbox(store.spark, inbox)
    manifest_entries = ingest_files(source, store, options, retry_failed)
    if outbox is not None:
        route_files(source, store, outbox)
    return manifest_entries


def ingest_files(
    inbox: Inbox,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    retry_failed: bool = False,
    run_no: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Load the pending files in one run, and return their manifest entries.

    ``max_files`` limits the run to the oldest files and leaves the rest pending. Each file is
    decoded once. If no files are pending, none are opened and nothing is written.
    """
    pending = pending_files(inbox.listing, store, retry_failed)
    if max_files:
        pending = pending.orderBy("modified_at", "file_name").limit(max_files)
    with Staging(store.spark) as staging:
        if (files := inbox.for_decoding(staging.save(pending))) is None:
            return MANIFEST.empty(store.spark)
        rows = decode_workbooks(
            files,
            sheet_names(options.layouts),
            options.saved_results,
            folder=inbox.folder,
        )
        return load_reports(staging.save(rows), store, options, run_no)


def pending_files(
    listing: DataFrame, store: Store, retry_failed: bool = False
) -> DataFrame:
    """Return the listed files whose current delivery is unprocessed, plus failed files if ``retry_failed`` is set."""
    processed = latest_entries(store)
    if retry_failed:
        processed = processed.filter(col("status") == COMPLETED)
    return listing.join(processed, ["file_name", "delivery"], "left_anti")
