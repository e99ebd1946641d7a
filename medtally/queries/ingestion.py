"""End-to-end ingestion queries that run all five loads and report their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    upper,
)

from medtally.audits import inbox
from medtally.operators import facilities, outcomes
from medtally.operators.joins import union_all
from medtally.plans.checks import LoadOptions, ReportCheck
from medtally.plans.ingest import drain_inbox, ingest_files
from medtally.plans.journal import log_rejects
from medtally.plans.loads import LoadRun, load_reports, retry_failed
from medtally.plans.repairs import drop_ambiguous_entries
from medtally.plans.routing import list_routed_workbooks
from medtally.queries.inputs import read_backlog
from medtally.sources.inbox import parquet_inbox
from medtally.sources.staging import new_staging_path
from medtally.sources.store import Store
from medtally.tables import (
    DRUG_TOTALS,
    INBOX_FILES,
    MANIFEST,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
    POSITION_COLUMNS,
    REJECTS,
    SUBCOUNTY,
)

_COUNT_COLUMNS = ("inserted", "skipped", "rejected")


def ingest_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every workbook in the inbox and return each file's status and counts from the manifest."""
    store = Store.copy_of(spark, data_dir)
    entries = drain_inbox(store.plain_path(INBOX_FILES), store)
    return entries.select(
        "file_name", "status", "file_error", *_COUNT_COLUMNS, "inserted_total"
    )


def ingest_formula_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox using cached formula results and count the formulas in each file."""
    store = Store.copy_of(spark, data_dir)
    entries = drain_inbox(
        store.plain_path(INBOX_FILES), store, LoadOptions(saved_results=True)
    )
    return entries.select(
        "file_name",
        "status",
        "formula_cells",
        "unsaved_formulas",
        *_COUNT_COLUMNS,
        "inserted_total",
    )


def ingest_incremental(
    spark: SparkSession, data_dir: str, first_run_at: str = "2023-07-01"
) -> DataFrame:
    """Ingest the inbox in three incremental runs and report which run processed each file.

    The first run receives the files modified before ``first_run_at``. The second and third receive all
    files, so the third has nothing left to process.
    """
    store = Store.copy_of(spark, data_dir)
    files = store.read(INBOX_FILES)
    initial_files = files.filter(
        col("modified_at") < lit(first_run_at).cast("timestamp_ntz")
    )
    for run_no, run_files in enumerate((initial_files, files, files), start=1):
        ingest_files(parquet_inbox(run_files), store, run_no=run_no)
    return store.read(MANIFEST).select("file_name", "run_no", "status", *_COUNT_COLUMNS)


def route_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, route each workbook as completed or failed, and list the routed copies and logs."""
    store = Store.copy_of(spark, data_dir)
    outbox = new_staging_path(spark, "outbox")
    drain_inbox(store.plain_path(INBOX_FILES), store, outbox=outbox)
    return list_routed_workbooks(store, outbox)


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog and report record outcomes: inserted, skipped or rejected."""
    return (
        LoadRun(read_backlog(spark, data_dir), Store.copy_of(spark, data_dir))
        .execute()
        .record_outcomes()
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after the facility and patient steps, rerun it, and aggregate the facts by target and period."""
    store = Store.copy_of(spark, data_dir)
    rows = read_backlog(spark, data_dir)
    with LoadRun(rows, store) as partial_run:
        partial_run.register_facilities()
        partial_run.store_facts(PATIENT_TOTALS)
    load_reports(rows, store)
    facts = union_all(
        [
            store.read(PATIENT_TOTALS).selectExpr("*", "'patient' AS target"),
            store.read(DRUG_TOTALS).selectExpr("*", "ledger AS target"),
            store.read(NATIONAL_STOCK).selectExpr(
                "*", "'national_stock' AS target", "issue_total AS total"
            ),
        ]
    )
    return facts.groupBy(
        "target", "period_year", upper("period_month").alias("period_month")
    ).agg(
        count("*").alias("fact_rows"),
        F.sum("total").alias("total_sum"),
        count_distinct("facility_id").alias("facilities"),
    )


def retry_failed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, drop ambiguous dimension entries, and retry the failed files."""
    store = Store.copy_of(spark, data_dir)
    rows = read_backlog(spark, data_dir)
    first_attempt = load_reports(rows, store).selectExpr(
        "file_name", "rejected AS rejected_before"
    )
    drop_ambiguous_entries(store)
    retry_results = retry_failed(rows, store).join(first_attempt, "file_name")
    return retry_results.select(
        "file_name", "rejected_before", *_COUNT_COLUMNS, "status"
    )


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every backlog record that a load would reject, with an actionable message for the sender."""
    store = Store.copy_of(spark, data_dir)
    with ReportCheck(read_backlog(spark, data_dir), store) as check:
        log_rejects(store, check.rejects())
    return (
        store.read(REJECTS)
        .filter(isnotnull("target"))
        .select(*POSITION_COLUMNS, "target", "reason", "message")
    )


def sheet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backlog sheet and its workbook would load without rejected records."""
    return outcomes.sheet_status(_build_backlog_check(spark, data_dir).workbooks())


def workbook_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backlog file would load successfully, including files with invalid names or no sheets."""
    return (
        _build_backlog_check(spark, data_dir)
        .workbooks()
        .withColumn("sheets", size("sheets"))
    )


def resolve_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the facility load and return each listing's IDs, inferred subcounty and outcome."""
    check = _build_backlog_check(spark, data_dir)
    listings = facilities.assign_subcounties(
        facilities.with_listing_outcome(check.listings), check.store.read(SUBCOUNTY)
    )
    id_columns = ("facility_id", "county_id", "subcounty_id")
    return listings.select(
        "file_name", "row_no", "mflcode", *id_columns, "outcome", "reason"
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed files, rejection rate and most common error per sender, to identify who needs support."""
    check = _build_backlog_check(spark, data_dir)
    return inbox.sender_scorecard(check.rows, check.records)


def _build_backlog_check(spark: SparkSession, data_dir: str) -> ReportCheck:
    return ReportCheck(read_backlog(spark, data_dir), Store.open(spark, data_dir))
