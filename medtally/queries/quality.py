"""Data-quality reports on the inbox, the backlog and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medtally.analytics import consumption
from medtally.audits import facts, inbox, labels, register, sheets
from medtally.layouts import (
    CENTRAL_STOCK,
    CONSUMPTION,
    DRUG_LAYOUTS,
    FACILITY_FACT_LAYOUTS,
    FACT_LAYOUTS,
)
from medtally.operators.joins import union_all
from medtally.operators.lookups import DIMENSIONS, DRUGS
from medtally.operators.reshape import unpivot
from medtally.plans.checks import read_catalog, read_entries, resolve_against_store
from medtally.queries.inputs import read_backlog
from medtally.sources.staging import materialize
from medtally.sources.store import Store, collect_partition_values, read_table
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    FACT_TABLES,
    INBOX_FILES,
    PATIENT_TOTALS,
    SHEET_ROWS,
)


def inbox_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pending file's size, hash and duplicates submitted under other names."""
    return inbox.inbox_listing(read_table(spark, data_dir, INBOX_FILES))


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month and year from each backlog and inbox file name, flagging names without a period."""
    file_names = (
        read_table(spark, data_dir, table).select("file_name")
        for table in (SHEET_ROWS, INBOX_FILES)
    )
    return inbox.report_periods(union_all(file_names))


def report_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each month's reports, in days after month end."""
    return inbox.report_timeliness(read_table(spark, data_dir, INBOX_FILES))


def missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected sheets that are missing or misnamed in each workbook."""
    return sheets.missing_sheets(read_backlog(spark, data_dir))


def unread_edge_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets whose last row or column contains data that a load would skip as totals."""
    return sheets.unread_edge_data(read_backlog(spark, data_dir))


def totals_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-tab columns whose sum does not match the sheet's totals row."""
    return sheets.totals_row_check(read_backlog(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug columns that senders added or dropped between consecutive reports."""
    return sheets.header_drift(read_backlog(spark, data_dir))


def national_year_end_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find national month blocks that a load would incorrectly assign to the following year."""
    return sheets.year_end_blocks(read_backlog(spark, data_dir))


def cell_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct cell value in the backlog with its count and normalized forms."""
    return labels.cell_spellings(read_backlog(spark, data_dir))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent non-numeric values in measure cells."""
    return labels.frequent_bad_values(
        unpivot(read_backlog(spark, data_dir), FACILITY_FACT_LAYOUTS)
    )


def ambiguous_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys shared by multiple facilities, counties, regimens or drugs."""
    store = Store.open(spark, data_dir)
    return union_all(
        labels.ambiguous_keys(read_entries(store, dimension), dimension)
        for dimension in DIMENSIONS.values()
    )


def unresolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported codes and drug labels with no dimension match and count the affected records."""
    resolved = resolve_against_store(
        read_backlog(spark, data_dir), Store.open(spark, data_dir), FACT_LAYOUTS
    )
    return labels.unresolved_labels(resolved, FACT_LAYOUTS)


def suggest_drug_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog match for each misspelled drug label."""
    store = Store.open(spark, data_dir)
    layouts = (*DRUG_LAYOUTS, CENTRAL_STOCK)
    resolved = resolve_against_store(read_backlog(spark, data_dir), store, layouts)
    return labels.suggest_drug_matches(
        labels.unresolved_labels(resolved, layouts, [DRUGS]), read_catalog(store)
    )


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with conflicting values, where a load keeps the first and silently ignores the rest."""
    store = Store.open(spark, data_dir)
    resolved = resolve_against_store(
        read_backlog(spark, data_dir), store, FACILITY_FACT_LAYOUTS
    )
    reported = materialize(facts.reported_totals(resolved))
    periods = collect_partition_values(reported, DRUG_TOTALS)
    return facts.conflicting_reports(
        reported, store.read(PATIENT_TOTALS, periods), store.read(DRUG_TOTALS, periods)
    )


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backlog consumption values that pass validation but are outliers against the facility's history."""
    store = Store.open(spark, data_dir)
    resolved = resolve_against_store(
        read_backlog(spark, data_dir), store, [CONSUMPTION]
    )
    return consumption.implausible_records(resolved, store.read(DRUG_TOTALS))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fact table by year for null or orphaned IDs, invalid months, negative values and duplicate keys."""
    store = Store.open(spark, data_dir)
    dimensions = {
        name: store.read(dimension.table) for name, dimension in DIMENSIONS.items()
    }
    return union_all(
        facts.integrity_audit(store.read(table), table, dimensions)
        for table in FACT_TABLES
    )


def facility_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster register entries that refer to the same facility, based on shared codes or names."""
    return register.identity_clusters(read_table(spark, data_dir, FACILITY))
