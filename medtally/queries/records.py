"""Queries for each pipeline stage, from raw files to resolved records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull

from medtally.layouts import (
    CENTRAL_STOCK,
    DRUG_LAYOUTS,
    FACT_LAYOUTS,
    ORDERING_POINTS,
    PATIENTS,
    STANDARD_LAYOUTS,
    sheet_names,
)
from medtally.operators import outcomes, reshape, sheets, validation
from medtally.plans.checks import read_catalog, resolve_against_store
from medtally.plans.journal import log_rejects
from medtally.queries.inputs import read_backlog, inbox_files
from medtally.sources import workbooks
from medtally.sources.staging import materialize
from medtally.sources.store import Store

_PERIOD_COLUMNS = ("period_month", "year_text")
_RECORD_COLUMNS = ("file_name", "target", "row_no", "col_no")


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the known sheets in the inbox workbooks, logging unreadable files as rejects."""
    rows = materialize(
        workbooks.decode_workbooks(
            inbox_files(spark, data_dir), sheet_names(STANDARD_LAYOUTS)
        )
    )
    unreadable_files = outcomes.rejected_files(rows.filter(isnotnull("damage")))
    log_rejects(Store.copy_of(spark, data_dir), unreadable_files)
    return workbooks.workbook_cells(rows)


def sheet_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known sheet's last row and column, and the number of data rows a load reads."""
    return sheets.sheet_extents(read_backlog(spark, data_dir), STANDARD_LAYOUTS)


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure columns of each cross-tab with their normalized headers."""
    columns = reshape.select_measure_columns(
        read_backlog(spark, data_dir), FACT_LAYOUTS
    )
    return columns.select(
        "file_name",
        "sheet_name",
        "col_no",
        "regimen_code",
        "drug_name",
        "pack_size",
        "period_month",
    )


def facility_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized code, name and county of every facility listed in an ordering sheet."""
    records = reshape.facility_records(read_backlog(spark, data_dir), [ORDERING_POINTS])
    return records.select(
        "file_name", "row_no", "mflcode", "facility_name", "county_name"
    )


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the facility-by-regimen cross-tabs into one record per cell."""
    records = reshape.unpivot(read_backlog(spark, data_dir), [PATIENTS])
    return records.select(
        "file_name",
        "row_no",
        "col_no",
        "mflcode",
        "regimen_code",
        "total_text",
        *_PERIOD_COLUMNS,
    )


def drug_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the consumption and stock cross-tabs into one record per cell."""
    records = reshape.unpivot(
        read_backlog(spark, data_dir), DRUG_LAYOUTS
    ).withColumnRenamed("target", "ledger")
    label_columns = ("mflcode", "drug_name", "pack_size")
    return records.select(
        "file_name",
        "ledger",
        "row_no",
        "col_no",
        *label_columns,
        "total_text",
        *_PERIOD_COLUMNS,
    )


def national_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the central stock sheets into one record with four measures per drug and month block."""
    records = reshape.unpivot(read_backlog(spark, data_dir), [CENTRAL_STOCK])
    block_columns = (
        "issue_text",
        "soh_text",
        "supplier_text",
        "received_text",
        "short_block",
    )
    return records.select(
        "file_name",
        "row_no",
        "col_no",
        "drug_name",
        "pack_size",
        *_PERIOD_COLUMNS,
        *block_columns,
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact record's year and first measure as integers, with any type validation error."""
    records = validation.validate_records(
        reshape.unpivot(read_backlog(spark, data_dir), FACT_LAYOUTS), FACT_LAYOUTS
    )
    return records.select(
        *_RECORD_COLUMNS,
        "period_year",
        coalesce("total", "issue_total").alias("total"),
        "reason",
    )


def drug_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug with the name and pack size that reports must use to reference it."""
    return read_catalog(Store.open(spark, data_dir))


def resolve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fact loads and return each record's dimension IDs and any rejection reason."""
    records = resolve_against_store(
        read_backlog(spark, data_dir), Store.open(spark, data_dir), FACT_LAYOUTS
    )
    return records.select(
        *_RECORD_COLUMNS, "facility_id", "regimen_id", "drug_id", "reason"
    )
