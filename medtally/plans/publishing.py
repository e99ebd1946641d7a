"""Publish tables and file exports derived from the facts for downstream consumers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from medtally.analytics.consumption import yearly_consumption
from medtally.analytics.figures import (
    SERIES_KEYS,
    as_date,
    drug_figures,
    has_calendar_month,
)
from medtally.functions.logic import any_of
from medtally.plans.checks import read_catalog
from medtally.plans.concurrency import run_concurrently
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.tables import BY_MONTH_START, DRUG_TOTALS, FACILITY, LEDGERS, Table

DRUG_SERIES = Table(
    "drug_series",
    {
        "facility_id": "bigint",
        "drug_id": "bigint",
        "month_start": "date",
        "consumption": "int",
        "stock": "int",
        "source_rows": "bigint",
    },
    BY_MONTH_START,
)
DRUG_QUARANTINE = Table("drug_quarantine", {**DRUG_TOTALS.columns, "fault": "string"})

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace in labels.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_drug_series(store: Store) -> None:
    """Overwrite the cleaned consumption and stock time series, and the quarantine table of invalid rows."""
    facts = store.read(DRUG_TOTALS)
    quarantine_reason = (
        when(any_of(map(isnull, SERIES_KEYS)), "null_id")
        .when(~col("ledger").isin(*LEDGERS), "unknown_ledger")
        .when(~has_calendar_month(), "unusable_period")
    )
    run_concurrently(
        store.spark,
        partial(store.replace, DRUG_SERIES, drug_figures(facts).select("*", as_date())),
        partial(
            store.replace,
            DRUG_QUARANTINE,
            facts.withColumn("fault", quarantine_reason).filter(isnotnull("fault")),
        ),
    )


def export_consumption(store: Store, folder: str) -> DataFrame:
    """Write yearly consumption cross-tabs as CSV to a new ``folder``, partitioned by year.

    Returns the exported rows.
    """
    staging = Staging(store.spark)
    catalog = staging.save(read_catalog(store))
    rows = staging.save(
        yearly_consumption(store.read(DRUG_TOTALS), store.read(FACILITY), catalog)
    )
    by_year = rows.withColumn("year", col("period_year")).hint("rebalance", "year")
    # Spreadsheets are limited to 1,048,576 rows, so split larger partitions across multiple files.
    by_year.write.partitionBy("year").options(
        maxRecordsPerFile=1_000_000, **CSV_OPTIONS
    ).csv(folder)
    return rows
