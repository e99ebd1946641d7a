"""Store maintenance and publishing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medtally.analytics.gaps import (
    COMPLETED_CONSUMPTION,
    complete_consumption,
    unreported_consumption,
)
from medtally.audits.register import LISTING_HISTORY, listing_history
from medtally.layouts import CONSUMPTION, ORDERING_POINTS
from medtally.operators.reshape import facility_records
from medtally.plans.checks import LoadOptions
from medtally.plans.loads import load_reports
from medtally.plans.publishing import (
    DRUG_SERIES,
    export_consumption,
    publish_drug_series,
)
from medtally.plans.repairs import merge_facilities
from medtally.plans.summaries import refresh_summary
from medtally.plans.withdrawals import withdraw_files
from medtally.queries.inputs import read_backlog
from medtally.sources.staging import new_staging_path
from medtally.sources.store import Store
from medtally.tables import DRUG_TOTALS


def facility_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the name and county history of each facility code, with validity periods."""
    store = Store.copy_of(spark, data_dir)
    store.replace(
        LISTING_HISTORY,
        listing_history(
            facility_records(read_backlog(spark, data_dir), [ORDERING_POINTS])
        ),
    )
    return store.read(LISTING_HISTORY)


def merge_duplicate_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge facilities that share a code and count the facts reassigned or dropped for each removed duplicate."""
    return merge_facilities(Store.copy_of(spark, data_dir))


def compact_drug_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish consumption and stock as a single cleaned time series, partitioned by month."""
    store = Store.copy_of(spark, data_dir)
    publish_drug_series(store)
    return store.read(DRUG_SERIES)


def fill_consumption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish consumption with missing months imputed and aggregate unreported consumption by drug and month."""
    store = Store.copy_of(spark, data_dir)
    store.replace(COMPLETED_CONSUMPTION, complete_consumption(store.read(DRUG_TOTALS)))
    return unreported_consumption(store.read(COMPLETED_CONSUMPTION))


def withdraw_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, withdraw files with rejected records, and list their facts and any replacements."""
    store = Store.copy_of(spark, data_dir)
    rows = read_backlog(spark, data_dir)
    return withdraw_files(load_reports(rows, store).filter("rejected > 0"), rows, store)


def export_yearly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export consumption as yearly CSV files for spreadsheets, with labels and one column per month."""
    return export_consumption(
        Store.copy_of(spark, data_dir), new_staging_path(spark, "export")
    )


def refresh_county_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by county, load the backlog's consumption, and refresh the affected groups."""
    store = Store.copy_of(spark, data_dir)
    refresh_summary(store)
    load_reports(
        read_backlog(spark, data_dir),
        store,
        LoadOptions([ORDERING_POINTS, CONSUMPTION]),
    )
    return refresh_summary(store)
