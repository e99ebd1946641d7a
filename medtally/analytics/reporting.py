"""Facility reporting rates and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from medtally.analytics.figures import as_date, monthly_window, filter_dated_facts
from medtally.operators.joins import skew_safe_join
from medtally.sources.staging import materialize
from medtally.tables import LEDGERS

_REPORT_TYPES = ("patient", *LEDGERS)


def reporting_rates(
    patient_totals: DataFrame,
    drug_totals: DataFrame,
    facilities: DataFrame,
    subcounties: DataFrame,
) -> DataFrame:
    """Count expected, reporting and complete (all three report types) facilities by county and month.

    A registered facility is expected from its first report through the latest month that any of them reported.
    """
    facts = drug_totals.filter(col("ledger").isin(*LEDGERS)).unionByName(
        patient_totals.withColumn("ledger", lit("patient")), allowMissingColumns=True
    )
    has_all_types = least(
        *(bool_or(col("ledger") == report_type) for report_type in _REPORT_TYPES)
    )
    reports = (
        filter_dated_facts(facts, ["facility_id"])
        .groupBy("facility_id", "month")
        .agg(has_all_types.alias("is_complete"))
        .withColumn("is_first", row_number().over(monthly_window("facility_id")) == 1)
        .join(facilities.select("facility_id", "subcounty_id"), "facility_id")
    )
    active_months = materialize(
        skew_safe_join(reports, subcounties, ["subcounty_id"], "left")
        .groupBy("county_id", "month")
        .agg(
            count_if("is_first").alias("joined"),
            count("*").alias("reported"),
            count_if("is_complete").alias("complete"),
        )
    )

    # The expected count is a running sum, so only county rows, not facility rows, are exploded by month.
    county_window = monthly_window("county_id")
    latest_month = active_months.select(F.max("month")).scalar()
    month_ranges = active_months.select(
        "*",
        F.sum("joined").over(county_window).alias("expected"),
        coalesce(lead("month").over(county_window) - 1, latest_month).alias("until"),
    )
    calendar = month_ranges.withColumn("due", explode(sequence("month", "until")))
    reported, complete = (
        expr(f"IF(due = month, {name}, 0)") for name in ("reported", "complete")
    )
    return calendar.select(
        "county_id",
        as_date("due"),
        "expected",
        reported.alias("reported"),
        complete.alias("complete"),
        (reported / col("expected")).alias("reporting_rate"),
    )
