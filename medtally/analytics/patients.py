"""Patient count trends and regimen mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from medtally.analytics.figures import (
    as_date,
    monthly_window,
    get_monthly_facility_patients,
    lag_calendar_months,
    patient_figures,
    with_area_ids,
)
from medtally.functions.numbers import ratio
from medtally.operators.joins import skew_safe_join


def regimen_mix(
    patient_totals: DataFrame,
    facilities: DataFrame,
    subcounties: DataFrame,
    regimens: DataFrame,
) -> DataFrame:
    """Return each regimen's patient count and share by county and month. Unknown counties form one group."""
    # Wrap the join key in a struct so that null counties match each other.
    regimen_counts = (
        with_area_ids(patient_figures(patient_totals), facilities, subcounties)
        .groupBy("county_id", "month", "regimen_id")
        .agg(F.sum("patients").alias("patients"))
        .withColumn("county_month", struct("county_id", "month"))
    )
    county_totals = regimen_counts.groupBy("county_month").agg(
        F.sum("patients").alias("all_patients")
    )
    enriched = skew_safe_join(
        skew_safe_join(regimen_counts, county_totals, ["county_month"]),
        regimens,
        ["regimen_id"],
        "left",
    )
    share = ratio("patients", "all_patients").alias("patient_share")
    return enriched.select(
        "county_id", as_date(), "regimen_id", "regimen_code", "patients", share
    )


def patient_trend(patient_totals: DataFrame) -> DataFrame:
    """Return each facility's monthly patient count with its month-over-month and year-over-year change."""
    facility_window = monthly_window("facility_id")
    patients = col("patients")
    return get_monthly_facility_patients(patient_totals).select(
        "facility_id",
        as_date(),
        patients,
        (patients - lag_calendar_months("patients", 1, facility_window)).alias(
            "month_change"
        ),
        (patients - lag_calendar_months("patients", 12, facility_window)).alias(
            "year_change"
        ),
    )
