"""Impute consumption for months in which a facility did not report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from medtally.analytics.figures import (
    SERIES_KEYS,
    as_date,
    monthly_window,
    get_monthly_consumption,
)
from medtally.tables import BY_MONTH_START, Table

# Use decimals so that sums are independent of row order, even for large values.
COMPLETED_CONSUMPTION = Table(
    "completed_consumption",
    {
        "facility_id": "bigint",
        "drug_id": "bigint",
        "month_start": "date",
        "consumption": "decimal(24, 12)",
        "is_estimate": "boolean",
    },
    BY_MONTH_START,
)


def complete_consumption(drug_totals: DataFrame) -> DataFrame:
    """Fill missing months between each series' first and last observation by linear interpolation."""
    current = struct("month", "consumption")
    observations = get_monthly_consumption(drug_totals).withColumn(
        "next", coalesce(lead(current).over(monthly_window(*SERIES_KEYS)), current)
    )
    months_to_next = greatest(col("next.month") - col("month"), lit(1))
    step = col("step")
    scaled_delta = (
        (col("next.consumption").cast("long") - col("consumption")) * step
    ).cast("decimal(28, 12)")
    interpolated = observations.withColumn(
        "step", explode(sequence(lit(0), months_to_next - 1))
    ).withColumns(
        {
            "month": col("month") + step,
            "consumption": col("consumption")
            + scaled_delta / months_to_next.cast("decimal(4, 0)"),
            "is_estimate": step > 0,
        }
    )
    return COMPLETED_CONSUMPTION.conform(interpolated.select("*", as_date()))


def unreported_consumption(interpolated: DataFrame) -> DataFrame:
    """Summarise reported and estimated facility counts and pack totals per drug and month."""
    return interpolated.groupBy("drug_id", "month_start").agg(
        count_if(~col("is_estimate")).alias("reported_facilities"),
        F.sum(expr("IF(is_estimate, 0, consumption)"))
        .cast("bigint")
        .alias("reported_total"),
        count_if("is_estimate").alias("estimated_facilities"),
        F.sum(expr("IF(is_estimate, consumption, 0)"))
        .cast("double")
        .alias("estimated_total"),
    )
