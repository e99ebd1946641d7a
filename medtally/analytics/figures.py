"""Cleaned, deduplicated monthly observations used by all analytics.

Stored facts may have null ids, invalid months or duplicate keys. An *observation* has non-null ids and a
valid calendar month, stored as ``month`` (see ``periods.month_index``), and is deduplicated by keeping the
maximum value. Duplicates are aggregated before any shuffle, so hot keys cause no downstream skew: a series
has at most 1,200 observations, which makes it safe to hold in a window or an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, upper, when

from medtally.functions.periods import (
    FIRST_YEAR,
    LAST_YEAR,
    MONTHS,
    month_index,
    month_start,
)
from medtally.operators.joins import skew_safe_join
from medtally.tables import DRUG_TOTALS, LEDGERS, NATIONAL_STOCK, PATIENT_TOTALS

SERIES_KEYS = DRUG_TOTALS.ids


def has_calendar_month() -> Column:
    """Return whether a fact has a supported year and a valid month name (case-insensitive)."""
    return col("period_year").between(FIRST_YEAR, LAST_YEAR) & upper(
        "period_month"
    ).isin(*MONTHS)


def filter_dated_facts(facts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Keep facts with non-null ``id_columns`` and a valid calendar month, and add the ``month`` index."""
    valid_facts = facts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in id_columns)
    ).filter(has_calendar_month())
    return valid_facts.withColumn(
        "month", month_index(col("period_year"), "period_month")
    )


def get_ledger_rows(drug_totals: DataFrame, *ledgers: str) -> DataFrame:
    """Return the rows of ``ledgers`` with non-null ids and a valid month, without deduplicating."""
    return filter_dated_facts(
        drug_totals.filter(col("ledger").isin(*ledgers)), SERIES_KEYS
    )


def drug_figures(drug_totals: DataFrame, ledgers: Sequence[str] = LEDGERS) -> DataFrame:
    """Return one row per facility, drug and month, with a column per ledger and a ``source_rows`` count."""
    ledger_aggs = [
        F.max(when(col("ledger") == ledger, col("total"))).alias(ledger)
        for ledger in ledgers
    ]
    grouped = get_ledger_rows(drug_totals, *ledgers).groupBy(*SERIES_KEYS, "month")
    return grouped.agg(*ledger_aggs, count("*").alias("source_rows"))


def get_monthly_consumption(drug_totals: DataFrame) -> DataFrame:
    return drug_figures(drug_totals, ["consumption"])


def patient_figures(patient_totals: DataFrame) -> DataFrame:
    """Return the deduplicated ``patients`` count per facility, regimen and month."""
    id_columns = PATIENT_TOTALS.ids
    return (
        filter_dated_facts(patient_totals, id_columns)
        .groupBy(*id_columns, "month")
        .agg(F.max("total").alias("patients"))
    )


def get_monthly_facility_patients(patient_totals: DataFrame) -> DataFrame:
    """Sum ``patients`` across regimens per facility and month."""
    return (
        patient_figures(patient_totals)
        .groupBy("facility_id", "month")
        .agg(F.sum("patients").alias("patients"))
    )


def get_monthly_national_stock(national_stock: DataFrame) -> DataFrame:
    """Return one row per drug and month, with the central store's four measures."""
    measures = (F.max(name).alias(name) for name in NATIONAL_STOCK.measures)
    return (
        filter_dated_facts(national_stock, NATIONAL_STOCK.ids)
        .groupBy("drug_id", "month")
        .agg(*measures)
    )


def with_area_ids(
    df: DataFrame, facilities: DataFrame, subcounties: DataFrame
) -> DataFrame:
    """Add the ``subcounty_id`` and ``county_id`` of each row's facility; null if either lookup has no match."""
    with_subcounty = skew_safe_join(
        df, facilities.select("facility_id", "subcounty_id"), ["facility_id"], "left"
    )
    subcounty_lookup = subcounties.select(
        "subcounty_id", "county_id", col("subcounty_id").alias("known_subcounty")
    )
    with_county = skew_safe_join(
        with_subcounty, subcounty_lookup, ["subcounty_id"], "left"
    )
    return with_county.drop("subcounty_id").withColumnRenamed(
        "known_subcounty", "subcounty_id"
    )


def monthly_window(*partition_keys: str) -> WindowSpec:
    """Return a window partitioned by ``partition_keys`` and ordered by month."""
    return Window.partitionBy(*partition_keys).orderBy("month")


def lag_calendar_months(column_name: str, months: int, window: WindowSpec) -> Column:
    """Return a column's value exactly ``months`` calendar months earlier, or null if that month is missing."""
    if months == 1:
        is_consecutive = lag("month").over(window) == col("month") - 1
        return when(is_consecutive, lag(column_name).over(window))
    return F.max(column_name).over(window.rangeBetween(-months, -months))


def with_rolling_totals(df: DataFrame, value: Column, window_size: int) -> DataFrame:
    """Add the rolling sum (``packs``) and count (``months``) of each series' last ``window_size`` non-null values.

    The window ends at the current row's month, inclusive, and has no limit on the age of earlier values.
    """
    numbered = df.withColumn(
        "_values_so_far", count(value).over(monthly_window(*SERIES_KEYS))
    )
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("_values_so_far")
        .rangeBetween(1 - window_size, 0)
    )
    rolling_columns = {
        "packs": F.sum(value).over(rolling_window),
        "months": count(value).over(rolling_window),
    }
    return numbered.withColumns(rolling_columns).drop("_values_so_far")


def as_date(month_column: str = "month", alias: str = "month_start") -> Column:
    """Convert a month index to the first day of that month."""
    return month_start(col(month_column)).alias(alias)
