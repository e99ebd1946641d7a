"""Months of stock, resupply quantities, supply reconciliation and stock-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    ceil,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    when,
)

from medtally.analytics.figures import (
    SERIES_KEYS,
    as_date,
    monthly_window,
    drug_figures,
    lag_calendar_months,
    get_monthly_national_stock,
    with_rolling_totals,
)
from medtally.functions.numbers import ratio

RECENT_MONTHS = 3


def facility_months_of_stock(
    drug_totals: DataFrame, recent_months: int = RECENT_MONTHS
) -> DataFrame:
    """Divide each facility's stock by its mean consumption over the last ``recent_months`` calendar months."""
    rolling_window = monthly_window(*SERIES_KEYS).rangeBetween(1 - recent_months, 0)
    monthly_totals = drug_figures(drug_totals).withColumn(
        "avg_consumption", avg("consumption").over(rolling_window)
    )
    months_of_stock = ratio("stock", "avg_consumption").alias("months_of_stock")
    return monthly_totals.filter(isnotnull("stock")).select(
        *SERIES_KEYS, as_date(), "stock", "avg_consumption", months_of_stock
    )


def resupply_quantities(
    drug_totals: DataFrame,
    months_to_hold: int = 3,
    recent_months: int = 2 * RECENT_MONTHS,
) -> DataFrame:
    """Compute the packs needed to bring each series' latest stock up to ``months_to_hold`` months of demand.

    Demand is the mean consumption of the last ``recent_months`` months that ended with stock on hand,
    regardless of age. Stock-out months are excluded because their consumption does not reflect demand.
    """
    demand = when((col("stock") > 0) & (col("consumption") >= 0), col("consumption"))
    target_stock = ceil(ratio(months_to_hold * col("packs"), "months"))
    shortfall = when(
        col("months") > 0, greatest(target_stock - greatest("stock", lit(0)), lit(0))
    )
    return (
        with_rolling_totals(
            drug_figures(drug_totals).filter(isnotnull("stock")), demand, recent_months
        )
        .withColumn(
            "is_latest", lead("month").over(monthly_window(*SERIES_KEYS)).isNull()
        )
        .filter("is_latest")
        .select(
            *SERIES_KEYS,
            as_date(),
            "stock",
            ratio("packs", "months").alias("demand"),
            shortfall.alias("order_packs"),
        )
    )


def national_months_of_stock(
    national_stock: DataFrame,
    drug_totals: DataFrame,
    recent_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Compute central, supplier and facility months of stock from recent mean national consumption."""
    facility_totals = (
        drug_figures(drug_totals)
        .groupBy("drug_id", "month")
        .agg(F.sum("consumption").alias("use"), F.sum("stock").alias("stock"))
    )
    central_stock = get_monthly_national_stock(national_stock).withColumn(
        "is_central", lit(True)
    )
    rolling_window = monthly_window("drug_id").rangeBetween(1 - recent_months, 0)
    return (
        central_stock.join(facility_totals, ["drug_id", "month"], "full")
        .withColumn("avg_use", avg("use").over(rolling_window))
        .filter("is_central")
        .select(
            "drug_id",
            as_date(),
            "avg_use",
            ratio("soh_total", "avg_use").alias("central_months"),
            ratio("supplier_total", "avg_use").alias("supplier_months"),
            ratio("stock", "avg_use").alias("facility_months"),
        )
    )


def supply_reconciliation(
    national_stock: DataFrame, drug_totals: DataFrame
) -> DataFrame:
    """Return the central stock discrepancy per drug and month, along with the packs issued
    and the receipts implied by facility stock and consumption.
    """
    implied_receipt = (
        col("stock").cast("long")
        + col("consumption")
        - lag_calendar_months("stock", 1, monthly_window(*SERIES_KEYS))
    )
    receipt_totals = (
        drug_figures(drug_totals)
        .withColumn("receipt", implied_receipt)
        .groupBy("drug_id", "month")
        .agg(
            count("receipt").alias("facilities"),
            F.sum("receipt").alias("implied_receipts"),
        )
    )
    opening_stock = lag_calendar_months("soh_total", 1, monthly_window("drug_id"))
    discrepancy = (
        col("soh_total").cast("long")
        + col("issue_total")
        - col("received_total")
        - opening_stock
    )
    return (
        get_monthly_national_stock(national_stock)
        .withColumn("central_gap", discrepancy)
        .join(receipt_totals, ["drug_id", "month"], "left")
        .select(
            "drug_id",
            as_date(),
            "issue_total",
            "central_gap",
            "facilities",
            "implied_receipts",
        )
        .fillna(0, ["facilities", "implied_receipts"])
    )


def stockout_spells(drug_totals: DataFrame) -> DataFrame:
    """Find runs of consecutive stock-out months per facility and drug. A missing report ends a run."""
    series_window = monthly_window(*SERIES_KEYS)
    month = col("month")
    return (
        drug_figures(drug_totals, ["stock"])
        .withColumn(
            "is_followed", lead("month").over(series_window).eqNullSafe(month + 1)
        )
        .filter(col("stock") <= 0)
        .withColumn("spell", month - row_number().over(series_window))
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min(month).alias("first"),
            F.max(month).alias("last"),
            bool_and("is_followed").alias("restocked"),
        )
        .select(
            *SERIES_KEYS,
            as_date("first", "first_month"),
            as_date("last", "last_month"),
            (col("last") - col("first") + 1).alias("months_out"),
            "restocked",
        )
    )
