"""Supply analytics and models over the stored facts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from medtally.analytics import (
    consumption,
    forecasting,
    patients,
    reporting,
    segments,
    sketches,
    stock,
    transfers,
)
from medtally.sources.store import read_table
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
    REGIMEN,
    SUBCOUNTY,
    Table,
)

PREDICTED_MONTH = datetime.date(2022, 12, 1)


def facility_months_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months of stock per facility and drug from the trailing three-month consumption rate."""
    return stock.facility_months_of_stock(*_read_tables(spark, data_dir, DRUG_TOTALS))


def resupply_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the packs to resupply per facility and drug so that stock covers three months of demand."""
    return stock.resupply_quantities(*_read_tables(spark, data_dir, DRUG_TOTALS))


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend transfers of surplus packs to out-of-stock facilities in the same county."""
    return transfers.stock_transfers(
        *_read_tables(spark, data_dir, DRUG_TOTALS, FACILITY, SUBCOUNTY)
    )


def national_months_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the months of national consumption covered by central, supplier and facility stock."""
    return stock.national_months_of_stock(
        *_read_tables(spark, data_dir, NATIONAL_STOCK, DRUG_TOTALS)
    )


def supply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile central stock balances and compare issued quantities with implied facility receipts."""
    return stock.supply_reconciliation(
        *_read_tables(spark, data_dir, NATIONAL_STOCK, DRUG_TOTALS)
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive stockout months per facility and drug."""
    return stock.stockout_spells(*_read_tables(spark, data_dir, DRUG_TOTALS))


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each drug's monthly consumption to subcounty, county and national level."""
    return consumption.consumption_rollup(
        *_read_tables(spark, data_dir, DRUG_TOTALS, FACILITY, SUBCOUNTY)
    )


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumption values far enough from the facility's baseline to suggest data entry errors."""
    return consumption.consumption_outliers(*_read_tables(spark, data_dir, DRUG_TOTALS))


def top_consuming_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities by consumption for each drug and year."""
    return consumption.top_consuming_facilities(
        *_read_tables(spark, data_dir, DRUG_TOTALS, FACILITY)
    )


def fit_consumption_to_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each drug's consumption against facility patient counts, for demand estimation."""
    return consumption.fit_consumption_to_patients(
        *_read_tables(spark, data_dir, DRUG_TOTALS, PATIENT_TOTALS)
    )


def regimen_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of patients across regimens by county and month."""
    return patients.regimen_mix(
        *_read_tables(spark, data_dir, PATIENT_TOTALS, FACILITY, SUBCOUNTY, REGIMEN)
    )


def patient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's patient count month over month and year over year."""
    return patients.patient_trend(*_read_tables(spark, data_dir, PATIENT_TOTALS))


def reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the facility reporting rate and the number of complete reports by county and month."""
    return reporting.reporting_rates(
        *_read_tables(spark, data_dir, PATIENT_TOTALS, DRUG_TOTALS, FACILITY, SUBCOUNTY)
    )


def approx_dispensing_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of facilities dispensing each drug per quarter, per year and overall."""
    return sketches.dispensing_facilities(*_read_tables(spark, data_dir, DRUG_TOTALS))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly consumption quantiles per drug, as plausibility thresholds for new reports."""
    return sketches.consumption_quantiles(*_read_tables(spark, data_dir, DRUG_TOTALS))


def forecast_consumption(
    spark: SparkSession, data_dir: str, month: datetime.date = PREDICTED_MONTH
) -> DataFrame:
    """Forecast consumption per facility and drug for ``month``, alongside the previous and actual values."""
    return forecasting.forecast_consumption(
        *_read_tables(spark, data_dir, DRUG_TOTALS), month
    )


def predict_stockouts(
    spark: SparkSession, data_dir: str, month: datetime.date = PREDICTED_MONTH
) -> DataFrame:
    """Predict stockout risk in ``month`` for each facility's in-stock drugs, alongside the actual outcome."""
    return forecasting.predict_stockouts(
        *_read_tables(spark, data_dir, DRUG_TOTALS), month
    )


def segment_facilities(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_MONTH.year
) -> DataFrame:
    """Cluster facilities into four segments by regimen mix, for supply planning."""
    return segments.segment_facilities(
        *_read_tables(spark, data_dir, PATIENT_TOTALS), year
    )


def _read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
