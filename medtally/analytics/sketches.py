"""Approximate aggregates using mergeable sketches, which take one pass and shuffle fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from medtally.analytics.figures import get_ledger_rows

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MERGE_SALTS = 256


def dispensing_facilities(
    drug_totals: DataFrame, log_sketch_size: int = 14
) -> DataFrame:
    """Estimate the distinct count of facilities dispensing each drug per quarter, per year and overall.

    Theta sketches are built per quarter and rolled up. They are exact up to ``2 ** log_sketch_size``
    facilities; above that, the standard error is 0.8% at the default size.
    """
    quarterly_sketches = (
        get_ledger_rows(drug_totals, "consumption")
        .filter(col("total") > 0)
        # Without salting, a single task would merge all partial sketches for the most used drug.
        .withColumn("salt", spark_partition_id() % MERGE_SALTS)
        .groupBy(
            "drug_id",
            "period_year",
            expr("month % 12 DIV 3 + 1").alias("quarter"),
            "salt",
        )
        .agg(theta_sketch_agg("facility_id", log_sketch_size).alias("sketch"))
    )
    year = col("period_year").cast("string")
    period_labels = array(format_string("%s-Q%d", year, "quarter"), year, lit("all"))
    return (
        quarterly_sketches.withColumn("period_label", explode(period_labels))
        .groupBy("drug_id", "period_label")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", log_sketch_size)).alias(
                "facilities"
            )
        )
    )


def consumption_quantiles(drug_totals: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of each drug's positive totals, with a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx("total", list(QUANTILES.values()), accuracy)
    return (
        drug_totals.filter(
            "ledger = 'consumption' AND drug_id IS NOT NULL AND total > 0"
        )
        .groupBy("drug_id")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            "drug_id",
            "row_count",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
