"""Drug consumption rollups, outliers, rankings and regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    grouping,
    inline,
    isnotnull,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from medtally.analytics.figures import (
    SERIES_KEYS,
    as_date,
    get_monthly_consumption,
    get_monthly_facility_patients,
    get_ledger_rows,
    with_area_ids,
)
from medtally.functions.numbers import median_of_sorted, ratio
from medtally.functions.periods import year_of
from medtally.operators.joins import disable_broadcast, skew_safe_join

MONTH_COLUMNS = tuple(f"m{month_number:02d}" for month_number in range(1, 13))

_BASELINE_COLUMNS = ("median_total", "median_deviation")


def consumption_rollup(
    drug_totals: DataFrame, facilities: DataFrame, subcounties: DataFrame
) -> DataFrame:
    """Roll up each drug's monthly consumption and facility count to subcounty, county and national level."""
    national_keys = ["drug_id", "month"]
    county_keys = [*national_keys, "county_id"]
    subcounty_keys = [*county_keys, "subcounty_id"]
    # Pre-aggregate by subcounty so the grouping sets don't expand every input row once per level.
    subcounty_totals = (
        with_area_ids(get_monthly_consumption(drug_totals), facilities, subcounties)
        .groupBy(subcounty_keys)
        .agg(F.sum("consumption").alias("consumption"), count("*").alias("facilities"))
    )
    area_level = (
        when(grouping("county_id") == 1, "national")
        .when(grouping("subcounty_id") == 1, "county")
        .otherwise("subcounty")
    )
    return (
        subcounty_totals.groupingSets(
            [national_keys, county_keys, subcounty_keys], *subcounty_keys
        )
        .agg(
            area_level.alias("area_level"),
            *(F.sum(name).alias(name) for name in ("consumption", "facilities")),
        )
        .select(
            "area_level",
            "county_id",
            "subcounty_id",
            "drug_id",
            as_date(),
            "consumption",
            "facilities",
        )
    )


def consumption_outliers(
    drug_totals: DataFrame, min_observations: int = 6, mad_threshold: float = 10
) -> DataFrame:
    """Return monthly totals more than ``mad_threshold`` median absolute deviations from their series' median."""
    observations = _compute_series_baselines(drug_totals, min_observations).select(
        "*", inline("figures")
    )
    return observations.filter(_is_outlier(mad_threshold)).select(
        *SERIES_KEYS, as_date(), "total", *_BASELINE_COLUMNS
    )


def implausible_records(
    resolved: DataFrame,
    drug_totals: DataFrame,
    min_observations: int = 6,
    mad_threshold: float = 10,
) -> DataFrame:
    """Return valid consumption records that are outliers against the stored history, with their cell positions.

    Loads are first-write-wins, so data entry errors are best caught before loading.
    """
    reported = resolved.filter("reason IS NULL AND target = 'consumption'")
    reported = reported.select("file_name", "row_no", "col_no", *SERIES_KEYS, "total")
    baselines = disable_broadcast(
        _compute_series_baselines(drug_totals, min_observations).select(
            *SERIES_KEYS, *_BASELINE_COLUMNS
        )
    )
    return (
        skew_safe_join(reported, baselines, SERIES_KEYS)
        .filter(_is_outlier(mad_threshold))
        .select(*reported.columns, *_BASELINE_COLUMNS)
    )


def top_consuming_facilities(
    drug_totals: DataFrame, facilities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` facilities by consumption per drug and year, with their share of the national total."""
    group_keys = ["drug_id", "period_year"]
    yearly_totals = (
        get_monthly_consumption(drug_totals)
        .groupBy("drug_id", year_of(col("month")).alias("period_year"), "facility_id")
        .agg(F.sum("consumption").alias("consumption"))
    )
    national_totals = yearly_totals.groupBy(group_keys).agg(
        F.sum("consumption").alias("national")
    )
    # Spark applies the rank limit in every task before the shuffle, so widely used drugs don't cause skew.
    rank_no = row_number().over(
        Window.partitionBy(group_keys).orderBy(desc("consumption"), "facility_id")
    )
    top_facilities = (
        yearly_totals.withColumn("rank_no", rank_no)
        .filter(col("rank_no") <= top_n)
        .join(national_totals, group_keys)
    )
    enriched = skew_safe_join(
        top_facilities,
        facilities.select("facility_id", "facility_name"),
        ["facility_id"],
        "left",
    )
    share = ratio("consumption", "national").alias("national_share")
    return enriched.select(
        *group_keys, "rank_no", "facility_id", "facility_name", "consumption", share
    )


def yearly_consumption(
    drug_totals: DataFrame, facilities: DataFrame, drug_catalog: DataFrame
) -> DataFrame:
    """Pivot consumption by month into one labelled row per facility, drug and year. Unreported months are null."""
    month_aggs = [
        F.max(when(col("month") % 12 == offset, col("total"))).alias(name)
        for offset, name in enumerate(MONTH_COLUMNS)
    ]
    year_total = sum(coalesce(name, lit(0)).cast("bigint") for name in MONTH_COLUMNS)
    # A file split holds tens of millions of rows and about as many groups. Rebalancing bounds the rows per
    # task and co-locates the months of each series.
    pivoted = (
        get_ledger_rows(drug_totals, "consumption")
        .select(
            *SERIES_KEYS, "month", "total", F.hash(*SERIES_KEYS).alias("series_hash")
        )
        .hint("rebalance", "series_hash")
        .groupBy(*SERIES_KEYS, year_of(col("month")).alias("period_year"))
        .agg(*month_aggs)
        .withColumn("year_total", when(isnotnull(coalesce(*MONTH_COLUMNS)), year_total))
    )
    with_facility_codes = skew_safe_join(
        pivoted, facilities.select("facility_id", "mflcode"), ["facility_id"], "left"
    )
    enriched = skew_safe_join(with_facility_codes, drug_catalog, ["drug_id"], "left")
    return enriched.select(
        *SERIES_KEYS,
        "period_year",
        "mflcode",
        "drug_name",
        "pack_size",
        *MONTH_COLUMNS,
        "year_total",
    )


def fit_consumption_to_patients(
    drug_totals: DataFrame, patient_totals: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log consumption on log facility patient count for each drug."""
    consumption = get_monthly_consumption(drug_totals).filter(col("consumption") > 0)
    patient_counts = get_monthly_facility_patients(patient_totals).filter(
        col("patients") > 0
    )
    y, x = ln("consumption"), ln("patients")
    can_fit = (count("*") >= min_observations) & (F.min("patients") < F.max("patients"))
    return (
        skew_safe_join(
            consumption, disable_broadcast(patient_counts), ["facility_id", "month"]
        )
        .groupBy("drug_id")
        .agg(
            count("*").alias("observations"),
            when(can_fit, regr_slope(y, x)).alias("slope"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
        )
    )


def _compute_series_baselines(
    drug_totals: DataFrame, min_observations: int
) -> DataFrame:
    """Compute the median and median absolute deviation (MAD) of each series with enough observations.

    The observations are kept in the ``figures`` array. Medians are used because a single data entry
    error would distort a mean and variance.
    """
    abs_deviations = transform(
        "figures.total", lambda total: F.abs(total - col("median_total"))
    )
    return (
        get_monthly_consumption(drug_totals)
        .groupBy(*SERIES_KEYS)
        .agg(
            collect_list(struct("month", col("consumption").alias("total"))).alias(
                "figures"
            )
        )
        .filter(size("figures") >= min_observations)
        .withColumn("median_total", median_of_sorted(sort_array("figures.total")))
        .withColumn("distances", sort_array(abs_deviations))
        .withColumn("median_deviation", median_of_sorted(col("distances")))
    )


def _is_outlier(mad_threshold: float) -> Column:
    return F.abs(col("total") - col("median_total")) > mad_threshold * greatest(
        "median_deviation", lit(1)
    )
