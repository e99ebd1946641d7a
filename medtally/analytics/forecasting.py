"""Forecast a month's consumption and stock-outs from earlier months.

Both models describe a series by its *level*, the mean log consumption in months when the drug was
available, and its *cover*, the log of its months of stock at that level. No data from the target month
or later leaks into the models; the target month's actuals are attached only for evaluation.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expm1,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    log1p,
    median,
    struct,
    when,
)

from medtally.analytics.figures import SERIES_KEYS, monthly_window, drug_figures
from medtally.functions.periods import month_index_of
from medtally.sources.staging import materialize

LEVEL_MONTHS = 12
ACTIVE_MONTHS = 3

_FORECAST_GROUP_KEYS = ("cover_band", "used_none", "months_ahead")


def forecast_consumption(
    drug_totals: DataFrame, month: datetime.date, min_examples: int = 30
) -> DataFrame:
    """Forecast ``month`` for every series that reported consumption in the preceding three months.

    On the log scale, the forecast is the series' level times a factor learnt for its group. Groups are
    defined by cover band, whether the last observation had no consumption, and forecast horizon. This
    captures, for example, that an out-of-stock facility dispenses nothing. Each factor is a median, since
    the aim is a low absolute log error. Groups with fewer than ``min_examples`` examples use a factor of 1.
    """
    target_month = month_index_of(month)
    series_window = monthly_window(*SERIES_KEYS)
    is_recent = col("month") >= target_month - ACTIVE_MONTHS
    cover_band = when(col("stock") <= 0, "out").otherwise(
        floor(_clamp("cover", -1.5, 1) * 2).cast("string")
    )
    history = _build_history_features(drug_totals, target_month).withColumns(
        {
            "last_total": last(
                when(is_recent, col("consumption")), ignorenulls=True
            ).over(series_window),
            "cover_band": when(isnull("stock"), "unknown").otherwise(cover_band),
            "used_none": coalesce(col("consumption") <= 0, lit(False)),
            "months_ahead": least(
                coalesce("next.month", lit(target_month)) - col("month"),
                lit(ACTIVE_MONTHS),
            ),
        }
    )
    # Round to two decimals to limit cardinality, since an exact median keeps state per distinct value.
    observed_ratio = floor(log1p("next.consumption") / col("level") * 100 + 0.5) / 100
    factors = (
        history.filter(
            (col("next.month") < target_month)
            & (col("next.consumption") >= 0)
            & (col("level") > 0)
        )
        .groupBy(*_FORECAST_GROUP_KEYS)
        .agg(when(count("*") >= min_examples, median(observed_ratio)).alias("factor"))
    )
    forecast = expm1(col("level") * coalesce("factor", lit(1.0)))
    # Safe to broadcast: there are at most 48 groups (8 bands x 2 flags x 3 horizons).
    return (
        history.filter(col("is_latest") & isnotnull("last_total"))
        .join(broadcast(factors), list(_FORECAST_GROUP_KEYS), "left")
        .select(
            *SERIES_KEYS,
            "last_total",
            col("next.consumption").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def predict_stockouts(drug_totals: DataFrame, month: datetime.date) -> DataFrame:
    """Predict the stock-out probability in ``month`` for every series that had stock in the previous month.

    The model is a logistic regression on cover and the series' historical stock-out rate.
    """
    target_month = month_index_of(month)
    features = {
        "any_cover": _clamp("cover", -2, 2),
        "spare_cover": _clamp("cover", 0, 2),
        "latest_cover": _clamp(
            coalesce(_safe_log1p("stock") - _safe_log1p("consumption"), col("cover")),
            -2,
            2,
        ),
        "share_out": col("share_out"),
    }
    stockout_label = when(col("next.month") == col("month") + 1, col("next.stock") <= 0)
    in_stock = materialize(
        _build_history_features(drug_totals, target_month)
        .withColumn(
            "share_out",
            avg((col("stock") <= 0).cast("int")).over(monthly_window(*SERIES_KEYS)),
        )
        .filter(col("stock") > 0)
        .withColumns(
            {
                "ran_out": stockout_label,
                **{name: floor(value * 10) / 10 for name, value in features.items()},
            }
        )
        .select(*SERIES_KEYS, "month", "stock", "ran_out", *features)
    )
    training_data = in_stock.filter(
        (col("month") < target_month - 1) & isnotnull("ran_out")
    )
    risk = _fit_stockout_model(training_data, list(features))
    return in_stock.filter(col("month") == target_month - 1).select(
        *SERIES_KEYS, "stock", "ran_out", risk.alias("risk")
    )


def _build_history_features(drug_totals: DataFrame, target_month: int) -> DataFrame:
    """Return the observations before ``target_month`` with their level, cover and ``next`` observation.

    ``next`` may be from ``target_month`` itself, but never later.
    """
    series_window = monthly_window(*SERIES_KEYS)
    rolling_window = series_window.rangeBetween(1 - LEVEL_MONTHS, 0)
    log_consumption = when(col("consumption") > 0, log1p("consumption"))
    in_stock_log_consumption = when(
        coalesce(col("stock") > 0, lit(True)), log_consumption
    )
    return (
        drug_figures(drug_totals)
        .filter(col("month") <= target_month)
        .withColumns(
            {
                "level": coalesce(
                    avg(in_stock_log_consumption).over(rolling_window),
                    avg(log_consumption).over(rolling_window),
                    lit(0.0),
                ),
                "next": lead(struct("month", "consumption", "stock")).over(
                    series_window
                ),
            }
        )
        .filter(col("month") < target_month)
        .withColumns(
            {
                "cover": _safe_log1p("stock") - col("level"),
                "is_latest": coalesce("next.month", lit(target_month)) == target_month,
            }
        )
    )


def _fit_stockout_model(training_data: DataFrame, feature_columns: list[str]) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression.

    Features are binned in steps of 0.1, so any training set aggregates to a weighted grid of at most
    40,000 cells. Training iterates over that grid in a fixed order, which makes it deterministic.
    """
    grid = training_data.groupBy(
        *feature_columns, col("ran_out").cast("double").alias("label")
    ).count()
    grid = grid.repartition(1).sortWithinPartitions(*feature_columns, "label").persist()
    try:
        label_counts = dict(grid.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return lit(
                (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
            )
        assembled = grid.withColumn("features", array_to_vector(array(feature_columns)))
        model = LogisticRegression(
            weightCol="count", regParam=1e-5, maxIter=50, tol=1e-5
        ).fit(assembled)
    finally:
        grid.unpersist()
    weighted_terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_columns, model.coefficients)
    )
    return 1 / (1 + exp(-sum(weighted_terms, lit(model.intercept))))


def _safe_log1p(column_name: str) -> Column:
    return when(col(column_name) < 0, 0.0).otherwise(log1p(column_name))


def _clamp(value: Column | str, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
