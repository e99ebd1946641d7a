"""Validate sketches against exact counts and models against a holdout month."""

import bisect
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from medtally.analytics.segments import regimen_shares
from medtally.analytics.sketches import dispensing_facilities
from medtally.audits.labels import frequent_bad_values
from medtally.queries import quality, supply
from tests.support.building import read_tables, write_tables
from tests.support.comparing import to_row_dicts, run_sql, values

DECEMBER = supply.PREDICTED_MONTH
NOVEMBER = DECEMBER.replace(month=11)


def load_series(data_dir: str, ledger: str) -> dict:
    series = defaultdict(dict)
    for row in run_sql(data_dir, "drug_figures"):
        if row[ledger] is not None:
            series[row["facility_id"], row["drug_id"]][row["month_start"]] = row[ledger]
    return series


def test_dispensing_facilities(spark, data_dir):
    exact = sorted(
        tuple(row.values()) for row in run_sql(data_dir, "dispensing_facility_counts")
    )
    assert values(supply.approx_dispensing_facilities(spark, data_dir)) == exact


def test_high_cardinality_facility_estimates_are_accurate_and_ignore_duplicates(spark):
    facts = spark.range(150_000).selectExpr(
        "id % 100000 AS facility_id",
        "1L AS drug_id",
        "2022 AS period_year",
        "IF(id < 75000, 'Mar', 'Apr') AS period_month",
        "'consumption' AS ledger",
        "1 AS total",
    )
    estimates = dict(values(dispensing_facilities(facts), "period_label", "facilities"))
    exact = {"2022-Q1": 75_000, "2022-Q2": 75_000, "2022": 100_000, "all": 100_000}
    assert estimates == pytest.approx(exact, rel=0.05)
    with_duplicates = facts.unionAll(facts.filter("facility_id < 30000")).repartition(3)
    assert (
        dict(
            values(dispensing_facilities(with_duplicates), "period_label", "facilities")
        )
        == estimates
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    totals = defaultdict(list)
    for fact in read_tables(data_dir)["drug_totals"]:
        if (
            fact["ledger"] == "consumption"
            and fact["drug_id"] is not None
            and fact["total"] > 0
        ):
            totals[fact["drug_id"]].append(fact["total"])
    result = to_row_dicts(supply.approx_consumption_quantiles(spark, data_dir))
    assert {row["drug_id"]: row["row_count"] for row in result} == {
        drug: len(group) for drug, group in totals.items()
    }
    for row in result:
        sorted_totals = sorted(totals[row["drug_id"]])
        n = row["row_count"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                row[name]
                in sorted_totals[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def assert_frequent_items_match(estimates: dict, exact: Counter) -> None:
    n = exact.total()
    assert {text for text in exact if exact[text] >= 0.01 * n} <= estimates.keys()
    assert all(
        exact[text] >= 0.005 * n and abs(count - exact[text]) <= 0.005 * n
        for text, count in estimates.items()
    )


def test_frequent_bad_values(spark, data_dir):
    exact = Counter(
        {
            row["bad_text"]: row["record_count"]
            for row in run_sql(data_dir, "bad_value_counts")
        }
    )
    assert_frequent_items_match(
        dict(values(quality.approx_frequent_bad_values(spark, data_dir))), exact
    )


def test_frequent_bad_values_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'n/a' ELSE 'x' || id END"
    records = spark.range(200_000).selectExpr(
        f"{expr} AS total_text", "CAST(NULL AS int) AS total"
    )
    exact = Counter(dict(values(records.groupBy("total_text").count())))
    assert_frequent_items_match(dict(values(frequent_bad_values(records))), exact)


def test_forecast_rows(spark, data_dir):
    expected = []
    for key, totals in load_series(data_dir, "consumption").items():
        if recent_months := [
            month for month in totals if DECEMBER.replace(month=9) <= month < DECEMBER
        ]:
            expected.append((*key, totals[max(recent_months)], totals.get(DECEMBER)))
    result = values(supply.forecast_consumption(spark, data_dir))
    assert [row[:4] for row in result] == sorted(expected)
    assert all(0 <= row[4] < math.inf for row in result)


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    rows = to_row_dicts(
        supply.forecast_consumption(spark, sample_dir).filter("actual >= 0")
    )

    def mean_abs_log_error(column: str) -> float:
        return statistics.fmean(
            abs(math.log1p(max(row[column], 0)) - math.log1p(row["actual"]))
            for row in rows
        )

    assert len(rows) > 1_000
    assert mean_abs_log_error("forecast") < 0.9 * mean_abs_log_error("last_total")


def test_stockout_rows(spark, data_dir):
    expected = [
        (*key, totals[NOVEMBER], totals[DECEMBER] <= 0 if DECEMBER in totals else None)
        for key, totals in load_series(data_dir, "stock").items()
        if totals.get(NOVEMBER, 0) > 0
    ]
    result = values(supply.predict_stockouts(spark, data_dir))
    assert [row[:4] for row in result] == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in result)


def test_stockout_risk_auc_exceeds_threshold(spark, sample_dir):
    result = values(supply.predict_stockouts(spark, sample_dir), "ran_out", "risk")
    negatives, positives = (
        sorted(risk for ran_out, risk in result if ran_out is label)
        for label in (False, True)
    )
    u_stat = (
        sum(
            bisect.bisect_left(negatives, risk) + bisect.bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    assert len(positives) >= 50
    assert u_stat / (len(negatives) * len(positives)) > 0.85


@pytest.mark.parametrize(
    ("query", "prediction"),
    [(supply.forecast_consumption, "forecast"), (supply.predict_stockouts, "risk")],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, prediction
):
    changed = []
    for fact in read_tables(odd_dir)["drug_totals"]:
        if fact["period_year"] < 2022 or (
            fact["period_year"] == 2022 and fact["period_month"].upper() != "DEC"
        ):
            changed.append(tuple(fact.values()))
        elif fact["facility_id"] != 1:
            changed.append(tuple((fact | {"total": fact["total"] % 2 * 777}).values()))
    before, after = (
        query(spark, folder)
        for folder in (odd_dir, write_tables(tmp_path, drug_totals=changed[::-1]))
    )
    assert values(before, "facility_id", "drug_id", prediction) == values(
        after, "facility_id", "drug_id", prediction
    )


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    patients = defaultdict(Counter)
    for record in run_sql(sample_dir, "patient_figures"):
        if record["month_start"].year == 2022 and record["total"] > 0:
            patients[record["facility_id"]][record["regimen_id"]] += record["total"]
    result = values(supply.segment_facilities(spark, sample_dir))
    assert [row[:2] for row in result] == sorted(
        (facility, counts.total()) for facility, counts in patients.items()
    )

    regimens = sorted(set().union(*patients.values()))
    shares = np.array(
        [
            [patients[facility][regimen] / total for regimen in regimens]
            for facility, total, _ in result
        ]
    )
    segments = np.array([segment for *_, segment in result])
    assert set(segments) == {0, 1, 2, 3}
    distances = np.stack(
        [
            ((shares - shares[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[np.arange(len(shares)), segments].sum()
        <= 0.6 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_identical_vectors_share_a_segment_with_fewer_facilities_than_clusters(
    spark, tmp_path
):
    facts = [
        (facility, regimen, 2022, "Jan", facility * regimen)
        for facility in (1, 2, 3)
        for regimen in (1, 2)
    ]
    result = supply.segment_facilities(
        spark, write_tables(tmp_path, patient_totals=facts)
    )
    assert values(result) == [(1, 3, 0), (2, 6, 0), (3, 9, 0)]


def test_high_cardinality_regimens_get_unique_feature_indices(spark):
    facts = spark.range(6_000).selectExpr(
        "id % 2 AS facility_id",
        "7 * id AS regimen_id",
        "2022 AS period_year",
        "'Jan' AS period_month",
        "1 AS total",
    )
    vectors = {
        row.facility_id: row.mix for row in regimen_shares(facts, 2022).collect()
    }
    actual = [
        (vectors[n].size, vectors[n].indices.tolist(), set(vectors[n].values))
        for n in (0, 1)
    ]
    assert actual == [(6_000, list(range(n, 6_000, 2)), {1 / 3_000}) for n in (0, 1)]


def test_models_fall_back_to_even_odds_and_last_value_without_history(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        drug_totals=[
            (1, 1, ledger, 2022, "Nov", 9) for ledger in ("consumption", "stock")
        ],
    )
    assert values(supply.predict_stockouts(spark, folder)) == [(1, 1, 9, None, 0.5)]
    assert values(supply.forecast_consumption(spark, folder)) == [
        (1, 1, 9, None, pytest.approx(9))
    ]
