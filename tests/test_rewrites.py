"""Test shuffle behavior when looking up or rewriting stored facts."""

from medtally.operators.dedupe import filter_candidate_matches
from medtally.operators.joins import fine_sieve
from medtally.tables import DRUG_TOTALS
from tests.support.comparing import values
from tests.support.small_store import create_small_store


def facts(ids_df, month_expr: str = "'Jan'"):
    return ids_df.selectExpr(
        "id AS facility_id", "2022 AS period_year", f"{month_expr} AS period_month"
    )


def test_candidate_filter_has_few_false_positives_with_a_million_keys(spark):
    reported_df = facts(spark.range(1_000_000))
    stored_df = facts(spark.range(2_000_000), "'JAN'")
    candidates_df = filter_candidate_matches(stored_df, reported_df, DRUG_TOTALS)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(facility_id < 1000000)", "count_if(facility_id >= 1000000)"
    ).first()
    assert true_positives == 1_000_000 and false_positives < 1_000


def test_prefilter_split_preserves_duplicate_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, "c")], "key bigint, label string"
    )
    candidates_df, unmatched_df = fine_sieve(
        df, spark.createDataFrame([(1,), (1,)], "key int"), ["key"]
    )
    assert (values(candidates_df, "label"), values(unmatched_df, "label")) == (
        [("a",), ("a",)],
        [("b",), ("c",)],
    )


def test_replace_partitions_writes_without_shuffle(spark, tmp_path):
    store = create_small_store(spark, tmp_path)
    store.replace_partitions(
        DRUG_TOTALS, facts(spark.range(0, 60, 1, 3), "IF(id % 2 = 0, 'Jan', 'Feb')")
    )
    written_df = store.added(DRUG_TOTALS)
    assert values(written_df, "facility_id") == [
        (facility_id,) for facility_id in range(60)
    ]
    assert len(written_df.inputFiles()) == 3 * 2


def test_task_can_write_more_partitions_than_max_open_writers(spark, tmp_path):
    store = create_small_store(spark, tmp_path)
    years_df = spark.range(0, 140, 1, 1).selectExpr(
        "id AS facility_id", "2020 + id % 70 AS period_year"
    )
    store.replace_partitions(
        DRUG_TOTALS, years_df.selectExpr("*", "'Jan' AS period_month")
    )
    assert values(store.added(DRUG_TOTALS), "facility_id") == [
        (facility_id,) for facility_id in range(140)
    ]
