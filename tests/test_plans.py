"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from medtally.layouts import CONSUMPTION
from medtally.operators.joins import skew_safe_join
from medtally.operators.reshape import unpivot
from medtally.plans.checks import resolve_against_store
from medtally.plans.loads import LoadRun
from medtally.queries import quality, records, supply
from medtally.sources.inbox import open_inbox
from medtally.sources.staging import materialize
from medtally.sources.store import Store
from medtally.tables import DRUG_TOTALS
from tests.support.small_store import (
    REPORT,
    REPORT_NAME,
    build_consumption_sheet,
    decoded,
    create_small_store,
)

SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def get_plan_text(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan_text


@pytest.mark.parametrize(
    "query",
    [
        records.resolve_records,
        quality.missing_sheets,
        quality.suggest_drug_matches,
        quality.conflicting_reports,
        quality.store_integrity_audit,
        supply.reporting_rates,
        supply.regimen_mix,
        supply.forecast_consumption,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, odd_dir, plan, query
):
    plan_text = plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapInArrow", plan_text)
    # Only the partial results of a global aggregation may be shuffled to a single partition.
    assert all(
        "keys=[], functions=[partial_" in child
        for child in re.findall(r"SinglePartition.*\n(.*)", plan_text)
    )


def test_skewed_join_key_is_split_between_aggregations_on_same_key(
    spark, configure, plan
):
    configure(SKEW_JOIN_CONFIG)
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    result_df = (
        skew_safe_join(facts_df, counts_df, ["key"], "left")
        .groupBy("key")
        .agg(F.max("id"), F.sum("count"))
    )
    result_df.collect()
    assert "skew=true" in plan(result_df)


def test_skewed_facility_code_triggers_skew_join(spark, configure, plan, tmp_path):
    configure(SKEW_JOIN_CONFIG)
    reports = {
        f"s{n}-Jan_2017.xlsx": build_consumption_sheet(
            *((f"C{n}{m}", m) for m in range(20))
        )
        for n in range(60)
    }
    reports["big-Jan_2017.xlsx"] = build_consumption_sheet(
        *(("F001", m) for m in range(3_000))
    )
    rows_df = decoded(spark, reports).repartition(8)
    result_df = (
        resolve_against_store(
            rows_df, create_small_store(spark, tmp_path), [CONSUMPTION]
        )
        .groupBy("reason")
        .count()
    )
    assert dict(result_df.collect()) == {None: 3_000, "unresolved_key": 1_200}
    assert re.search(r"skew=true.*mflcode_key", plan(result_df))


def test_unpivot_distributes_large_sheet_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows_df = decoded(
        spark,
        {
            "big-Jan_2017.xlsx": build_consumption_sheet(
                *(("F001", n) for n in range(70_000))
            )
        },
    )
    partition_stats = (
        unpivot(rows_df, [CONSUMPTION])
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("total"))
        .collect()
    )
    assert sum(total for *_, total in partition_stats) == sum(range(70_000))
    assert max(count for _, count, _ in partition_stats) < 70_000 / 4


def test_codegen_methods_stay_within_jit_size_limit(spark, odd_dir, configure, plan):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan(records.resolve_records(spark, odd_dir), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) <= 8_000


def test_sheet_name_filter_is_pushed_down(spark, odd_dir, configure, plan):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan(records.patient_records(spark, odd_dir))
    )
    assert len(pushed_filters) == 2 and all(
        "EqualTo(sheet_name,Current patients" in filters for filters in pushed_filters
    )


def test_all_crosstabs_are_read_in_two_scans(spark, odd_dir, plan):
    assert plan(records.validate_records(spark, odd_dir)).count("FileScan") == 2


def test_period_filter_prunes_partitions_and_row_groups(
    spark, odd_dir, configure, plan
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    store = Store.copy_of(spark, odd_dir)
    store.append(DRUG_TOTALS, store.read(DRUG_TOTALS))
    totals_df = store.read(DRUG_TOTALS, [202207, 202208]).select("total")
    assert set(re.findall(r"period=(\d+)", " ".join(totals_df.inputFiles()))) == {
        "202207",
        "202208",
    }
    plan_text = plan(totals_df)
    assert "EqualTo(period_year,2022)" in plan_text and "file_name" not in plan_text


def test_top_facilities_applies_group_limit_before_shuffle(spark, odd_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(supply.top_consuming_facilities(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [supply.top_consuming_facilities, supply.regimen_mix, supply.forecast_consumption],
)
def test_reused_fact_table_is_scanned_once(spark, odd_dir, plan, query):
    result_df = query(spark, odd_dir)
    result_df.collect()
    assert len(re.findall(r"FileScan parquet \[[^\]]*total#", plan(result_df))) == 1


def test_fetch_shuffles_only_requested_workbook_bytes(spark, odd_dir, configure, plan):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inbox = open_inbox(spark, f"{odd_dir}/inbox_files.parquet")
    fetched_df = inbox.fetch(materialize(inbox.listing.limit(1)))
    plan_parts = re.split(r"FileScan parquet \[[^\]]*file_bytes", plan(fetched_df))
    assert len(plan_parts) == 2
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_parts[0].rpartition("Exchange")[2]
    )


def test_load_scans_input_three_times(spark, tmp_path):
    rows_df = decoded(spark, {REPORT_NAME: REPORT})
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    run = LoadRun(
        rows_df.mapInArrow(count_scans, rows_df.schema),
        create_small_store(spark, tmp_path),
    ).execute()
    assert (run.record_outcomes().count(), scan_count.value) == (18, 3)
