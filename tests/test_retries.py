"""Test which rows a retry sorts and shuffles. All reports and facts are synthetic."""

from collections import Counter

import pytest

from medtally.layouts import CONSUMPTION
from medtally.operators import dedupe
from medtally.plans import checks
from medtally.plans.checks import LoadOptions
from medtally.plans.loads import load_reports, retry_failed
from medtally.sources.staging import Staging
from medtally.tables import DRUG_TOTALS, FACILITY, FACT_TABLES
from tests.support.comparing import values
from tests.support.small_store import (
    build_consumption_sheet,
    decoded,
    create_small_store,
)

CONSUMPTION_OPTIONS = LoadOptions([CONSUMPTION])


def let_all_through(rows, *_):
    return rows, rows.limit(0)


def test_retry_sorts_only_missing_facts(spark, tmp_path, monkeypatch):
    store = create_small_store(
        spark, tmp_path, facility=[(n, "clinic", f"F{n}", 10) for n in range(200)]
    )
    rows_df = decoded(
        spark,
        {
            "a-Feb_2017.xlsx": build_consumption_sheet(
                *((f"F{n}", n) for n in range(201)), ("F200", 7)
            )
        },
    )
    load_reports(rows_df, store, CONSUMPTION_OPTIONS)
    store.append(FACILITY, spark.sql("SELECT 200 AS facility_id, 'F200' AS mflcode"))
    original_first_wins = dedupe.first_wins
    row_counts = []
    monkeypatch.setattr(
        dedupe,
        "first_wins",
        lambda df, key: row_counts.append(df.count()) or original_first_wins(df, key),
    )

    entries_df = retry_failed(rows_df, store, CONSUMPTION_OPTIONS)

    assert values(entries_df, "inserted", "skipped", "rejected", "inserted_total") == [
        (1, 201, 0, 200)
    ]
    assert row_counts == [2]


def test_prefilter_false_positives_are_not_loaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checks, "fine_sieve", let_all_through)
    rows_df = decoded(
        spark,
        dict.fromkeys(
            ("a-Feb_2017.xlsx", "b-Mar_2017.xlsx", "c.xlsx"),
            build_consumption_sheet(("F001", 3)),
        ),
    )
    store = create_small_store(spark, tmp_path)
    retried_df = spark.sql("SELECT 'a-Feb_2017.xlsx' AS file_name")
    entries_df = load_reports(rows_df, store, CONSUMPTION_OPTIONS, retried=retried_df)
    assert (
        values(entries_df, "file_name")
        == values(store.added(DRUG_TOTALS), "file_name")
        == [("a-Feb_2017.xlsx",)]
    )


@pytest.mark.parametrize("sieve", [dedupe.fine_sieve, let_all_through])
@pytest.mark.parametrize("table", FACT_TABLES, ids=lambda table: table.name)
def test_select_new_facts_returns_same_rows_with_prefilter(
    spark, monkeypatch, table, sieve
):
    item_id_expr = (
        f"get(array(0, 1, 63, 64, -1, -65, {2**63 - 1}, {-(2**63)}, NULL), int(id % 9))"
    )
    facts_df = spark.range(0, 900, 1, 2).selectExpr(
        f"{item_id_expr} AS {table.ids[-1]}",
        "nullif(id % 5, 0) AS facility_id",
        "IF(id % 7 = 0, 'stock', 'consumption') AS ledger",
        "2022 AS period_year",
        "get(array('Jan', 'JAN', 'Feb', NULL), int(id % 4)) AS period_month",
        "id AS row_no",
    )
    facts_df, stored_df = table.conform(facts_df), table.conform(
        facts_df.filter("row_no % 37 = 0")
    )
    expected = Counter(
        dedupe.select_new_facts(facts_df, stored_df, table, True).collect()
    )
    monkeypatch.setattr(dedupe, "fine_sieve", sieve)
    with Staging(spark) as staging:
        assert (
            Counter(
                dedupe.select_new_facts(
                    facts_df, stored_df, table, True, staging
                ).collect()
            )
            == expected
        )
    assert 0 < expected.total() < 900
