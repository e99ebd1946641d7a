"""Tests for the data written by corrections, merges, summary refreshes and exports."""

import csv
import datetime

import pytest
from pyspark.errors import AnalysisException

from medtally.layouts import CENTRAL_STOCK, CONSUMPTION, ORDERING_POINTS
from medtally.plans.checks import LoadOptions
from medtally.plans.corrections import read_run_changes
from medtally.plans.journal import current_rejects
from medtally.plans.loads import load_reports
from medtally.plans.publishing import (
    DRUG_QUARANTINE,
    DRUG_SERIES,
    export_consumption,
    publish_drug_series,
)
from medtally.plans.repairs import dropped_facts_table, merge_facilities
from medtally.plans.summaries import (
    COUNTY_CONSUMPTION,
    aggregate_county_consumption,
    refresh_summary,
)
from medtally.sources.store import Store
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
    SUBCOUNTY,
)
from tests.support.comparing import assert_same_rows, values
from tests.support.small_store import (
    ALFA,
    REPORT,
    REPORT_NAME,
    SimulatedWriteError,
    build_consumption_sheet,
    contents,
    decoded,
    fail_on_write,
    listing,
    create_small_store,
)

CORRECTION_OPTIONS = LoadOptions([CONSUMPTION], replace_stored=True)


def build_consumption_row(
    month: str, total: int, facility_id: int | None = 1, drug_id: int | None = 1
) -> tuple:
    return facility_id, drug_id, "consumption", 2017, month, total


def test_corrections_update_all_duplicates_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    untouched = [
        build_consumption_row("Jan", 5, None),
        build_consumption_row("Feb", 2),
        build_consumption_row("Mar", 3),
        (1, 1, "stock", 2017, "Jan", 5),
    ]
    store = create_small_store(
        spark,
        tmp_path,
        drug_totals=[
            build_consumption_row("Jan", 5),
            build_consumption_row("JAN", 9),
            *untouched,
        ],
    )
    reports = {
        "a-Jan_2017.xlsx": build_consumption_sheet(("F001", 6)),
        "b-Jan_2017.xlsx": build_consumption_sheet(
            ("F001", 7), ("F001", 9), ("F001", "typo")
        ),
        "a-Feb_2017.xlsx": build_consumption_sheet(("F001", 2)),
        "a-Apr_2017.xlsx": build_consumption_sheet(("F001", 4)),
    }

    entries = load_reports(decoded(spark, reports), store, CORRECTION_OPTIONS)

    merged = contents(store)
    assert set(merged["drug_totals"]) == {
        build_consumption_row("Jan", 9),
        build_consumption_row("JAN", 9),
        build_consumption_row("Apr", 4),
        *untouched,
    }
    changes = values(
        read_run_changes(store, DRUG_TOTALS, 1),
        "period_month",
        "action",
        "old_total",
        "total",
    )
    assert changes == [("Apr", "inserted", None, 4), ("Jan", "updated", 9, 9)]
    assert values(
        entries.filter("file_name = 'b-Jan_2017.xlsx'"),
        "inserted",
        "skipped",
        "rejected",
    ) == [(1, 1, 1)]
    assert values(current_rejects(store), "row_no", "reason") == [(11, "bad_integer")]
    assert {path.name for path in tmp_path.glob("drug_totals/*/*/period=*")} == {
        "period=201701",
        "period=201704",
    }

    load_reports(decoded(spark, reports), store, CORRECTION_OPTIONS)
    assert (
        read_run_changes(store, DRUG_TOTALS, 2).isEmpty() and contents(store) == merged
    )


def test_correction_detects_change_in_single_national_stock_measure(spark, tmp_path):
    existing_rows = [(2, 2017, "Jan", 1, 2, 3, 4), (2, 2017, "Feb", 5, 6, 0, 8)]
    store = create_small_store(spark, tmp_path, national_stock=existing_rows)
    load_reports(
        decoded(spark, {REPORT_NAME: REPORT}),
        store,
        LoadOptions([CENTRAL_STOCK], replace_stored=True),
    )
    changes = values(
        read_run_changes(store, NATIONAL_STOCK, 1),
        "period_month",
        "old_supplier_total",
        "supplier_total",
    )
    assert changes == [("Feb", 0, 7)]


@pytest.mark.parametrize("stopped_at", [None, "drug_totals", "facility"])
def test_merges_duplicate_facilities(spark, tmp_path, stopped_at):
    facilities = [
        (1, "a", "F1", 10),
        (2, "b", "f1 ", 10),
        (3, "c", "F1", 10),
        (4, "d", "", 10),
        (5, "e", " ", 10),
    ]
    untouched = [
        build_consumption_row("Jan", 1),
        build_consumption_row("Jan", 8, 4),
        build_consumption_row("Jan", 9, None),
        build_consumption_row("Jan", 1, 1, None),
    ]
    remapped = [
        build_consumption_row("Feb", 3, 2),
        build_consumption_row("Feb", 3, 2),
        build_consumption_row("Jan", 5, 3, None),
    ]
    dropped = [
        build_consumption_row("JAN", 2, 2),
        build_consumption_row("feb", 4, 3),
        build_consumption_row("feb", 4, 3),
    ]
    patients = [(3, 1, 2017, "Jan", 6)]
    store = create_small_store(
        spark,
        tmp_path,
        facility=facilities,
        drug_totals=untouched + remapped + dropped,
        patient_totals=patients,
    )
    if stopped_at:
        with pytest.raises(SimulatedWriteError):
            merge_facilities(fail_on_write(store, stopped_at))

    report = merge_facilities(store)

    merged = contents(store)
    assert values(report) == [(2, 1, 2, 1, 6), (3, 1, 2, 2, 11)]
    assert merged["facility"] == [facilities[0], *facilities[3:]]
    assert sorted(merged["drug_totals"], key=str) == sorted(
        [*untouched, *((1, *fact[1:]) for fact in remapped)], key=str
    )
    assert merged["patient_totals"] == [(1, 1, 2017, "Jan", 6)]
    assert [
        row[:6] for row in values(store.read(dropped_facts_table(DRUG_TOTALS)))
    ] == dropped
    assert store.read(dropped_facts_table(PATIENT_TOTALS)).isEmpty()


def test_incremental_summary_matches_full_recompute(spark, tmp_path):
    store = create_small_store(
        spark,
        tmp_path,
        drug_totals=[
            build_consumption_row("Jan", 5),
            build_consumption_row("JAN", 6),
            build_consumption_row("Mar", 1, 404),
        ],
    )
    january = datetime.date(2017, 1, 1)
    february = datetime.date(2017, 2, 1)

    def refresh_and_verify() -> list[tuple]:
        changes = values(refresh_summary(store).drop("drug_id"))
        recomputed = aggregate_county_consumption(
            *map(store.read, (DRUG_TOTALS, FACILITY, SUBCOUNTY))
        )
        assert_same_rows(
            store.read(COUNTY_CONSUMPTION).select(recomputed.columns), recomputed
        )
        return changes

    assert len(refresh_and_verify()) == 2
    reports = {
        "a-Jan_2017.xlsx": listing(("new", "F002", "Alpha"))
        | build_consumption_sheet(("F001", 1), ("F002", 2)),
        "a-Feb_2017.xlsx": build_consumption_sheet(("F001", 0)),
    }
    load_reports(
        decoded(spark, reports), store, LoadOptions([ORDERING_POINTS, CONSUMPTION])
    )
    assert refresh_and_verify() == [(1, january, 1, 6, 8), (1, february, 1, None, 0)]
    version = store.version(COUNTY_CONSUMPTION)
    assert (refresh_and_verify(), store.version(COUNTY_CONSUMPTION)) == ([], version)

    load_reports(decoded(spark, reports), store, CORRECTION_OPTIONS)
    assert refresh_and_verify() == [(1, january, 0, 8, 3)]


def test_series_and_quarantine_row_counts_reconcile_with_source(spark, odd_dir):
    store = Store.copy_of(spark, odd_dir)
    for _ in range(2):
        publish_drug_series(store)
    series_source_count = (
        store.read(DRUG_SERIES).groupBy().sum("source_rows").first()[0]
    )
    assert (
        series_source_count + store.read(DRUG_QUARANTINE).count()
        == store.read(DRUG_TOTALS).count()
    )
    quarantine_reasons = {row.fault for row in store.read(DRUG_QUARANTINE).collect()}
    assert quarantine_reasons == {"null_id", "unknown_ledger", "unusable_period"}
    assert set(values(store.read(DRUG_SERIES, [202207]), "month_start")) == {
        (datetime.date(2022, 7, 1),)
    }


def test_csv_export_round_trips_and_never_overwrites(spark, tmp_path):
    code = ' F,"1"\\\né '
    facts = [
        build_consumption_row("Jan", 0),
        build_consumption_row("DEC", -4),
        (1, 1, "consumption", 2018, "Feb", 7),
    ]
    store = create_small_store(
        spark, tmp_path / "store", facility=[(1, "a", code, 10)], drug_totals=facts
    )

    exported = export_consumption(store, str(tmp_path / "csv"))

    (csv_path,) = (tmp_path / "csv" / "year=2017").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, row = csv.reader(csv_file)
    assert header == exported.columns
    assert row == ["1", "1", "2017", code, ALFA, "60", "0", *[""] * 10, "-4", "-4"]
    assert (tmp_path / "csv" / "year=2018").is_dir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_consumption(store, str(tmp_path / "csv"))
