"""Test small, hand-calculated cases. Each covers a year boundary, a missing month, a duplicate or a null ID."""

from datetime import date

import pytest

from medtally.layouts import CENTRAL_STOCK, CONSUMPTION, FACILITY_STOCK, PATIENTS
from medtally.queries import ingestion, maintenance, quality, records, supply
from tests.support.building import sheet_rows, write_tables
from tests.support.comparing import values
from tests.support.small_store import (
    ALFA,
    BRAVA,
    REPORT,
    REPORT_NAME,
    TABLES,
    build_consumption_sheet,
    listing,
)

NOV = date(2021, 11, 1)
DEC = date(2021, 12, 1)
JAN = date(2022, 1, 1)
FEB = date(2022, 2, 1)
MAR = date(2022, 3, 1)


def build_series_rows(
    facility_id: int | None, ledger: str, totals: dict[date, int]
) -> list[tuple]:
    return [
        (facility_id, 1, ledger, month.year, f"{month:%b}", total)
        for month, total in totals.items()
    ]


def write_tables_with_reports(
    folder, reports: dict[str, dict], **tables: list[tuple]
) -> str:
    return write_tables(folder, **TABLES | tables, sheet_rows=sheet_rows(reports))


@pytest.fixture(scope="module")
def winter(tmp_path_factory) -> str:
    """Write November to March data for two facilities in one county, with no February reports."""
    facts = [
        *build_series_rows(1, "consumption", {NOV: 10, DEC: 20, JAN: 6, MAR: 9}),
        *build_series_rows(1, "stock", {NOV: 30, DEC: 0, JAN: 0, MAR: 0}),
        *build_series_rows(2, "consumption", {DEC: 4, MAR: 5}),
        *build_series_rows(2, "stock", {DEC: -1, JAN: 8}),
        (1, 1, "consumption", 2021, "DEC", 15),
        *build_series_rows(None, "consumption", {JAN: 1_000}),
    ]
    national_stock = [
        (1, 2021, "Dec", 5, 100, 0, 0),
        (1, 2022, "Jan", 30, 80, 40, 7),
        (1, 2022, "Mar", 1, 50, 0, 0),
    ]
    tables = {
        "drug_totals": facts,
        "national_stock": national_stock,
        "patient_totals": [(1, 1, 2022, "Jan", 3)],
    }
    facilities = [(1, "a", "F001", 10), (2, "b", "F002", 11)]
    return write_tables(
        tmp_path_factory.mktemp("winter"), **TABLES | tables | {"facility": facilities}
    )


def test_stockout_spell_spans_year_boundary_but_not_missing_month(spark, winter):
    expected = [
        (1, 1, DEC, JAN, 2, False),
        (1, 1, MAR, MAR, 1, False),
        (2, 1, DEC, DEC, 1, True),
    ]
    assert values(supply.stockout_spells(spark, winter)) == expected


def test_stock_is_reconciled_only_against_previous_calendar_month(spark, winter):
    expected = [
        (1, DEC, 5, None, 1, -10),
        (1, JAN, 30, 3, 1, 6),
        (1, MAR, 1, None, 0, 0),
    ]
    assert values(supply.supply_reconciliation(spark, winter)) == expected


def test_national_consumption_averages_only_reported_months(spark, winter):
    actual = [row[2:] for row in values(supply.national_months_of_stock(spark, winter))]
    assert actual == [
        pytest.approx(row)
        for row in [(17, 100 / 17, 0, -1 / 17), (40 / 3, 6, 3, 0.6), (10, 5, 0, 0)]
    ]


def test_reporting_rates_expect_facility_from_first_report_onward(spark, winter):
    actual = values(
        supply.reporting_rates(spark, winter),
        "month_start",
        "expected",
        "reported",
        "complete",
    )
    assert actual == [
        (NOV, 1, 1, 0),
        (DEC, 2, 2, 0),
        (JAN, 2, 2, 1),
        (FEB, 2, 0, 0),
        (MAR, 2, 2, 0),
    ]


def test_consumption_gaps_are_linearly_interpolated(spark, winter):
    actual = [
        row[2:] for row in values(maintenance.fill_consumption_gaps(spark, winter))
    ]
    expected = [
        (1, 10, 0, 0),
        (2, 24, 0, 0),
        (1, 6, 1, 13 / 3),
        (0, 0, 2, 7.5 + 14 / 3),
        (2, 14, 0, 0),
    ]
    assert actual == list(map(pytest.approx, expected))


def test_resupply_uses_historical_demand_after_long_stockout(spark, tmp_path):
    last_stocked_month = date(2019, 5, 1)
    facts = build_series_rows(
        1, "consumption", {last_stocked_month: 7, JAN: 0}
    ) + build_series_rows(1, "stock", {last_stocked_month: 2, JAN: 0})
    orders_df = supply.resupply_quantities(
        spark, write_tables(tmp_path, drug_totals=facts)
    )
    assert values(orders_df) == [(1, 1, JAN, 0, 7, 21)]


@pytest.mark.parametrize("partitions_merge", ["true", "false"])
def test_stock_transfers_match_largest_shortfall_to_largest_surplus(
    spark, tmp_path, configure, partitions_merge
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": partitions_merge})
    # Shortfalls of 30, 6 and 6, then surpluses of 20, 16 and 1. The last facility is in another county.
    consumption_and_stock = {
        1: (10, 0),
        2: (2, -4),
        3: (2, 0),
        4: (1, 23),
        5: (1, 19),
        6: (1, 4),
        7: (1, 3),
        8: (1, 99),
    }
    facts = [
        fact
        for facility_id, (consumption, stock) in consumption_and_stock.items()
        for ledger, totals in {
            "consumption": {NOV: consumption, DEC: 0, MAR: 50},
            "stock": {JAN: stock},
        }.items()
        for fact in build_series_rows(facility_id, ledger, totals)
    ]
    facilities = [
        (facility_id, "", "", 20 if facility_id == 8 else 10)
        for facility_id in consumption_and_stock
    ]
    folder = write_tables(
        tmp_path, **TABLES | {"drug_totals": facts, "facility": facilities}
    )
    transfers = values(
        supply.stock_transfers(spark, folder),
        "from_facility_id",
        "to_facility_id",
        "packs",
    )
    assert transfers == [(4, 1, 20), (5, 1, 10), (5, 2, 6), (6, 3, 1)]


def test_duplicate_records_conflict_only_when_totals_differ(spark, tmp_path):
    reports = {
        "a-JAN_2017.xlsx": build_consumption_sheet(("F001", 5), ("F001", 6)),
        "a-Feb_2017.xlsx": build_consumption_sheet(("F001", 1), ("F001", 2)),
        "b-Feb_2017.xlsx": build_consumption_sheet(
            ("F001", 3), ("F001", 1), ("F001", "x")
        ),
        "a-Mar_2017.xlsx": build_consumption_sheet(("F001", 4), ("F001", 4)),
    }
    actual = values(
        quality.conflicting_reports(spark, write_tables_with_reports(tmp_path, reports))
    )
    expected = [
        ("Feb", False, 1, 2, 3, "b-Feb_2017.xlsx"),
        ("Jan", True, 5, 1, 6, "a-JAN_2017.xlsx"),
    ]
    assert [row[4:] for row in actual] == expected


def test_header_drift_compares_reports_in_chronological_order(spark, tmp_path):
    def build_report(*drugs: str) -> dict:
        rows = {
            7: [None] * 3 + [*drugs, "Total"],
            8: [None] * 3 + [60] * len(drugs),
            9: [1, None, "F001"],
            10: ["End"],
        }
        return {CONSUMPTION.sheet: rows}

    reports = {
        "a-Dec_2016.xlsx": build_report(ALFA),
        "a-Jan_2017.xlsx": build_report(ALFA.lower(), ALFA),
    }
    reports["A-Apr_2017.xlsx"] = build_report(BRAVA)
    assert values(
        quality.header_drift(
            spark, write_tables(tmp_path, sheet_rows=sheet_rows(reports))
        )
    ) == [
        (
            "A-Apr_2017.xlsx",
            "consumption",
            ALFA.upper(),
            "60",
            "a-Jan_2017.xlsx",
            "dropped",
        ),
        (
            "A-Apr_2017.xlsx",
            "consumption",
            BRAVA.upper(),
            "60",
            "a-Jan_2017.xlsx",
            "added",
        ),
    ]


def test_new_facility_takes_location_from_first_valid_listing(spark, tmp_path):
    codes_and_counties = [
        ("f001", "Beta"),
        ("F002", "twin"),
        ("F002", "alpha"),
        ("f002", "Twin"),
        ("F003", "Nowhere"),
    ]
    sheet = listing(*(("clinic", *row) for row in codes_and_counties))
    resolved_df = ingestion.resolve_listings(
        spark, write_tables_with_reports(tmp_path, {REPORT_NAME: sheet})
    )
    assert values(
        resolved_df, "row_no", "mflcode", "facility_id", "outcome", "reason"
    ) == [
        (2, "F001", 1, "skipped", None),
        (3, "F002", None, "rejected", "ambiguous_key"),
        (4, "F002", None, "inserted", None),
        (5, "F002", None, "skipped", None),
        (6, "F003", None, "inserted", None),
    ]
    locations = values(
        resolved_df.filter("outcome = 'inserted'"),
        "mflcode",
        "county_id",
        "subcounty_id",
    )
    assert locations == [("F002", 1, 10), ("F003", None, None)]


def test_rejected_record_or_bad_name_fails_file_and_counts_in_sender_scorecard(
    spark, tmp_path
):
    reports = {
        "a-Dec_2016.xlsx": build_consumption_sheet(("F001", 5), ("F001", 5)),
        "A-Jan_2017.xlsx": build_consumption_sheet(
            ("F999", 1), ("F001", "x"), ("F001", 2)
        ),
        "b-Jan_2017.xlsx": {"Notes": {1: ["nothing to report"]}},
        "b-undated.xlsx": build_consumption_sheet(("F001", 5)),
    }
    folder = write_tables_with_reports(tmp_path, reports)
    assert values(ingestion.workbook_status(spark, folder)) == [
        ("A-Jan_2017.xlsx", "failed", None, 3, 2, 1),
        ("a-Dec_2016.xlsx", "completed", None, 2, 0, 1),
        ("b-Jan_2017.xlsx", "completed", None, 0, 0, 0),
        ("b-undated.xlsx", "failed", "bad_file_name", 0, 0, 0),
    ]
    expected = [("a", 2, 1, 5, 2, 0.4, "bad_integer"), ("b", 2, 1, 0, 0, None, None)]
    assert values(ingestion.sender_scorecard(spark, folder)) == expected


def test_total_columns_and_columns_with_incomplete_headers_are_skipped(spark, tmp_path):
    actual = values(
        records.sheet_headers(
            spark, write_tables_with_reports(tmp_path, {REPORT_NAME: REPORT})
        )
    )
    assert [row[1:] for row in actual] == [
        (PATIENTS.sheet, 5, "AF1A", None, None, None),
        (PATIENTS.sheet, 7, "af2b", None, None, None),
        (CONSUMPTION.sheet, 4, None, ALFA, "60", None),
        (CONSUMPTION.sheet, 5, None, "BRAVA 100mg Tabs", "100", None),
        (FACILITY_STOCK.sheet, 4, None, ALFA, "60", None),
        (CENTRAL_STOCK.sheet, 4, None, None, None, "Jan"),
        (CENTRAL_STOCK.sheet, 8, None, None, None, "Feb"),
    ]


def test_outlier_detection_requires_six_months_of_history(spark, tmp_path):
    # Facility 1 has a median of 11 and a median absolute deviation of 1. Facility 2 has five months, one duplicated.
    baseline_totals = {NOV: 8, DEC: 10, JAN: 10, FEB: 12, MAR: 12}
    facts = build_series_rows(
        1, "consumption", baseline_totals | {date(2022, 6, 1): 14}
    )
    facts += build_series_rows(2, "consumption", baseline_totals) + build_series_rows(
        2, "consumption", {MAR: 11}
    )
    reports = {
        "a-Jul_2022.xlsx": build_consumption_sheet(
            ("F001", 21), ("F001", 22), ("F001", 0), ("F001", "x"), ("F002", 900)
        )
    }
    folder = write_tables_with_reports(
        tmp_path,
        reports,
        drug_totals=facts,
        facility=[(1, "a", "F001", 10), (2, "b", "F002", 10)],
    )
    actual = values(
        quality.implausible_records(spark, folder),
        "row_no",
        "total",
        "median_total",
        "median_deviation",
    )
    assert actual == [(10, 22, 11, 1), (11, 0, 11, 1)]
