"""Test an end-to-end load of one workbook with all five sheets against hand-calculated results."""

import pytest

from medtally import layouts
from medtally.operators.outcomes import sheet_status
from medtally.plans.checks import read_catalog
from medtally.plans.ingest import drain_inbox
from medtally.plans.journal import current_rejects
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    MANIFEST,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
)
from tests.support.building import write_inbox_file, build_workbook
from tests.support.comparing import values
from tests.support.small_store import (
    ALFA,
    BRAVA,
    REPORT,
    REPORT_NAME,
    create_small_store,
)

LOG = (
    "SHEET: Current patients by ART site ERROR: bad_integer"
    " PROCEDURE: CALL proc_save_patient('F002','af2b','None','Jan','2017');\n"
    "SHEET: Facility SOH by ARV Medicine ERROR: unresolved_key"
    " PROCEDURE: CALL proc_save_stock('F999','Alfa (ALF) 300mg Tabs','60','2017','Jan','6');\n"
)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return tmp_path_factory.mktemp("site")


@pytest.fixture(scope="module")
def store(spark, site):
    store = create_small_store(spark, site / "store")
    write_inbox_file(site / "inbox", REPORT_NAME, build_workbook(REPORT))
    drain_inbox(str(site / "inbox"), store, outbox=str(site / "outbox"))
    return store


def read_with_facility_code(store, table):
    return store.read(table).join(
        store.read(FACILITY).select("facility_id", "mflcode"), "facility_id"
    )


def test_builds_drug_catalog(store):
    assert values(read_catalog(store)) == [
        (1, ALFA, "60"),
        (2, BRAVA, "100"),
        (3, "Carla) 20mg Tabs", "30"),
    ]


def test_loads_facilities(store):
    assert values(store.read(FACILITY), "mflcode", "facility_name", "subcounty_id") == [
        ("F001", "old clinic", 10),
        ("F002", "st marys", 10),
        ("F003", "far post", None),
    ]


def test_loads_patient_totals(store):
    facts_df = read_with_facility_code(store, PATIENT_TOTALS)
    assert values(facts_df, "mflcode", "regimen_id", "total") == [
        ("F001", 1, 10),
        ("F001", 2, 0),
        ("F002", 1, 3),
    ]


def test_loads_consumption_and_stock(store):
    assert values(
        read_with_facility_code(store, DRUG_TOTALS),
        "ledger",
        "mflcode",
        "drug_id",
        "total",
        "row_no",
        "col_no",
    ) == [
        ("consumption", "F001", 1, 5, None, None),
        ("consumption", "F001", 2, 8, 9, 5),
        ("consumption", "F002", 1, 1, 10, 4),
        ("consumption", "F002", 2, 3, 10, 5),
        ("stock", "F001", 1, 40, 9, 4),
    ]


def test_loads_national_stock(store):
    actual = values(
        store.read(NATIONAL_STOCK),
        "drug_id",
        "period_year",
        "period_month",
        *NATIONAL_STOCK.measures,
    )
    assert actual == [(2, 2017, "Feb", 5, 6, 7, 8), (2, 2017, "Jan", 1, 2, 3, 4)]


def test_manifest_records_status_and_counts(store):
    manifest_df = store.read(MANIFEST)
    assert values(
        manifest_df, "run_no", "status", "inserted", "skipped", "rejected"
    ) == [(1, "failed", 11, 5, 2)]
    assert set(
        values(
            sheet_status(manifest_df),
            "sheet_name",
            "record_count",
            "rejected",
            "message",
        )
    ) == {
        (layouts.ORDERING_POINTS.sheet, 4, 0, "Sheet Import Success!"),
        (layouts.PATIENTS.sheet, 4, 1, "Sheet Import Failed!"),
        (layouts.CONSUMPTION.sheet, 6, 0, "Sheet Import Success!"),
        (layouts.FACILITY_STOCK.sheet, 2, 1, "Sheet Import Failed!"),
        (layouts.CENTRAL_STOCK.sheet, 2, 0, "Sheet Import Success!"),
    }


def test_rejects_include_cell_position_and_reason(store):
    assert values(current_rejects(store), "row_no", "col_no", "reason") == [
        (9, 7, "bad_integer"),
        (11, 4, "unresolved_key"),
    ]


def test_workbook_is_copied_to_outbox_with_log_and_remains_in_inbox(store, site):
    failed_dir = site / "outbox" / "run-00001" / "failed"
    assert {path for path in (site / "outbox").rglob("*") if path.is_file()} == {
        failed_dir / REPORT_NAME,
        failed_dir / f"Failed_{REPORT_NAME}.log",
    }
    assert (failed_dir / REPORT_NAME).read_bytes() == (
        site / "inbox" / REPORT_NAME
    ).read_bytes()
    assert (failed_dir / f"Failed_{REPORT_NAME}.log").read_text() == LOG
