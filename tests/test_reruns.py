"""Test rerunning loads after a successful run, an interrupted run or a data fix."""

import datetime

import pytest

from medtally.layouts import CONSUMPTION, ORDERING_POINTS
from medtally.plans.checks import LoadOptions, ReportCheck
from medtally.plans.ingest import drain_inbox
from medtally.plans.journal import current_rejects, latest_entries, present_states
from medtally.plans.loads import load_reports
from medtally.plans.routing import list_routed_workbooks
from medtally.plans.withdrawals import withdraw_files
from medtally.sources import inbox as inboxes
from medtally.tables import DRUG_TOTALS, FACILITY, FILE_STATES, INBOX_FILES, MANIFEST
from tests.support.building import write_inbox_file, build_workbook, write_table
from tests.support.comparing import values
from tests.support.small_store import (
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

CONSUMPTION_OPTIONS = LoadOptions([CONSUMPTION])

# The first F009 listing is rejected only until the second one registers the facility code.
REPORTS = {
    REPORT_NAME: REPORT,
    "b-Feb_2017.xlsx": listing(
        ("x", "F009", "Twin"), ("y", "F009", "Beta"), ("z", "F009", "Twin")
    ),
    "no period.xlsx": REPORT,
}


def snapshot_store_state(store) -> tuple:
    entries = values(
        store.read(MANIFEST),
        "file_name",
        "run_no",
        "status",
        "inserted",
        "skipped",
        "rejected",
    )
    return (
        contents(store),
        entries,
        values(current_rejects(store), "file_name", "row_no", "message"),
    )


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    store = create_small_store(spark, tmp_path_factory.mktemp("undisturbed"))
    load_reports(decoded(spark, REPORTS), store)
    return snapshot_store_state(store)


@pytest.mark.parametrize("table", ["facility", "drug_totals", "rejects", "manifest"])
def test_rerun_after_write_failure_matches_uninterrupted_run(
    spark, tmp_path, undisturbed, table
):
    store = create_small_store(spark, tmp_path)
    rows_df = decoded(spark, REPORTS)
    with pytest.raises(SimulatedWriteError):
        load_reports(
            rows_df, fail_on_write(store, table, after_writing=table == "facility")
        )
    assert store.read(MANIFEST).isEmpty() and current_rejects(store).isEmpty()

    load_reports(rows_df.repartition(5), store)
    assert snapshot_store_state(store) == undisturbed


def test_second_run_inserts_nothing(spark, tmp_path, undisturbed):
    store = create_small_store(spark, tmp_path)
    rows_df = decoded(spark, REPORTS)
    load_reports(rows_df, store)
    assert set(values(load_reports(rows_df, store), "run_no", "inserted")) == {(2, 0)}
    assert contents(store) == undisturbed[0]


def test_report_check_finds_same_rejects_as_load_without_writing(
    spark, tmp_path, undisturbed
):
    store = create_small_store(spark, tmp_path)
    paths_before = set(tmp_path.rglob("*"))
    with ReportCheck(decoded(spark, REPORTS), store) as check:
        assert (
            values(check.rejects(), "file_name", "row_no", "message") == undisturbed[2]
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_input_reports_can_change_between_attempts(spark, tmp_path):
    store = create_small_store(spark, tmp_path)
    unchanged = {"b-Feb_2017.xlsx": build_consumption_sheet(("F001", 1))}
    removed = {"c-Feb_2017.xlsx": build_consumption_sheet(("F002", 2))}
    added = {"a-Feb_2017.xlsx": build_consumption_sheet(("F001", 3))}
    store.append(FACILITY, spark.sql("SELECT 2 AS facility_id, 'F002' AS mflcode"))
    with pytest.raises(SimulatedWriteError):
        load_reports(
            decoded(spark, unchanged | removed),
            fail_on_write(store, "manifest"),
            CONSUMPTION_OPTIONS,
        )

    entries_df = load_reports(
        decoded(spark, unchanged | added), store, CONSUMPTION_OPTIONS
    )

    assert values(entries_df, "file_name", "inserted", "skipped") == [
        ("a-Feb_2017.xlsx", 0, 1),
        ("b-Feb_2017.xlsx", 1, 0),
    ]


def test_rerun_with_keep_unresolved_does_not_duplicate_null_id_rows(spark, tmp_path):
    store = create_small_store(spark, tmp_path)
    options = LoadOptions([CONSUMPTION], keep_unresolved=True)
    rows_df = decoded(
        spark, {"a-Feb_2017.xlsx": build_consumption_sheet(("F404", 1), ("F404", 1))}
    )
    with pytest.raises(SimulatedWriteError):
        load_reports(rows_df, fail_on_write(store, "manifest"), options)
    load_reports(rows_df, store, options)
    assert values(store.added(DRUG_TOTALS), "facility_id", "row_no") == [
        (None, 9),
        (None, 10),
    ]


def test_only_changed_files_are_reprocessed(spark, tmp_path, monkeypatch):
    store = create_small_store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"
    outbox = tmp_path / "outbox"

    def run_ingestion() -> list[tuple]:
        return values(
            drain_inbox(str(inbox), store, CONSUMPTION_OPTIONS, str(outbox)),
            "file_name",
            "run_no",
            "status",
        )

    def get_outbox_mtimes() -> dict:
        return {
            str(path.relative_to(outbox)): path.stat().st_mtime_ns
            for path in outbox.rglob("*.*")
        }

    write_inbox_file(
        inbox,
        "a-Feb_2017.xlsx",
        build_workbook(build_consumption_sheet(("F001", "many"))),
    )
    write_inbox_file(
        inbox, "a-Mar_2017.xlsx", build_workbook(build_consumption_sheet(("F001", 3)))
    )
    assert run_ingestion() == [
        ("a-Feb_2017.xlsx", 1, "failed"),
        ("a-Mar_2017.xlsx", 1, "completed"),
    ]
    first_run_mtimes = get_outbox_mtimes()
    with monkeypatch.context() as patch:
        patch.setattr(
            inboxes, "file_content", lambda *_: pytest.fail("A workbook was opened.")
        )
        assert run_ingestion() == []
    assert (
        get_outbox_mtimes(),
        store.version(MANIFEST),
        store.version(FILE_STATES),
    ) == (first_run_mtimes, 1, 1)

    write_inbox_file(
        inbox, "a-Feb_2017.xlsx", build_workbook(build_consumption_sheet(("F001", 2)))
    )
    assert run_ingestion() == [("a-Feb_2017.xlsx", 2, "completed")]
    assert get_outbox_mtimes().keys() - first_run_mtimes.keys() == {
        "run-00002/completed/a-Feb_2017.xlsx"
    }
    assert values(store.added(DRUG_TOTALS), "period_month", "total") == [
        ("Feb", 2),
        ("Mar", 3),
    ]
    assert current_rejects(store).isEmpty()
    assert values(
        store.read(FILE_STATES),
        "attempts",
        "first_status",
        "status",
        "log_lines",
        "filed_in",
    ) == [
        (1, "completed", "completed", 0, f"file:{outbox}/run-00001/completed"),
        (2, "failed", "completed", 0, f"file:{outbox}/run-00002/completed"),
    ]


def test_each_top_level_inbox_file_is_loaded_once_and_subfolders_are_ignored(
    spark, tmp_path
):
    store = create_small_store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"
    locations = [
        (inbox, "a-Feb_2017.xlsx"),
        (inbox, "_a=b-Mar_2017.xlsx"),
        (inbox / "year=2016", "a-Feb_2016.xlsx"),
    ]
    for folder, name in locations:
        write_inbox_file(
            folder,
            name,
            build_workbook(build_consumption_sheet(("F001", 1), ("F404", 1))),
        )
    entries_df = drain_inbox(str(inbox), store, CONSUMPTION_OPTIONS)
    counts = values(entries_df, "file_name", "inserted", "skipped", "rejected")
    assert counts == [("_a=b-Mar_2017.xlsx", 1, 0, 1), ("a-Feb_2017.xlsx", 1, 0, 1)]


def test_load_uses_explicit_run_number_and_rejects_reuse(spark, tmp_path):
    store = create_small_store(spark, tmp_path)
    rows_df = decoded(spark, {"a-Feb_2017.xlsx": build_consumption_sheet(("F001", 1))})
    assert values(
        load_reports(rows_df, store, CONSUMPTION_OPTIONS, run_no=7),
        "run_no",
        "inserted",
    ) == [(7, 1)]
    assert values(
        load_reports(rows_df, store, CONSUMPTION_OPTIONS), "run_no", "inserted"
    ) == [(8, 0)]
    with pytest.raises(ValueError):
        load_reports(rows_df, store, CONSUMPTION_OPTIONS, run_no=8)


def test_withdrawn_facts_are_replaced_by_skipped_duplicates(spark, tmp_path):
    reports = {
        f"{sender}-Feb_2017.xlsx": build_consumption_sheet(("F001", total))
        for sender, total in zip("abc", (1, "x", 3))
    }
    store = create_small_store(spark, tmp_path)
    rows_df = decoded(spark, reports)
    entries_df = load_reports(rows_df, store, CONSUMPTION_OPTIONS)

    def withdraw(sender: str, target_store=store) -> tuple[list, list]:
        removed_df = withdraw_files(
            entries_df.filter(f"file_name LIKE '{sender}%'"),
            rows_df,
            target_store,
            CONSUMPTION_OPTIONS,
        )
        return values(removed_df, "old_total", "new_file", "new_total"), values(
            store.read(DRUG_TOTALS), "total"
        )

    with pytest.raises(SimulatedWriteError):
        withdraw("a", fail_on_write(store, "drug_totals"))
    assert withdraw("a") == withdraw("a") == ([(1, "c-Feb_2017.xlsx", 3)], [(3,), (5,)])
    assert withdraw("c") == ([(3, None, None)], [(5,)])
    statuses = [
        status for _, status in values(present_states(store), "file_name", "status")
    ]
    assert statuses == ["withdrawn", "failed", "withdrawn"]


def test_parquet_inbox_uses_latest_version_of_duplicate_file_name(spark, tmp_path):
    store = create_small_store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox.parquet"
    outbox = tmp_path / "outbox"
    versions = [
        (
            "a-Feb_2017.xlsx",
            datetime.datetime(2023, 6, day),
            build_workbook(build_consumption_sheet(("F001", day))),
        )
        for day in (2, 1, 2)
    ]
    write_table(inbox, INBOX_FILES, versions)

    runs = [
        drain_inbox(str(inbox), store, CONSUMPTION_OPTIONS, str(outbox))
        for _ in range(2)
    ]

    assert [
        values(entries_df, "inserted", "skipped", "inserted_total")
        for entries_df in runs
    ] == [[(1, 0, 2)], []]
    assert [path.read_bytes() for path in outbox.rglob("*.xlsx")] == [versions[0][2]]


def test_retry_failed_reprocesses_unchanged_failed_file(spark, tmp_path):
    store = create_small_store(spark, tmp_path / "store")
    inbox = tmp_path / "inbox"
    write_inbox_file(
        inbox,
        "a-Feb_2017.xlsx",
        build_workbook(build_consumption_sheet(("F001", 1), ("F002", 2))),
    )
    write_inbox_file(
        inbox, "a-Mar_2017.xlsx", build_workbook(build_consumption_sheet(("F001", 3)))
    )
    drain_inbox(str(inbox), store, CONSUMPTION_OPTIONS)
    store.append(FACILITY, spark.sql("SELECT 2 AS facility_id, 'F002' AS mflcode"))

    drain_inbox(str(inbox), store, CONSUMPTION_OPTIONS, retry_failed=True)

    assert values(
        latest_entries(store), "file_name", "run_no", "status", "inserted", "skipped"
    ) == [
        ("a-Feb_2017.xlsx", 2, "completed", 1, 1),
        ("a-Mar_2017.xlsx", 1, "completed", 1, 0),
    ]


def test_files_with_unsafe_names_are_routed_to_outbox(spark, tmp_path):
    store = create_small_store(spark, tmp_path / "store")
    outbox = tmp_path / "site" / "outbox"
    names = ["x", "Failed_x.log", "../../../escape", "é" * 200]
    inbox_rows = [
        (name, datetime.datetime(2023, 6, 1), b"?" * size)
        for size, name in enumerate(names)
    ]
    write_table(tmp_path / "inbox.parquet", INBOX_FILES, inbox_rows)

    drain_inbox(
        str(tmp_path / "inbox.parquet"), store, CONSUMPTION_OPTIONS, str(outbox)
    )

    actual = values(
        list_routed_workbooks(store, str(outbox)),
        "size_bytes",
        "file_name",
        "log_lines",
    )
    assert actual == [(size, name, 1) for size, name in enumerate(names)]
    output_dirs = [
        path.parent for path in (tmp_path / "site").rglob("*") if path.is_file()
    ]
    assert output_dirs == [outbox / "run-00001" / "failed"] * 8


def test_empty_inbox_returns_no_entries(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = create_small_store(spark, tmp_path / "store")
    assert drain_inbox(
        str(tmp_path / "inbox"),
        store,
        LoadOptions([ORDERING_POINTS]),
        str(tmp_path / "out"),
    ).isEmpty()
