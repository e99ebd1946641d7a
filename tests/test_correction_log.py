"""Tests for reading and counting corrections from the change log."""

import pytest

from medtally.layouts import CONSUMPTION
from medtally.plans.checks import LoadOptions
from medtally.plans.corrections import read_run_changes
from medtally.plans.loads import LoadRun, load_reports
from medtally.tables import DRUG_TOTALS
from tests.support.comparing import values
from tests.support.small_store import (
    SimulatedWriteError,
    build_consumption_sheet,
    decoded,
    fail_on_write,
    create_small_store,
)

CORRECTION_OPTIONS = LoadOptions([CONSUMPTION], replace_stored=True)
DUPLICATE_ROWS = [(1, 1, "consumption", 2017, "Jan", 5)] * 2
REPORTS = {
    "a-Jan_2017.xlsx": build_consumption_sheet(("F001", 7)),
    "a-Feb_2017.xlsx": build_consumption_sheet(("F001", 8)),
}


def test_uninterrupted_run_changes_are_read_without_shuffle(spark, tmp_path, capsys):
    store = create_small_store(spark, tmp_path, drug_totals=DUPLICATE_ROWS)
    run = LoadRun(decoded(spark, REPORTS), store, CORRECTION_OPTIONS).execute()
    for changes in (
        read_run_changes(store, DRUG_TOTALS, run.run_no),
        run.stored(DRUG_TOTALS),
    ):
        assert values(changes, "total") == [(7,), (8,)]
        changes.explain()
        assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("after_writing", [False, True])
def test_retried_merge_counts_each_change_once(spark, tmp_path, after_writing):
    store = create_small_store(spark, tmp_path, drug_totals=DUPLICATE_ROWS)
    rows = decoded(spark, REPORTS)
    with pytest.raises(SimulatedWriteError):
        load_reports(
            rows, fail_on_write(store, "drug_totals", after_writing), CORRECTION_OPTIONS
        )
    assert values(
        load_reports(rows, store, CORRECTION_OPTIONS), "inserted", "inserted_total"
    ) == [(1, 7), (1, 8)]
    assert values(read_run_changes(store, DRUG_TOTALS, 1), "action", "total") == [
        ("inserted", 8),
        ("updated", 7),
    ]
