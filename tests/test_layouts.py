"""Tests for configurable sheet layouts."""

from dataclasses import replace

import pytest

from medtally import layouts
from medtally.layouts import Layout
from medtally.plans.checks import LoadOptions, resolve_against_store
from tests.support.building import SheetWithExtent
from tests.support.comparing import values
from tests.support.small_store import (
    ALFA,
    BRAVA,
    build_consumption_sheet,
    decoded,
    create_small_store,
)


@pytest.mark.parametrize(
    "change",
    [
        {"target": "vaccines"},
        {"fields": {}},
        {"fields": {"mflcode": 3, "drug_name": 2}},
        {"measures": {"issue_total": 0}},
        {"measures": {"total": -1}},
        {"row_id_col": 0},
        {"fields": {"mflcode": 3, "drug_name": 2, "pack_size": 4}, "headers": {}},
    ],
)
def test_rejects_invalid_layout(change):
    with pytest.raises(ValueError, match="Facility Cons"):
        replace(layouts.CONSUMPTION, **change)


def test_rejects_multiple_layouts_for_one_sheet():
    with pytest.raises(ValueError, match="more than one layout"):
        layouts.sheet_names(
            [layouts.CONSUMPTION, replace(layouts.CONSUMPTION, target="stock")]
        )


def test_rejects_conflicting_load_options():
    with pytest.raises(ValueError, match="null id"):
        LoadOptions(keep_unresolved=True, replace_stored=True)


def test_transposed_and_standard_layouts_load_in_one_pass(spark, tmp_path):
    transposed = Layout(
        sheet="By drug",
        target="stock",
        first_row=2,
        fields={"drug_name": 1, "pack_size": 2, "period_month": 3},
        headers={"mflcode": 1},
        first_col=4,
        measures={"total": 1},
        skip_last_row=False,
        skip_last_col=False,
    )
    sheet = {
        1: [None, None, None, "F001", None, "F001"],
        2: [ALFA, 60, "MAR", 0, 4, 0],
        3: [BRAVA, 100, "apr", 0, 5],
    }
    rows = decoded(
        spark,
        {"a-Jan_2020.xlsx": {"By drug": sheet, **build_consumption_sheet(("F001", 9))}},
    )

    records = resolve_against_store(
        rows, create_small_store(spark, tmp_path), [layouts.CONSUMPTION, transposed]
    )

    assert values(
        records, "target", "facility_id", "drug_id", "period_month", "total", "reason"
    ) == [
        ("consumption", 1, 1, "Jan", 9, None),
        ("stock", 1, 1, "Mar", None, "short_block"),
        ("stock", 1, 1, "Mar", 4, None),
        ("stock", 1, 2, "Apr", None, "short_block"),
        ("stock", 1, 2, "Apr", 5, None),
    ]


def test_declared_extent_determines_last_row(spark, tmp_path):
    sheet = {
        7: [None, None, None, ALFA],
        8: [None, None, None, 60],
        9: [1, None, "F001", 1],
        10: [2, None, "F001", 2],
    }
    extents = {
        "exact": (10, 5),
        "longer": (11, 5),
        "shorter": (9, 5),
        "narrow": (11, 4),
    }
    files = {
        f"{name}-Jan_2020": {layouts.CONSUMPTION.sheet: SheetWithExtent(sheet, *size)}
        for name, size in extents.items()
    }

    records = resolve_against_store(
        decoded(spark, files),
        create_small_store(spark, tmp_path),
        [layouts.CONSUMPTION],
    )

    expected = [("exact-Jan_2020", 1), ("longer-Jan_2020", 1), ("longer-Jan_2020", 2)]
    assert values(records, "file_name", "total") == expected
