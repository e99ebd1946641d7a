"""Tests for decoding workbooks from a folder. All files, including the corrupt ones, are synthetic."""

import re

import pytest

from medtally.layouts import CONSUMPTION
from medtally.plans import ingest
from medtally.plans.checks import LoadOptions
from medtally.sources.inbox import open_inbox
from medtally.sources.staging import materialize
from medtally.sources.workbooks import decode_workbooks
from tests.support.building import write_inbox_file, build_workbook
from tests.support.comparing import values
from tests.support.small_store import build_consumption_sheet, create_small_store

WORKBOOK_BYTES = build_workbook(build_consumption_sheet(("F001", 3)))
FILES = {
    "a-Feb_2017.xlsx": WORKBOOK_BYTES,
    "b é%20-Mar_2017.xlsx": WORKBOOK_BYTES[:100],
    "c-Apr_2017.xlsx": b"",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        write_inbox_file(tmp_path / "pending", name, content)
    return tmp_path / "pending"


def test_decoding_uses_one_python_operator_and_is_skipped_when_idle(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def decode_and_explain(*args, **kwargs):
        rows = decode_workbooks(*args, **kwargs)
        rows.explain()
        return rows

    def run_ingestion() -> tuple[list, list]:
        entries = ingest.drain_inbox(str(folder), store, LoadOptions([CONSUMPTION]))
        return values(entries, "inserted"), re.findall(
            "EvalPython|MapInArrow", capsys.readouterr().out
        )

    store = create_small_store(spark, tmp_path / "store")
    monkeypatch.setattr(ingest, "decode_workbooks", decode_and_explain)
    assert run_ingestion() == ([(0,), (0,), (1,)], ["MapInArrow"])
    assert run_ingestion() == ([], [])


def test_in_place_decoding_matches_fetched_and_skips_deleted_files(spark, folder):
    write_inbox_file(folder, "gone-May_2017.xlsx", WORKBOOK_BYTES)
    inbox = open_inbox(spark, str(folder))
    sheets = [CONSUMPTION.sheet]
    listing = materialize(inbox.listing)
    (folder / "gone-May_2017.xlsx").unlink()

    in_place_rows = decode_workbooks(
        inbox.for_decoding(listing), sheets, folder=inbox.folder
    ).collect()

    assert {row.file_name for row in in_place_rows} == set(FILES)
    assert sorted(in_place_rows, key=repr) == sorted(
        decode_workbooks(inbox.fetch(listing), sheets).collect(), key=repr
    )
