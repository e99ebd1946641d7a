"""End-to-end workbook ingestion tests, checked against the row-by-row reference loader."""

import datetime
import hashlib
from collections import Counter

import pytest

from medtally.layouts import STANDARD_LAYOUTS, sheet_names
from medtally.plans.ingest import drain_inbox
from medtally.sources.store import Store
from tests.support.building import write_inbox_file
from tests.support.comparing import assert_same_rows
from tests.support.one_by_one import (
    ReferenceLoader,
    build_grids_from_rows,
    select_columns,
)
from tests.support.plain_xlsx import read_cells


def cells(model: ReferenceLoader):
    for file in model.tables["inbox_files"]:
        for cell in read_cells(file["file_bytes"], sheet_names(STANDARD_LAYOUTS)) or []:
            row = (
                *cell["place"],
                *(cell["formula"] or cell["value"]),
                *cell["declared"],
            )
            columns = (
                "row_no",
                "col_no",
                "kind",
                "cell_text",
                "declared_rows",
                "declared_cols",
            )
            yield file | cell | dict(zip(columns, row))


def one_run(model: ReferenceLoader):
    return model.ingest(model.tables["inbox_files"]).values()


def one_run_with_saved_results(model: ReferenceLoader):
    return model.ingest(model.tables["inbox_files"], saved_results=True).values()


def two_runs(model: ReferenceLoader):
    cutoff = datetime.datetime(2023, 7, 1)
    for run_no in (1, 2):
        files = [
            file
            for file in model.tables["inbox_files"]
            if (file["modified_at"] < cutoff) == (run_no == 1)
        ]
        for entry in model.ingest(files).values():
            entry["run_no"] = run_no
            yield entry


def files_that_add_rows_in_turn(model: ReferenceLoader):
    return [entry for entry in model.ingest_in_turn() if entry["inserted"]]


def filed_copies(model: ReferenceLoader):
    entries = model.ingest(model.tables["inbox_files"])
    for file in model.tables["inbox_files"]:
        name = file["file_name"]
        entry = entries[file["file_name"]]
        yield {
            "file_name": name,
            "folder": entry["status"],
            "size_bytes": len(file["file_bytes"]),
            "sha256": hashlib.sha256(file["file_bytes"]).hexdigest(),
            "log_name": f"Failed_{name}.log" if entry["status"] == "failed" else None,
            "log_lines": 1 if entry["file_error"] else entry["rejected"],
        }


def backlog_outcomes(model: ReferenceLoader):
    for record in model.load(build_grids_from_rows(model.tables["sheet_rows"])):
        yield vars(record) | {
            "sheet_name": record.layout.sheet,
            "target": record.layout.target,
        }


def retry_after_repair(model: ReferenceLoader):
    grids = build_grids_from_rows(model.tables["sheet_rows"])
    initial_rejects = Counter(
        record.file_name for record in model.load(grids) if record.reason
    )
    model.keep_lowest_ids()
    retried = model.load(
        {
            sheet_key: grid
            for sheet_key, grid in grids.items()
            if sheet_key[0] in initial_rejects
        }
    )
    assert any(record.outcome == "inserted" for record in retried)
    outcome_counts = Counter((record.file_name, record.outcome) for record in retried)
    for name, rejected in initial_rejects.items():
        yield {
            "file_name": name,
            "rejected_before": rejected,
            **{
                outcome: outcome_counts[name, outcome]
                for outcome in ("inserted", "skipped", "rejected")
            },
            "status": "failed" if outcome_counts[name, "rejected"] else "completed",
        }


EXPECTED_RESULT_BUILDERS = {
    "retry_failed_workbooks": retry_after_repair,
    "ingest_incremental": two_runs,
    "route_workbooks": filed_copies,
    "ingest_inbox": one_run,
    "ingest_formula_results": one_run_with_saved_results,
    "ingest_inbox_stream": files_that_add_rows_in_turn,
    "ingest_backlog": backlog_outcomes,
    "stream_reject_counts": ReferenceLoader.verdict_counts,
    "decode_workbooks": cells,
}


@pytest.mark.parametrize("name", EXPECTED_RESULT_BUILDERS)
def test_query_matches_reference_loader(results, data_dir, name):
    result = results[name].result()
    assert_same_rows(
        result,
        select_columns(
            EXPECTED_RESULT_BUILDERS[name](ReferenceLoader(data_dir)),
            *result.column_names,
        ),
    )


def test_folder_inbox_handles_empty_files_hidden_files_and_special_characters(
    spark, odd_dir, tmp_path
):
    model = ReferenceLoader(odd_dir)
    for file in model.tables["inbox_files"]:
        write_inbox_file(tmp_path / "in box", file["file_name"], file["file_bytes"])
    write_inbox_file(
        tmp_path / "in box" / "archive", "old-Jan_2020.xlsx", b"in a subfolder"
    )

    entries = drain_inbox(
        str(tmp_path / "in box"), Store(spark, str(tmp_path / "my store"), odd_dir)
    )

    columns = (
        "file_name",
        "status",
        "file_error",
        "inserted",
        "skipped",
        "rejected",
        "inserted_total",
    )
    assert_same_rows(entries.select(*columns), select_columns(one_run(model), *columns))
