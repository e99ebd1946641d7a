"""Tests for the command-line interface."""

import tomllib
from pathlib import Path

import pyarrow.parquet as pq

from medtally.cli import main
from medtally.layouts import STANDARD_LAYOUTS, Layout
from medtally.queries.catalogue import all_queries
from medtally.sources.store import Store
from medtally.tables import DRUG_TOTALS
from tests.support.building import write_inbox_file, build_workbook
from tests.support.small_store import ALFA, create_small_store

SETTINGS_TOML = """
[[layout]]
sheet = "Used"
target = "consumption"
first_row = 3
fields = { mflcode = 1 }
headers = { drug_name = 1, pack_size = 2 }
first_col = 2
measures = { total = 0 }
skip_last_row = false
skip_last_col = false
"""


def test_cli_end_to_end_with_custom_layout(spark, tmp_path, capsys):
    store_dir = create_small_store(spark, tmp_path / "store").folder
    inbox = tmp_path / "inbox"
    settings = tmp_path / "form.toml"
    settings.write_text(SETTINGS_TOML)
    for command, month, total in (("ingest", "Feb", 7), ("watch", "Mar", None)):
        sheet = {1: [None, ALFA], 2: [None, 60], 3: ["F001", total]}
        write_inbox_file(inbox, f"a-{month}_2017.xlsx", build_workbook({"Used": sheet}))
        main(
            [
                command,
                str(inbox),
                store_dir,
                "--settings",
                str(settings),
                "--blank-as-zero",
            ]
        )
    assert "completed  a-Feb_2017.xlsx\n" in capsys.readouterr().out

    main(["compact", store_dir])
    main(["export", store_dir, str(tmp_path / "csv")])
    main(
        [
            "query",
            "export_yearly_consumption",
            store_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )

    (yearly_row,) = pq.read_table(tmp_path / "result").to_pylist()
    assert (
        yearly_row["m01"],
        yearly_row["m02"],
        yearly_row["m03"],
        yearly_row["m04"],
    ) == (5, 7, 0, None)
    assert ",5,7,0,," in next((tmp_path / "csv").rglob("*.csv")).read_text()
    current_files = Store.open(spark, store_dir).read(DRUG_TOTALS).inputFiles()
    assert all("/version=3/mode=replace/" in path for path in current_files)

    main(
        [
            "withdraw",
            str(inbox),
            store_dir,
            "a-Mar_2017.xlsx",
            "--settings",
            str(settings),
        ]
    )
    main(["status", store_dir])
    assert capsys.readouterr().out.endswith(
        "completed  a-Feb_2017.xlsx\nwithdrawn  a-Mar_2017.xlsx\n"
    )


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_example_settings_match_standard_layouts():
    settings = tomllib.loads(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    assert tuple(Layout(**entry) for entry in settings["layout"]) == STANDARD_LAYOUTS
