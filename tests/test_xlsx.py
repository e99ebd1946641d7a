"""Tests for workbook decoding. The malformed files in this module are intentionally corrupt."""

import datetime
import io
import random
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medtally.sources.workbooks import decode_workbooks, workbook_cells
from medtally.sources.xlsx import SharedStrings, Workbook
from medtally.tables import INBOX_FILES
from tests.support.building import (
    SheetWithExtent,
    Formula,
    as_cell,
    build_xlsx_package,
    build_workbook,
)
from tests.support.comparing import values

STYLES_XML = """
<numFmts>
  <numFmt numFmtId="164" formatCode="mmm\\-yy"/>
  <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;\\m_d"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def first_row(cells_xml: str, saved_results: bool = False, **parts: str) -> list:
    content = build_xlsx_package(
        {"S": f"<sheetData><row>{cells_xml}</row></sheetData>"}, **parts
    )
    return list(Workbook(content, saved_results).rows(["S"]))[1][4]


def inbox(spark, files: dict[str, bytes]):
    arrival_time = datetime.datetime(2023, 6, 1)
    return spark.createDataFrame(
        [(name, arrival_time, content) for name, content in files.items()],
        INBOX_FILES.schema,
    )


def test_concatenates_rich_text_runs_and_drops_phonetic_guides():
    strings = "<si><t/></si><si><r><rPr><b/></rPr><t>Bo</t></r><r><t>ld &amp; </t></r><rPh><t>guide</t></rPh></si>"
    cells = '<c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>'
    assert first_row(cells, strings=strings) == [
        ("text", "Bold & "),
        ("text", ""),
        ("text", "ab"),
    ]


def test_decodes_numbers_booleans_errors_and_formatted_blanks():
    cells = '<c r="B1"><v>60.0</v></c><c t="b"><v>0</v></c><c t="e"><v>#REF!</v></c><c s="3"/><c r="Z1"><v/></c>'
    assert first_row(cells) == [
        None,
        ("number", "60.0"),
        ("bool", "False"),
        ("error", "#REF!"),
    ]


@pytest.mark.parametrize(
    ("style", "serial", "cell"),
    [
        (1, "45047.75", ("date", "2023-05-01 18:00:00")),
        (2, "45047", ("date", "2023-05-01 00:00:00")),
        (1, "59", ("date", "1900-02-28 00:00:00")),
        (1, "61", ("date", "1900-03-01 00:00:00")),
        (1, "1E+30", ("number", "1E+30")),
        (3, "45047", ("number", "45047")),
        (0, "45047", ("number", "45047")),
    ],
)
def test_decodes_date_serials_by_cell_style(style, serial, cell):
    assert first_row(f'<c s="{style}"><v>{serial}</v></c>', styles=STYLES_XML) == [cell]


def test_supports_1904_date_system():
    cells = first_row(
        '<c s="1"><v>1</v></c>',
        styles=STYLES_XML,
        settings='<workbookPr date1904="1"/>',
    )
    assert cells == [("date", "1904-01-02 00:00:00")]


def test_reads_formulas_as_text_or_saved_results():
    content = build_workbook(
        {
            "S": {
                1: [
                    Formula("1+1", 2),
                    Formula('"a"', "a"),
                    Formula("1=1", True),
                    Formula("A1"),
                ]
            }
        }
    )
    as_text, as_results = (
        list(Workbook(content, saved).rows(["S"]))[1][4:] for saved in (False, True)
    )
    assert as_text == (
        [
            ("formula", "=1+1"),
            ("formula", '="a"'),
            ("formula", "=1=1"),
            ("formula", "=A1"),
        ],
        4,
        1,
    )
    assert as_results == (
        [("number", "2"), ("text", "a"), ("bool", "True"), ("formula", None)],
        4,
        1,
    )


def test_keeps_cells_beyond_declared_extent():
    rows = list(
        Workbook(
            build_workbook(
                {"S": SheetWithExtent({9: [None, None, 1]}, 2, 28), "T": {1: [1]}}
            )
        ).rows(["S", "U"])
    )
    assert rows == [
        ("S", 0, None, None, [], 0, 0),
        ("S", 9, 2, 28, [None, None, ("number", "1")], 0, 0),
    ]


def test_streams_large_sheet_correctly():
    sheet = {row_no: [row_no, "text"] for row_no in range(1, 11_000)}
    rows = list(
        Workbook(build_workbook({"S": SheetWithExtent(sheet, 5, 2)})).rows(["S"])
    )[1:]
    assert rows == [
        ("S", row_no, 5, 2, list(map(as_cell, row)), 0, 0)
        for row_no, row in sheet.items()
    ]


@pytest.mark.parametrize("padding", [0, 2 << 20])
def test_decoded_rows_are_independent_of_sheet_size(padding):
    rows = '<row r="2"><c><v>2</v></c></row><row r="1"><c><v>1</v></c></row>'
    control = '<controls xmlns:xdr="urn:drawing"><xdr:row>1</xdr:row></controls>'
    content = build_xlsx_package(
        {
            "S": f'<sheetData>{rows}</sheetData>{" " * padding}{control}<dimension ref="A1:C7"/>'
        }
    )
    assert [row[1:4] for row in Workbook(content).rows(["S"])] == [
        (0, None, None),
        (2, 7, 3),
        (1, 7, 3),
    ]


@pytest.mark.parametrize(
    ("first", "filled"),
    [
        ("SUM(D9:Z20)*$A1+B$2-$C$3", "SUM(E11:AA22)*$A3+C$2-$C$3"),
        ("SUM(A:$B,1:$2)", "SUM(B:$B,3:$2)"),
        (
            "LOG10(A1)&\"A1\"&'Q1 A1'!A1&FY23!A1&1E5&Table1[A1]",
            "LOG10(B3)&\"A1\"&'Q1 A1'!B3&FY23!B3&1E5&Table1[A1]",
        ),
    ],
)
def test_shared_formula_shifts_relative_references(first, filled):
    rows = f'<row r="1"><c r="B1"><f t="shared" si="0" ref="B1:C3">{first.replace("&", "&amp;")}</f></c></row>'
    rows += '<row r="3"><c r="C3"><f t="shared" si="0"/></c></row>'
    decoded_rows = list(
        Workbook(build_xlsx_package({"S": f"<sheetData>{rows}</sheetData>"})).rows(
            ["S"]
        )
    )
    assert [row.cells[-1] for row in decoded_rows[1:]] == [
        ("formula", f"={first}"),
        ("formula", f"={filled}"),
    ]


def test_shared_strings_support_random_access_across_blocks():
    strings = [f"é{index}" * (index % 5) for index in range(500)]
    table = SharedStrings(strings, block_chars=40, open_blocks=2)
    indices = random.Random(0).sample(range(500), 500)
    assert [table[index] for index in indices] == [strings[index] for index in indices]
    with pytest.raises(IndexError):
        table[500]


TEXT_STRATEGY = st.text(
    st.characters(codec="utf-8", exclude_categories=["Cc", "Cn"])
    | st.sampled_from("\t\n\r")
)
CELL_VALUE_STRATEGY = (
    TEXT_STRATEGY
    | st.integers()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
)
ROW_STRATEGY = st.builds(
    lambda leading, last: [*leading, last],
    st.lists(st.none() | CELL_VALUE_STRATEGY, max_size=30),
    CELL_VALUE_STRATEGY,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 1_048_576), ROW_STRATEGY, max_size=5))
def test_sheet_round_trip_preserves_cells(sheet):
    decoded_rows = {
        row[1]: row[4]
        for row in Workbook(build_workbook({"S": sheet})).rows(["S"])
        if row[1]
    }
    assert decoded_rows == {
        row_no: list(map(as_cell, row)) for row_no, row in sheet.items()
    }


@pytest.mark.parametrize("cells_in_memory", [3, 1_000])
def test_unreadable_file_yields_no_cells_and_does_not_affect_other_files(
    spark, cells_in_memory
):
    rows = "".join(f"<row><c><v>{n}</v></c></row>" for n in range(20))
    valid_xml = f"<sheetData>{rows}</sheetData>"
    truncated_xml = f"<sheetData>{rows}<row><c>"
    non_xlsx_archive = io.BytesIO()
    with zipfile.ZipFile(non_xlsx_archive, "w") as archive:
        archive.writestr("scan.xml", "<scan/>")
    unreadable = {
        "empty": b"",
        "text": b"site,total",
        "other archive": non_xlsx_archive.getvalue(),
        "cut off": build_xlsx_package({"S": valid_xml})[:-40],
        "torn at the end": build_xlsx_package({"S": valid_xml, "T": truncated_xml}),
        "missing string": build_xlsx_package(
            {"S": '<sheetData><row><c t="s"><v>4</v></c></row></sheetData>'}
        ),
        "row twice": build_xlsx_package(
            {"S": '<sheetData><row r="1"/><row r="1"/></sheetData>'}
        ),
        "absurd column": build_xlsx_package(
            {"S": '<sheetData><row><c r="ZZZZZZZ1"><v>1</v></c></row></sheetData>'}
        ),
    }
    readable = {
        "sound": build_xlsx_package({"S": valid_xml}),
        "torn elsewhere": build_xlsx_package({"S": valid_xml, "Notes": truncated_xml}),
    }

    decoded_df = decode_workbooks(
        inbox(spark, unreadable | readable), ["S", "T"], cells_in_memory=cells_in_memory
    )

    assert values(decoded_df.filter("damage IS NOT NULL"), "file_name") == [
        (name,) for name in sorted(unreadable)
    ]
    cells = values(workbook_cells(decoded_df), "file_name", "row_no", "cell_text")
    assert cells == [(name, n + 1, str(n)) for name in readable for n in range(20)]


def test_random_corruption_does_not_fail_job(spark):
    rng, files = random.Random(0), {}
    cells = '<c r="A1" s="1"><v>45047</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="b"><f>A1</f><v>1</v></c>'
    sheet = f'<dimension ref="A1:C1"/><sheetData><row r="1">{cells}</row></sheetData>'
    for index in range(1_000):
        offset = rng.randrange(len(sheet))
        noise = rng.choice(["", "9" * 12, "-", "é", "e", "d", " ", "<"])
        content = bytearray(
            build_xlsx_package(
                {"S": sheet[:offset] + noise + sheet[offset + 1 :]},
                "<si><t>a</t></si>",
                STYLES_XML,
            )
        )
        if index % 2:
            content[rng.randrange(len(content))] = rng.randrange(256)
        files[str(index)] = bytes(content)

    decoded_df = decode_workbooks(inbox(spark, files), ["S"])

    errors_by_file = dict(
        values(decoded_df.filter("sheet_name IS NULL"), "file_name", "damage")
    )
    files_with_cells = {
        name for (name,) in values(workbook_cells(decoded_df), "file_name")
    }
    assert errors_by_file.keys() == files.keys()
    assert files_with_cells and not any(
        errors_by_file[name] for name in files_with_cells
    )
