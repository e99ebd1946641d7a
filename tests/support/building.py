"""Helpers for building sheets, workbooks and Parquet table directories from plain Python values.

A sheet is a dict mapping row numbers to lists of values. ``None`` is a blank cell, a ``(kind, text)`` pair
is used as a cell without conversion, and a ``Formula`` may include a cached result.
"""

import datetime
import io
import os
import zipfile
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from medtally.tables import (
    DIMENSION_TABLES,
    FACT_TABLES,
    INBOX_FILES,
    PROVENANCE_COLUMNS,
    SHEET_ROWS,
    Table,
)

INPUT_TABLES = (INBOX_FILES, SHEET_ROWS, *DIMENSION_TABLES, *FACT_TABLES)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    SHEET_ROWS.columns["cells"]: pa.list_(
        pa.struct([("kind", pa.string()), ("text", pa.string())])
    ),
}


class Formula(NamedTuple):
    text: str
    result: object = None


class SheetWithExtent(NamedTuple):
    """A sheet with an explicitly declared last row and column."""

    rows: dict
    last_row: int
    last_col: int


def as_cell(value):
    if isinstance(value, Formula):
        return "formula", "=" + value.text
    if value is None or isinstance(value, tuple):
        return value
    kind = (
        "bool"
        if isinstance(value, bool)
        else "text" if isinstance(value, str) else "number"
    )
    return kind, str(value)


def sheet_rows(workbooks: dict[str, dict]) -> list[tuple]:
    """Build ``sheet_rows`` table rows from workbooks keyed by file name, then sheet name."""
    sheet_rows = []
    for file_name, sheets in workbooks.items():
        for sheet_name, sheet in sheets.items():
            rows, *extent = (
                sheet if isinstance(sheet, SheetWithExtent) else (sheet, None, None)
            )
            sheet_rows += [
                (file_name, sheet_name, row_no, *extent, list(map(as_cell, row)))
                for row_no, row in rows.items()
            ]
    return sheet_rows


def write_table(path: Path, table: Table, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in input_columns(table).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_table(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
        for table in INPUT_TABLES
    }


def input_columns(table: Table) -> dict[str, str]:
    excluded_columns = PROVENANCE_COLUMNS if "run_no" in table.columns else ()
    return {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in excluded_columns
    }


def write_inbox_file(
    folder: Path,
    name: str,
    content: bytes,
    modified_at: datetime.datetime | None = None,
) -> None:
    """Write a file to an inbox directory, optionally setting its modification time (UTC)."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)
    if modified_at:
        timestamp = modified_at.replace(tzinfo=datetime.UTC).timestamp()
        os.utime(folder / name, (timestamp, timestamp))


def build_workbook(sheets: dict[str, dict]) -> bytes:
    """Build an xlsx file containing the given sheets."""
    return build_xlsx_package(
        {name: _sheet_xml(sheet) for name, sheet in sheets.items()}
    )


def build_xlsx_package(
    sheets: dict[str, str], strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build an xlsx file from XML fragments for the worksheets, shared strings, styles and workbook settings."""
    parts = {
        f"sheet{i}": ("worksheet", "worksheet", xml)
        for i, xml in enumerate(sheets.values())
    }
    parts |= {
        "words": ("sharedStrings", "sst", strings),
        "looks": ("styles", "styleSheet", styles),
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="sheet{i}"/>'
        for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        members = {
            "_rels/.rels": _links({"main": ("officeDocument", "/book/main.xml")}),
            "book/main.xml": _xml_document(
                "workbook", f"{settings}<sheets>{sheets_xml}</sheets>"
            ),
            "book/_rels/main.xml.rels": _links(
                {
                    part_id: (part[0], f"{part_id}.xml")
                    for part_id, part in parts.items()
                }
            ),
            **{
                f"book/{part_id}.xml": _xml_document(root, xml)
                for part_id, (_, root, xml) in parts.items()
            },
        }
        for name, xml in members.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def column_letters(col_no: int) -> str:
    quotient, remainder = divmod(col_no - 1, 26)
    return (
        column_letters(quotient) if quotient else ""
    ) + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[remainder]


def _xml_document(root: str, xml: str) -> str:
    return (
        f'<{root} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{xml}</{root}>'
    )


def _links(targets: dict[str, tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def _sheet_xml(sheet) -> str:
    dimension_xml = ""
    if isinstance(sheet, SheetWithExtent):
        sheet, dimension_xml = (
            sheet.rows,
            f'<dimension ref="A1:{column_letters(sheet.last_col)}{sheet.last_row}"/>',
        )
    rows = []
    for row_no, row in sorted(sheet.items()):
        cells = (
            _cell_xml(f"{column_letters(col_no)}{row_no}", value)
            for col_no, value in enumerate(row, 1)
        )
        rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return f"{dimension_xml}<sheetData>{''.join(rows)}</sheetData>"


def _cell_xml(cell_ref: str, value) -> str:
    formula = ""
    if isinstance(value, Formula):
        formula = f"<f>{escape(value.text)}</f>"
        value = value.result
    if value is None:
        return f'<c r="{cell_ref}">{formula}</c>'
    kind, text = as_cell(value)
    text = escape(text, {"\r": "&#13;"})
    if kind == "text" and not formula:
        return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    type_code = {"text": "str", "number": "n", "bool": "b", "error": "e", "date": "d"}[
        kind
    ]
    return f'<c r="{cell_ref}" t="{type_code}">{formula}<v>{int(text == "True") if kind == "bool" else text}</v></c>'
