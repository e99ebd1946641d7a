"""A simple DOM-based XLSX reader, used as a reference implementation for the streaming reader."""

import datetime
import io
import posixpath
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.building import column_letters

_COLUMN_NUMBERS = {column_letters(number): number for number in range(1, 16_385)}


def read_cells(content: bytes, sheet_names: list[str]) -> list[dict] | None:
    """Return one dict per cell with its ``value`` and ``formula``, or None if the file is unreadable."""
    try:
        return list(_cells(zipfile.ZipFile(io.BytesIO(content)), sheet_names))
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None


def _cells(archive: zipfile.ZipFile, sheet_names: list[str]):
    def read_elements(member: str, tag: str):
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    workbook_path = (
        read_elements("_rels/.rels", "Relationship")[0]
        .getAttribute("Target")
        .lstrip("/")
    )
    folder, name = posixpath.split(workbook_path)
    members = {}
    for rel in read_elements(f"{folder}/_rels/{name}.rels", "Relationship"):
        member = posixpath.join(folder, rel.getAttribute("Target")).lstrip("/")
        members[rel.getAttribute("Id")] = members[
            rel.getAttribute("Type").split("/")[-1]
        ] = member
    string_items = (
        read_elements(members["sharedStrings"], "si")
        if "sharedStrings" in members
        else []
    )
    shared_strings = [_get_element_text(item, "t") for item in string_items]
    date_formats = {"14"} | {
        num_format.getAttribute("numFmtId")
        for num_format in read_elements(members["styles"], "numFmt")
        if "yy" in num_format.getAttribute("formatCode")
    }
    is_date = [
        style.getAttribute("numFmtId") in date_formats
        for style in read_elements(members["styles"], "xf")
    ]

    def parse_value(cell):
        cell_type = cell.getAttribute("t") or "n"
        text = _get_element_text(cell, "v")
        if cell_type == "inlineStr":
            return "text", _get_element_text(cell, "t")
        if text is None:
            return None
        if cell_type == "s":
            return "text", shared_strings[int(text)]
        if cell_type == "b":
            return "bool", str(text == "1")
        if (
            cell_type == "n"
            and cell.hasAttribute("s")
            and is_date[int(cell.getAttribute("s"))]
        ):
            return "date", str(
                datetime.datetime(1899, 12, 30) + datetime.timedelta(float(text))
            )
        return {"n": "number", "str": "text", "e": "error", "d": "date"}[
            cell_type
        ], text

    for sheet in read_elements(workbook_path, "sheet"):
        if sheet.getAttribute("name") in sheet_names:
            member = members[sheet.getAttribute("r:id")]
            dimensions = [
                _parse_cell_reference(item.getAttribute("ref").split(":")[-1])
                for item in read_elements(member, "dimension")
            ]
            for cell in read_elements(member, "c"):
                formula = _get_element_text(cell, "f")
                if formula is not None or parse_value(cell):
                    yield {
                        "sheet_name": sheet.getAttribute("name"),
                        "place": _parse_cell_reference(cell.getAttribute("r")),
                        "declared": dimensions[0] if dimensions else (None, None),
                        "value": parse_value(cell),
                        "formula": (
                            None if formula is None else ("formula", "=" + formula)
                        ),
                    }


def _get_element_text(parent, tag: str) -> str | None:
    elements = parent.getElementsByTagName(tag)
    return (
        "".join(node.data for element in elements for node in element.childNodes)
        if elements
        else None
    )


def _parse_cell_reference(reference: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"([A-Z]+)(\d+)", reference).groups()
    return int(digits), _COLUMN_NUMBERS[letters]
