"""Parse the cells of a single xlsx file (ECMA-376). This code runs inside Spark tasks."""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_COLUMNS, MAX_ROWS = 16_384, 1_048_576

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_CODES = re.compile("[dmyhs]", re.IGNORECASE)
_LAST_CELL_PATTERN = re.compile(r"([A-Za-z]{1,3})\$?([0-9]{1,9})\Z")

# Captures cell, column range and row range references in a formula. Quoted or bracketed text is matched to skip it.
_COLUMN, _ROW = r"\$?[A-Z]{1,3}", r"\$?[0-9]{1,7}"
_REFERENCE_PATTERN = re.compile(
    rf"""  "[^"]*" | '[^']*' | \[[^\]]*\]
    | (?<![\w.$]) ({_COLUMN}{_ROW} | {_COLUMN}:{_COLUMN} | {_ROW}:{_ROW}) (?![\w.(!\[])""",
    re.VERBOSE,
)
_COORDINATE_PATTERN = re.compile(f"{_COLUMN}|{_ROW}")

Cell = tuple[str, str | None]


class Row(NamedTuple):
    """A worksheet row. Field order matches the schema of the decoded table."""

    sheet_name: str
    row_no: int
    declared_rows: int | None
    declared_cols: int | None
    cells: list[Cell | None]
    formula_cells: int
    unsaved_formulas: int


class SharedStrings:
    """A workbook's shared string table, block-compressed to use about as much memory as it does space on disk.

    Strings are indexed in order of first use, so a sheet rarely needs more than a few blocks at a time.
    """

    def __init__(
        self, strings: Iterable[str], block_chars: int = 1 << 16, open_blocks: int = 256
    ) -> None:
        self._starts, self._last_block = [0], []
        compressed, char_count = [], 0
        for string in strings:
            self._last_block.append(string)
            if (char_count := char_count + len(string) + 1) >= block_chars:
                # NUL is a safe delimiter because XML cannot contain it.
                compressed.append(
                    zlib.compress("\0".join(self._last_block).encode(), 1)
                )
                self._starts.append(self._starts[-1] + len(self._last_block))
                self._last_block, char_count = [], 0
        self._unpack = lru_cache(open_blocks)(
            lambda block: zlib.decompress(compressed[block]).decode().split("\0")
        )

    def __getitem__(self, number: int) -> str:
        block = bisect_right(self._starts, number) - 1
        return (
            self._last_block if number >= self._starts[-1] else self._unpack(block)
        )[number - self._starts[block]]


class Workbook:
    """An xlsx file reader. With ``saved_results``, formula cells return their cached value instead of the formula."""

    def __init__(self, content: bytes, saved_results: bool = False) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._saved_results = saved_results
        self._column_numbers: dict[str, int] = {}

        workbook_path = dict(self._relationships("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = ElementTree.fromstring(self._archive.read(workbook_path))
        if _local_name(root.tag) != "workbook":
            raise ValueError("the document is no workbook")
        self._links = self._relationships(workbook_path)
        sheets = [
            {_local_name(k): v for k, v in item.items()}
            for item in root.iterfind("{*}sheets/{*}sheet")
        ]
        self._sheet_links = {sheet.get("name"): sheet.get("id") for sheet in sheets}
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )

        parts = dict(self._links.values())
        members = set(self._archive.namelist())
        strings_path = parts.get("sharedStrings", "xl/sharedStrings.xml")
        styles_path = parts.get("styles", "xl/styles.xml")
        self._strings = SharedStrings(
            map(
                _join_text_runs,
                self._stream(strings_path, "si") if strings_path in members else (),
            )
        )
        self._date_styles = (
            _date_styles(self._archive.read(styles_path))
            if styles_path in members
            else set()
        )

    def rows(self, sheet_names: Collection[str]) -> Iterator[Row]:
        """Yield the non-empty rows of the named sheets, starting each sheet with an empty marker row numbered 0."""
        for name, rel_id in self._sheet_links.items():
            if name in sheet_names:
                yield Row(name, 0, None, None, [], 0, 0)
                yield from self._sheet_rows(name, self._links[rel_id][1])

    def _sheet_rows(self, name: str, path: str) -> Iterator[Row]:
        extent = None
        row_no = 0
        seen_rows = set()
        shared_formulas = {}
        for element in self._stream(path, "dimension", "row"):
            if element.tag.endswith("dimension"):
                extent = extent or _parse_extent(element)
                continue
            # If no dimension element precedes the rows, it may still appear after them.
            extent = extent or _parse_extent(
                next(self._stream(path, "dimension", dropping=["row"]), None)
            )
            row_no = int(element.get("r") or row_no + 1)
            if not 0 < row_no < 2**31 or row_no in seen_rows:
                raise ValueError(f"sheet {name!r} has a misnumbered row {row_no}")
            seen_rows.add(row_no)
            cells, formula_count, unsaved_count = self._cells(
                element, row_no, shared_formulas
            )
            if cells:
                yield Row(name, row_no, *extent, cells, formula_count, unsaved_count)

    def _cells(
        self, row: Element, row_no: int, shared_formulas: dict
    ) -> tuple[list[Cell | None], int, int]:
        namespace = _namespace(row)
        cells: list[Cell | None] = []
        col_no = formula_count = unsaved_count = 0
        for element in row.findall(namespace + "c"):
            letters = element.get("r", "").rstrip("0123456789")
            col_no = self._column(letters) if letters else col_no + 1
            cell = self._value(element, namespace)
            formula = element.find(namespace + "f")
            if formula is not None:
                formula_count += 1
                unsaved_count += cell is None
                if self._saved_results:
                    # A formula with no cached value is blank but still counts towards the sheet's extent.
                    cell = cell or ("formula", None)
                else:
                    cell = "formula", "=" + _formula_text(
                        formula, row_no, col_no, shared_formulas
                    )
            if cell is not None:
                cells.extend([None] * (col_no - len(cells)))
                cells[col_no - 1] = cell
        return cells, formula_count, unsaved_count

    def _value(self, element: Element, namespace: str) -> Cell | None:
        cell_type = element.get("t", "n")
        text = element.findtext(namespace + "v")
        if (
            cell_type == "inlineStr"
            and (inline := element.find(namespace + "is")) is not None
        ):
            return "text", _join_text_runs(inline)
        if cell_type in ("str", "inlineStr") and text is not None:
            return "text", text
        if not text:
            return None
        if cell_type == "n":
            return (
                self._dated(text)
                if element.get("s", "0") in self._date_styles
                else ("number", text)
            )
        if cell_type == "s" and int(text) >= 0:
            return "text", self._strings[int(text)]
        if cell_type == "b":
            return "bool", str(text.strip() in ("1", "true"))
        if cell_type == "e":
            return "error", text
        if cell_type == "d":
            return "date", (
                text
                if text[2:3] == ":"
                else _format_datetime(datetime.datetime.fromisoformat(text))
            )
        raise ValueError(f"cell {element.get('r')} has an unknown type or value")

    def _dated(self, serial: str) -> Cell:
        """Convert an Excel serial date to a date cell, falling back to a number cell if it is out of range."""
        try:
            days = float(serial)
            # The 1900 date system treats 1900 as a leap year, which shifts the epoch for dates after that February.
            epoch = (
                (1904, 1, 1)
                if self._from_1904
                else (1899, 12, 31 if 0 < days < 60 else 30)
            )
            elapsed = datetime.timedelta(seconds=round(days * 86_400))
            return "date", _format_datetime(datetime.datetime(*epoch) + elapsed)
        except (OverflowError, ValueError):
            return "number", serial

    def _column(self, letters: str) -> int:
        if letters not in self._column_numbers:
            if not (
                letters.isalpha()
                and len(letters) <= 3
                and _column_number(letters) <= MAX_COLUMNS
            ):
                raise ValueError(f"no sheet has a column {letters!r}")
            self._column_numbers[letters] = _column_number(letters)
        return self._column_numbers[letters]

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        path = posixpath.join(folder, "_rels", name + ".rels")
        rels = (
            ElementTree.fromstring(self._archive.read(path))
            if path in self._archive.namelist()
            else ()
        )
        return {
            rel.attrib["Id"]: (
                rel.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in rels
        }

    def _stream(
        self, path: str, *names: str, dropping: Iterable[str] = ()
    ) -> Iterator[Element]:
        """Yield the named elements in a member's root namespace, clearing them and any in ``dropping`` to free memory."""
        namespace = self._namespace_of(path)
        should_yield = {namespace + name: name in names for name in (*names, *dropping)}
        with self._archive.open(path) as member:
            for _, element in ElementTree.iterparse(member):
                if element.tag in should_yield:
                    if should_yield[element.tag]:
                        yield element
                    element.clear()

    def _namespace_of(self, path: str) -> str:
        parser = ElementTree.XMLPullParser(["start"])
        with self._archive.open(path) as member:
            while chunk := member.read(256):
                parser.feed(chunk)
                for _, root in parser.read_events():
                    return _namespace(root)
        parser.close()
        return _namespace(next(parser.read_events())[1])


def _parse_extent(dimension: Element | None) -> tuple[int | None, int | None]:
    last_cell = (
        None
        if dimension is None
        else _LAST_CELL_PATTERN.search(dimension.get("ref", ""))
    )
    return (
        (int(last_cell[2]), _column_number(last_cell[1])) if last_cell else (None, None)
    )


def _formula_text(
    formula: Element,
    row_no: int,
    col_no: int,
    shared_formulas: dict[str, tuple[str, int, int]],
) -> str:
    """Return a cell's formula. A shared formula is stored only in its first cell and is shifted for the others."""
    text = formula.text or ""
    shared_index = formula.get("si")
    if text and shared_index is not None:
        shared_formulas[shared_index] = text, row_no, col_no
    if text or shared_index not in shared_formulas:
        return text
    text, first_row, first_col = shared_formulas[shared_index]

    def shift_coordinate(match: re.Match) -> str:
        if match[0].isdigit():
            return str((int(match[0]) + row_no - first_row - 1) % MAX_ROWS + 1)
        if match[0].isalpha():
            return _column_letters(
                (_column_number(match[0]) + col_no - first_col - 1) % MAX_COLUMNS + 1
            )
        return match[0]

    return _REFERENCE_PATTERN.sub(
        lambda ref: (
            _COORDINATE_PATTERN.sub(shift_coordinate, ref[1]) if ref[1] else ref[0]
        ),
        text,
    )


def _date_styles(stylesheet: bytes) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates."""
    styles = ElementTree.fromstring(stylesheet)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        codes = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            _DATE_CODES.search(codes)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _join_text_runs(item: Element) -> str:
    """Concatenate the text of a plain or rich text string, excluding phonetic runs."""
    namespace = _namespace(item)
    parts = (part for part in item if part.tag != namespace + "rPh")
    return "".join(
        text.text or "" for part in parts for text in part.iter(namespace + "t")
    )


def _column_number(letters: str) -> int:
    return sum(
        (int(letter, 36) - 9) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _format_datetime(timestamp: datetime.datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
