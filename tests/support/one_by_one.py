"""Brute-force reference loader that processes one record at a time against in-memory tables."""

import decimal
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from medtally.layouts import ORDERING_POINTS, STANDARD_LAYOUTS, Layout, sheet_names
from tests.support.building import read_tables
from tests.support.comparing import run_sql
from tests.support.plain_xlsx import read_cells

WHITESPACE_CHARS = " \t\n\v\f\r"
MAX_LENGTHS = {
    "mflcode": 20,
    "facility_name": 150,
    "county_name": 30,
    "regimen_code": 6,
    "drug_name": 255,
    "pack_size": 20,
    "period_month": 3,
}
DIMENSION_LABEL_COLUMNS = {
    "facility": ["mflcode"],
    "county": ["county_name"],
    "regimen": ["regimen_code"],
    "drug": ["drug_name", "pack_size"],
}


@dataclass
class SheetGrid:
    cells: dict = field(default_factory=dict)
    declared: list = field(default_factory=list)
    filled: list = field(default_factory=list)

    def edge(self, axis: int) -> int:
        declared_bounds = [
            extent[axis] for extent in self.declared if extent[axis] is not None
        ]
        return max(declared_bounds or [position[axis] for position in self.filled])


@dataclass
class Record:
    file_name: str
    row_no: int
    col_no: int
    layout: Layout
    labels: dict
    texts: list
    is_short: bool = False
    outcome: str = ""
    reason: str | None = None


def integer(text: str | None) -> int | None:
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip(WHITESPACE_CHARS), re.A | re.I
    ):
        return None
    number = decimal.Decimal(text.strip(WHITESPACE_CHARS)).to_integral_value(
        decimal.ROUND_HALF_UP
    )
    return int(number) if -(2**31) <= number < 2**31 else None


def parse_period(file_name: str) -> list[str] | None:
    parts = (file_name.split("-") + [""])[1].replace(".xlsx", "").split("_")
    return parts[:2] if len(parts) > 1 else None


def build_grids_from_rows(rows: list[dict]) -> dict:
    grids = defaultdict(SheetGrid)
    for row in rows:
        grid = grids[row["file_name"], row["sheet_name"]]
        grid.declared.append((row["declared_rows"], row["declared_cols"]))
        grid.filled.append((row["row_no"], len(row["cells"])))
        grid.cells |= {
            (row["row_no"], col_no): tuple(cell.values())
            for col_no, cell in enumerate(row["cells"], 1)
            if cell
        }
    return grids


def build_grids_from_files(
    files: list[dict], saved_results: bool = False
) -> tuple[dict, dict[str, Counter]]:
    """Return the sheet grids of loadable workbooks, plus each file's error and formula counts."""
    grids, entries = defaultdict(SheetGrid), {}
    for file in files:
        file_name = file["file_name"]
        cells = read_cells(file["file_bytes"], sheet_names(STANDARD_LAYOUTS))
        error = (
            "unreadable_file"
            if cells is None
            else None if parse_period(file_name) else "bad_file_name"
        )
        entry = entries[file_name] = Counter(
            {"file_name": file_name, "file_error": error}
        )
        for cell in [] if error else cells:
            grid = grids[file_name, cell["sheet_name"]]
            grid.declared.append(cell["declared"])
            grid.filled.append(cell["place"])
            grid.cells[cell["place"]] = (
                cell["value"] if saved_results else cell["formula"] or cell["value"]
            )
            entry["formula_cells"] += bool(cell["formula"])
            entry["unsaved_formulas"] += not cell["value"]
    return grids, entries


class ReferenceLoader:
    def __init__(self, data_dir: str) -> None:
        self.tables = read_tables(data_dir)
        self.ids = defaultdict(list)
        for dimension, label_columns in DIMENSION_LABEL_COLUMNS.items():
            for row in (
                run_sql(data_dir, "drug_catalog")
                if dimension == "drug"
                else self.tables[dimension]
            ):
                if all(row[column] is not None for column in label_columns):
                    lookup_key = (
                        dimension,
                        *(row[column].rstrip(" ").upper() for column in label_columns),
                    )
                    self.ids[lookup_key].append(row[f"{dimension}_id"])
        self.keys = {
            (
                layout.target,
                *map(fact.get, layout.table.ids),
                fact["period_year"],
                fact["period_month"].upper(),
            )
            for layout in STANDARD_LAYOUTS[1:]
            for fact in self.tables[layout.table.name]
            if fact.get("ledger", layout.target) == layout.target
        }

    def load(self, grids: dict) -> list[Record]:
        records = [
            record
            for (file_name, sheet_name), grid in grids.items()
            for layout in STANDARD_LAYOUTS
            if layout.sheet == sheet_name and parse_period(file_name)
            for record in _extract_records(file_name, grid, layout)
        ]
        records.sort(
            key=lambda record: (
                record.layout.is_cross_tab,
                record.file_name,
                record.row_no,
                record.col_no,
            )
        )
        for record in records:
            status = (
                self._store_fact(record)
                if record.layout.is_cross_tab
                else self._register(record)
            )
            record.reason = None if status in ("inserted", "skipped") else status
            record.outcome = "rejected" if record.reason else status
        return records

    def ingest(
        self, files: list[dict], saved_results: bool = False
    ) -> dict[str, Counter]:
        """Load workbooks as a single batch and return each file's manifest entry with additional metrics."""
        grids, entries = build_grids_from_files(files, saved_results)
        for record in self.load(grids):
            entry = entries[record.file_name]
            entry[record.outcome] += 1
            if record.outcome == "inserted":
                entry[record.layout.target.removesuffix("_stock") + "_rows"] += 1
                entry["inserted_total"] += (
                    integer(record.texts[1]) if "total" in record.layout.measures else 0
                )
        for entry in entries.values():
            entry["status"] = (
                "failed" if entry["file_error"] or entry["rejected"] else "completed"
            )
        return entries

    def arrivals(self) -> list[dict]:
        return sorted(
            self.tables["inbox_files"],
            key=lambda file: (file["modified_at"], file["file_name"]),
        )

    def ingest_in_turn(self) -> list[Counter]:
        """Load the inbox one file at a time, in order of arrival."""
        return [self.ingest([file])[file["file_name"]] for file in self.arrivals()]

    def verdict_counts(self) -> list[dict]:
        """Count inbox fact records and their files by target and verdict, without registering new facilities."""
        grids, _ = build_grids_from_files(self.tables["inbox_files"])
        record_counts = defaultdict(Counter)
        for record in self.load(
            {
                sheet_key: grid
                for sheet_key, grid in grids.items()
                if sheet_key[1] != ORDERING_POINTS.sheet
            }
        ):
            record_counts[record.layout.target, record.reason or "valid"][
                record.file_name
            ] += 1
        return [
            {
                "target": target,
                "verdict": verdict,
                "record_count": counts.total(),
                "file_count": len(counts),
            }
            for (target, verdict), counts in record_counts.items()
        ]

    def keep_lowest_ids(self) -> None:
        for ids in self.ids.values():
            ids[:] = sorted(ids)[:1]

    def _find(self, dimension: str, record: Record) -> list:
        labels = [
            record.labels[column] for column in DIMENSION_LABEL_COLUMNS[dimension]
        ]
        return (
            []
            if None in labels
            else self.ids[(dimension, *(text.upper() for text in labels))]
        )

    def _register(self, record: Record) -> str:
        facility_ids = self._find("facility", record)
        if _exceeds_max_length(record):
            return "too_long"
        if not record.labels["mflcode"]:
            return "unresolved_key"
        if len(facility_ids) == 1:
            return "skipped"
        if facility_ids or len(self._find("county", record)) > 1:
            return "ambiguous_key"
        facility_ids.append("new " + record.labels["mflcode"].upper())
        return "inserted"

    def _store_fact(self, record: Record) -> str:
        matched_ids = [
            self._find(dimension, record)
            for dimension in record.layout.table.dimensions
        ]
        violations = {
            "short_block": record.is_short,
            "too_long": _exceeds_max_length(record),
            "bad_integer": None in map(integer, record.texts),
            "ambiguous_key": any(len(ids) > 1 for ids in matched_ids),
            "unresolved_key": not all(matched_ids),
        }
        if any(violations.values()):
            return next(
                reason for reason, is_violated in violations.items() if is_violated
            )
        month = record.labels["period_month"].upper()
        fact_key = (
            record.layout.target,
            *(ids[0] for ids in matched_ids),
            integer(record.texts[0]),
            month,
        )
        if fact_key in self.keys:
            return "skipped"
        self.keys.add(fact_key)
        return "inserted"


def select_columns(entries, *columns: str) -> list[dict]:
    return [{column: entry[column] for column in columns} for entry in entries]


def _exceeds_max_length(record: Record) -> bool:
    return any(
        len(text or "") > MAX_LENGTHS[name] for name, text in record.labels.items()
    )


def _extract_records(file_name: str, grid: SheetGrid, layout: Layout):
    """Yield the records in a sheet. For fact records, ``texts`` holds the year followed by the measures."""
    month, year = parse_period(file_name)
    last_col = grid.edge(1) - layout.skip_last_col
    end_row = grid.edge(0)

    def get_cell_text(row_no: int, col_no: int) -> str | None:
        kind, raw_text = grid.cells.get((row_no, col_no)) or (None, None)
        return (
            re.sub(r"\.0+\Z", "", raw_text)
            if kind == "number" and raw_text
            else raw_text
        )

    headers_by_col = {}
    for col_no in {
        col_no for _, col_no in grid.cells if layout.first_col <= col_no <= last_col
    }:
        header = {
            name: _normalize_label(name, get_cell_text(row_no, col_no))
            for name, row_no in layout.headers.items()
        }
        null_values = (None, "None", "") if "drug_name" in header else (None, "None")
        if not any(label in null_values for label in header.values()):
            headers_by_col[col_no] = header
    for row_no in {
        row_no for row_no, _ in grid.cells if layout.first_row <= row_no < end_row
    }:
        row_labels = {
            name: _normalize_label(name, get_cell_text(row_no, col_no))
            for name, col_no in layout.fields.items()
        }
        if row_labels.get("facility_name"):
            yield Record(file_name, row_no, 0, layout, row_labels, [])
        elif layout.is_cross_tab and _is_row_id(
            *(grid.cells.get((row_no, layout.row_id_col)) or (None, None))
        ):
            for col_no, header in headers_by_col.items():
                measure_cols = [col_no + offset for offset in layout.measures.values()]
                labels = {
                    "period_month": _normalize_label("period_month", month),
                    **row_labels,
                    **header,
                }
                texts = [
                    year,
                    *(
                        get_cell_text(row_no, measure_col)
                        for measure_col in measure_cols
                    ),
                ]
                yield Record(
                    file_name,
                    row_no,
                    col_no,
                    layout,
                    labels,
                    texts,
                    max(measure_cols) > last_col,
                )


def _is_row_id(kind: str | None, text: str | None) -> bool:
    is_zero = kind == "number" and re.fullmatch(r"-?0*\.?0*", text or "")
    return bool(text) and not is_zero and (kind, text.lower()) != ("bool", "false")


def _normalize_label(name: str, text: str | None) -> str | None:
    if text is None:
        return None
    if name == "period_month":
        return " ".join(
            word.capitalize() for word in text.strip(WHITESPACE_CHARS).split(" ")
        )
    text = "".join(text.split("'"))
    return (
        " ".join(text.split("  ")) if name in DIMENSION_LABEL_COLUMNS["drug"] else text
    ).strip(WHITESPACE_CHARS)
