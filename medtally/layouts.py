"""Layout definitions for report sheets: label and measure positions, and target tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
    FactTable,
    Table,
)

# Maps each measure to the field that holds its raw text before integer validation.
MEASURE_TEXT = {
    "total": "total_text",
    "issue_total": "issue_text",
    "soh_total": "soh_text",
    "supplier_total": "supplier_text",
    "received_total": "received_text",
}


@dataclass(frozen=True)
class Target:
    """A record type: its target table, identifying labels, and fields in error-log order."""

    table: Table
    labels: tuple[str, ...]
    figures: tuple[str, ...] = ()

    @property
    def arguments(self) -> tuple[str, ...]:
        return self.labels + self.figures


_DRUG_TARGET = Target(
    DRUG_TOTALS,
    ("mflcode", "drug_name", "pack_size"),
    ("year_text", "period_month", "total_text"),
)
TARGETS = {
    "facility": Target(FACILITY, ("mflcode", "facility_name", "county_name")),
    "patient": Target(
        PATIENT_TOTALS,
        ("mflcode", "regimen_code"),
        ("total_text", "period_month", "year_text"),
    ),
    "consumption": _DRUG_TARGET,
    "stock": _DRUG_TARGET,
    "national_stock": Target(
        NATIONAL_STOCK,
        ("drug_name", "pack_size"),
        (
            "year_text",
            "period_month",
            "issue_text",
            "soh_text",
            "supplier_text",
            "received_text",
        ),
    ),
}


@dataclass(frozen=True, kw_only=True)
class Layout:
    """The layout of one sheet. Row and column indexes are 1-based.

    Attributes:
        sheet: The sheet's exact name.
        target: The record type, a key of ``TARGETS``.
        first_row: The first data row.
        fields: The column index of each label read from the data row.
        row_id_col: If set, only rows with an id in this column are data rows.
        headers: The row index of each label read from above the measure column.
            A ``period_month`` header or field overrides the month in the file name.
        first_col: The first column whose header is read.
        measures: The column offset of each measure, to the right of its header.
        skip_last_row: Whether to skip the last row as a totals row.
        skip_last_col: Whether to skip the last column as a totals column.
        months_look_back: Whether month headers later than the file's month are assigned to the
            previous year. Otherwise all months use the file's year.
    """

    sheet: str
    target: str
    first_row: int
    fields: Mapping[str, int]
    row_id_col: int | None = None
    headers: Mapping[str, int] = field(default_factory=dict)
    first_col: int = 1
    measures: Mapping[str, int] = field(default_factory=dict)
    skip_last_row: bool = True
    skip_last_col: bool = True
    months_look_back: bool = False

    def __post_init__(self) -> None:
        self._require(self.target in TARGETS, f"a target among {sorted(TARGETS)}")
        labels = sorted(TARGETS[self.target].labels)
        configured = sorted([*self.fields, *self.headers])
        allowed = (
            [labels, sorted([*labels, "period_month"])]
            if self.is_cross_tab
            else [labels]
        )
        self._require(
            configured in allowed, f"each of {labels} once among its fields and headers"
        )
        measures = sorted(self.table.measures) if self.is_cross_tab else []
        self._require(
            sorted(self.measures) == measures, f"exactly the measures {measures}"
        )
        self._require(
            bool(self.headers) == self.is_cross_tab,
            "headers if, and only if, it has measures",
        )
        indexes = [
            self.first_row,
            self.first_col,
            self.row_id_col,
            *self.fields.values(),
            *self.headers.values(),
        ]
        self._require(
            all(index is None or index >= 1 for index in indexes),
            "rows and columns from 1",
        )
        self._require(
            all(offset >= 0 for offset in self.measures.values()),
            "measure offsets from 0",
        )
        self._require(
            "period_month" in self.headers or not self.months_look_back,
            "month headers to look back from",
        )

    def _require(self, condition: bool, requirement: str) -> None:
        if not condition:
            raise ValueError(f"The layout of sheet {self.sheet!r} needs {requirement}.")

    @property
    def table(self) -> Table:
        return TARGETS[self.target].table

    @property
    def is_cross_tab(self) -> bool:
        """Whether the sheet contains facts rather than a facility listing."""
        return isinstance(self.table, FactTable)


ORDERING_POINTS = Layout(
    sheet="Ordering Points",
    target="facility",
    first_row=2,
    fields={"facility_name": 1, "mflcode": 2, "county_name": 3},
)
PATIENTS = Layout(
    sheet="Current patients by ART site",
    target="patient",
    first_row=7,
    row_id_col=1,
    fields={"mflcode": 3},
    headers={"regimen_code": 5},
    first_col=5,
    measures={"total": 0},
)
CONSUMPTION = Layout(
    sheet="Facility Cons by ARV Medicine",
    target="consumption",
    first_row=9,
    row_id_col=1,
    fields={"mflcode": 3},
    headers={"drug_name": 7, "pack_size": 8},
    first_col=4,
    measures={"total": 0},
)
FACILITY_STOCK = Layout(
    sheet="Facility SOH by ARV Medicine",
    target="stock",
    first_row=9,
    row_id_col=1,
    fields={"mflcode": 3},
    headers={"drug_name": 7, "pack_size": 8},
    first_col=4,
    measures={"total": 0},
)
CENTRAL_STOCK = Layout(
    sheet="Stock Status",
    target="national_stock",
    first_row=5,
    row_id_col=1,
    fields={"drug_name": 2, "pack_size": 3},
    headers={"period_month": 3},
    first_col=4,
    measures={
        "issue_total": 0,
        "soh_total": 1,
        "supplier_total": 2,
        "received_total": 3,
    },
    skip_last_col=False,
)

# Legacy consumption form still used by a few senders. Loading it is opt-in.
OLD_CONSUMPTION_FORM = Layout(
    sheet="Dispensed Old Form",
    target="consumption",
    first_row=4,
    row_id_col=2,
    fields={"mflcode": 1},
    headers={"drug_name": 2, "pack_size": 3},
    first_col=3,
    measures={"total": 0},
    skip_last_row=False,
    skip_last_col=False,
)

DRUG_LAYOUTS = (CONSUMPTION, FACILITY_STOCK)
FACILITY_FACT_LAYOUTS = (PATIENTS, *DRUG_LAYOUTS)
FACT_LAYOUTS = (*FACILITY_FACT_LAYOUTS, CENTRAL_STOCK)
STANDARD_LAYOUTS = (ORDERING_POINTS, *FACT_LAYOUTS)


def sheet_names(layouts: Sequence[Layout]) -> list[str]:
    """Return the sheet names in ``layouts``. Raise ``ValueError`` if a sheet has more than one layout."""
    names = [layout.sheet for layout in layouts]
    if len(set(names)) != len(names):
        raise ValueError(f"A sheet has more than one layout: {names}")
    return names
