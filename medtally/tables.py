"""Schemas, keys and partitioning of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from medtally.functions.periods import in_years_of, period_of_date, period_of_fact


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. ``value`` builds an integer expression with a small, fixed range."""

    name: str
    value: Callable[[], Column]


BY_REPORTED_PERIOD = Partitioning("period", period_of_fact)
BY_MONTH_START = Partitioning("period", lambda: period_of_date("month_start"))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. A table missing from a store is treated as empty unless ``is_required`` is set.

    A table with a ``key`` keeps only the last row written per key. If all of that row's non-key columns are null,
    it acts as a tombstone and deletes the key.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    is_required: bool = False
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def in_partitions(self, partitions: Collection[int]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.partitioning.value().isin(sorted(partitions))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        return self.conform(spark.range(1).limit(0))

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        existing_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class FactTable(Table):
    """A monthly fact table. Each fact is identified by ``subject``, year and case-insensitive month."""

    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    subject: tuple[str, ...]

    @property
    def ids(self) -> tuple[str, ...]:
        return tuple(f"{dimension}_id" for dimension in self.dimensions)

    def in_partitions(self, partitions: Collection[int]) -> Column:
        return in_years_of(partitions) & super().in_partitions(partitions)


# Lineage of a stored row. These columns are null for rows that predate the library.
PROVENANCE_COLUMNS = {
    "run_no": "int",
    "arrived_at": "timestamp_ntz",
    "file_name": "string",
    "sheet_name": "string",
    "row_no": "int",
    "col_no": "int",
}

# A record's position in the source reports, and the sort order used to resolve duplicate keys.
POSITION_COLUMNS = ("file_name", "sheet_name", "row_no", "col_no")
ARRIVAL_ORDER = ("arrived_at", "file_name", "row_no", "col_no", "sheet_name")


def _fact_table(
    name: str, dimensions: tuple[str, ...], measures: tuple[str, ...], **extra_keys: str
) -> FactTable:
    subject = {
        **{f"{dimension}_id": "bigint" for dimension in dimensions},
        **extra_keys,
    }
    period = {"period_year": "int", "period_month": "string"}
    columns = {
        **subject,
        **period,
        **dict.fromkeys(measures, "int"),
        **PROVENANCE_COLUMNS,
    }
    return FactTable(
        name,
        columns,
        BY_REPORTED_PERIOD,
        dimensions=dimensions,
        measures=measures,
        subject=tuple(subject),
    )


def _input_table(name: str, **columns: str) -> Table:
    """Define a required input table that is provided externally and never created by a load."""
    return Table(name, columns, is_required=True)


INBOX_FILES = _input_table(
    "inbox_files", file_name="string", modified_at="timestamp_ntz", file_bytes="binary"
)

# One row per non-empty sheet row; element n of ``cells`` is column n.
SHEET_ROWS = _input_table(
    "sheet_rows",
    file_name="string",
    sheet_name="string",
    row_no="int",
    declared_rows="int",
    declared_cols="int",
    cells="array<struct<kind: string, text: string>>",
)

# File-level metadata of a decoded workbook.
FILE_METADATA_COLUMNS = ("sha256", "delivery", "damage")

# Sheet rows decoded from a workbook. Row 0 is a marker for a sheet or, if it has no sheet name, for the
# file itself, so that empty sheets and unreadable files (``damage``) are also recorded.
DECODED_ROWS = Table(
    "decoded_rows",
    {
        **SHEET_ROWS.columns,
        "formula_cells": "int",
        "unsaved_formulas": "int",
        "arrived_at": "timestamp_ntz",
        **dict.fromkeys(FILE_METADATA_COLUMNS, "string"),
    },
)

FACILITY = Table(
    "facility",
    {
        "facility_id": "bigint",
        "facility_name": "string",
        "mflcode": "string",
        "subcounty_id": "bigint",
        **PROVENANCE_COLUMNS,
    },
)
COUNTY = _input_table("county", county_id="bigint", county_name="string")
SUBCOUNTY = _input_table("subcounty", subcounty_id="bigint", county_id="bigint")
REGIMEN = _input_table("regimen", regimen_id="bigint", regimen_code="string")
DRUG = _input_table(
    "drug",
    drug_id="bigint",
    strength="string",
    packsize="string",
    generic_id="bigint",
    formulation_id="bigint",
)
DRUG_GENERIC = _input_table(
    "drug_generic", generic_id="bigint", generic_name="string", abbreviation="string"
)
DRUG_FORMULATION = _input_table(
    "drug_formulation", formulation_id="bigint", formulation_name="string"
)

PATIENT_TOTALS = _fact_table("patient_totals", ("facility", "regimen"), ("total",))
DRUG_TOTALS = _fact_table(
    "drug_totals", ("facility", "drug"), ("total",), ledger="string"
)
NATIONAL_STOCK = _fact_table(
    "national_stock",
    ("drug",),
    ("issue_total", "soh_total", "supplier_total", "received_total"),
)

# The two series in ``drug_totals``: packs consumed during the month, and packs on hand at month end.
LEDGERS = ("consumption", "stock")

DIMENSION_TABLES = (
    FACILITY,
    COUNTY,
    SUBCOUNTY,
    REGIMEN,
    DRUG,
    DRUG_GENERIC,
    DRUG_FORMULATION,
)
FACT_TABLES = (PATIENT_TOTALS, DRUG_TOTALS, NATIONAL_STOCK)

# One row per rejected record, plus one row with no position per rejected file.
REJECTS = Table(
    "rejects",
    {
        "attempt_id": "string",
        "file_name": "string",
        "sheet_name": "string",
        "row_no": "int",
        "col_no": "int",
        "target": "string",
        "reason": "string",
        "arguments": "array<string>",
        "message": "string",
        "logged_at": "timestamp",
    },
)

# One row per file per completed run. ``delivery`` is the delivery identifier assigned by the inbox.
MANIFEST = Table(
    "manifest",
    {
        "run_no": "int",
        "attempt_id": "string",
        "file_name": "string",
        "sha256": "string",
        "delivery": "string",
        "status": "string",
        "file_error": "string",
        "inserted": "bigint",
        "skipped": "bigint",
        "rejected": "bigint",
        "inserted_total": "bigint",
        "formula_cells": "bigint",
        "unsaved_formulas": "bigint",
        "sheets": (
            "map<string, struct<record_count: bigint, inserted: bigint, rejected: bigint,"
            " sheet_ok: boolean, message: string>>"
        ),
        "recorded_at": "timestamp",
    },
)

# Current state of each archived workbook. ``inserted`` is the total across all of its ``attempts``.
FILE_STATES = Table(
    "file_states",
    {
        "file_name": "string",
        "run_no": "int",
        "attempts": "bigint",
        "inserted": "bigint",
        "first_status": "string",
        "status": "string",
        "file_error": "string",
        "sha256": "string",
        "log_lines": "bigint",
        "filed_in": "string",
    },
    key=("file_name",),
)

# Files whose facts were removed from the store, each with the last run that loaded it before the removal.
WITHDRAWN_FILES = Table("withdrawn_files", {"file_name": "string", "run_no": "int"})
