"""Column expressions for spreadsheet cells, represented as structs of ``kind`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_replace,
    transform,
    try_element_at,
    when,
)


def cell_at(cells: Column | str, col_no: Column | int) -> Column:
    """Return the cell at a 1-based column index, or null if it is blank or out of bounds."""
    return try_element_at(cells, lit(col_no))


def cell_text(cell: Column) -> Column:
    """Return a cell's text, dropping decimals from whole numbers so ``60.0`` matches the pack size ``60``."""
    text = cell["text"]
    has_decimals = (cell["kind"] == "number") & text.contains(".")
    return when(has_decimals, regexp_replace(text, r"\.0+\z", "")).otherwise(text)


def cell_texts(cells: Column | str) -> Column:
    """Convert an array of cells to an array of strings."""
    return transform(cells, cell_text)


def is_row_id(cell: Column) -> Column:
    """Check whether a cell is a valid row id: any value except null, an empty string, numeric 0 or FALSE."""
    kind, text = cell["kind"], cell["text"]
    return (
        when(text.isNull() | (text == ""), False)
        .when(kind == "number", ~text.try_cast("double").eqNullSafe(0.0))
        .when(kind == "bool", lower(text) != "false")
        .otherwise(True)
    )
