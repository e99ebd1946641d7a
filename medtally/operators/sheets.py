"""Extract the structure of a sheet: its extent, data rows and labelled columns.

These functions process multiple layouts in a single pass. Each row is tagged with its sheet's
layout number, which ``layout_setting`` uses to expose a layout coordinate as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    first,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
)

from medtally.functions.cells import cell_at, cell_text, is_row_id
from medtally.functions.logic import all_of
from medtally.functions.text import clean_key, clean_label, month_label
from medtally.layouts import Layout, sheet_names
from medtally.operators.joins import disable_broadcast, skew_safe_join
from medtally.tables import FILE_METADATA_COLUMNS

SHEET_KEY = ("file_name", "sheet_name", "layout_no")

# Salt the join key with a row band so that a long sheet is spread across tasks.
BAND_ROWS, BANDS = 1_024, 64
_BAND_EXPR = f"CAST(pmod(row_no DIV {BAND_ROWS}, {BANDS}) AS int)"

LABEL_CLEANERS: dict[str, Callable[[Column], Column]] = {
    "mflcode": clean_key,
    "facility_name": clean_key,
    "county_name": clean_key,
    "regimen_code": clean_key,
    "drug_name": clean_label,
    "pack_size": clean_label,
    "period_month": month_label,
}

# Header values that are treated as blank, causing the column to be skipped.
_MISSING_HEADER_VALUES = ("None",)
_MISSING_DRUG_HEADER_VALUES = ("None", "")


def select_sheets(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Filter to rows whose sheet name exactly matches a layout, and add that layout's number."""
    names = sheet_names(layouts)
    return rows.filter(col("sheet_name").isin(names)).withColumn(
        "layout_no", _layout_no(names)
    )


def layout_setting(
    layouts: Sequence[Layout], getter: Callable[[Layout], int | None]
) -> Column:
    """Return an integer column with the result of ``getter`` for each row's layout."""
    values = [
        "CAST(NULL AS int)" if getter(layout) is None else str(int(getter(layout)))
        for layout in layouts
    ]
    return expr(
        values[0]
        if len(set(values)) == 1
        else f"element_at(array({', '.join(values)}), layout_no)"
    )


def sheet_target(layouts: Sequence[Layout]) -> Column:
    return element_at(lit([layout.target for layout in layouts]), col("layout_no"))


def last_data_row(layouts: Sequence[Layout]) -> Column:
    """Return the last data row number from a sheet's outline, excluding totals."""
    return col("last_row").cast("long") - layout_setting(
        layouts, lambda layout: layout.skip_last_row
    )


def last_data_col(layouts: Sequence[Layout]) -> Column:
    """Return the last data column number from a sheet's outline, excluding totals."""
    return col("last_col").cast("long") - layout_setting(
        layouts, lambda layout: layout.skip_last_col
    )


def distinct_field_names(field_groups: Iterable[Iterable[str]]) -> list[str]:
    """Flatten and deduplicate the label or measure names of several layouts, preserving order."""
    return list(dict.fromkeys(name for names in field_groups for name in names))


def sheet_outlines(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per sheet with its ``last_row``, ``last_col``, non-empty ``bands`` and header rows.

    The sheet's declared extent takes precedence, even if it is wrong. If absent, it is inferred from the cells.
    """
    return _aggregate_outlines(select_sheets(rows, layouts), layouts, {})


def workbook_outlines(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Compute all the metadata needed to load decoded workbooks in a single scan.

    Returns each sheet's outline and formula counts. Rows with a null sheet name hold file-level metadata.
    """
    names = sheet_names(layouts)
    masked_df = rows.withColumn(
        "sheet_name", when(col("sheet_name").isin(names), col("sheet_name"))
    )
    file_aggs = dict.fromkeys(FILE_METADATA_COLUMNS, F.max) | dict.fromkeys(
        ("formula_cells", "unsaved_formulas"), F.sum
    )
    return _aggregate_outlines(
        masked_df.withColumn("layout_no", _layout_no(names)), layouts, file_aggs
    )


def select_sheet_outlines(workbooks: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Extract ``sheet_outlines`` from a ``workbook_outlines`` result, for a subset of its layouts."""
    headers = distinct_field_names(layout.headers for layout in layouts)
    return select_sheets(workbooks, layouts).select(
        *SHEET_KEY, "last_row", "last_col", "bands", *headers
    )


def join_outlines(rows: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join selected rows to their sheet's outline, or its labelled columns, on the sheet key salted by band."""
    replicated_df = outlines.withColumn("band", explode("bands")).drop("bands")
    salted_df = rows.withColumn("band", expr(_BAND_EXPR))
    return skew_safe_join(
        salted_df, disable_broadcast(replicated_df), [*SHEET_KEY, "band"]
    ).drop("band")


def labelled_columns(outlines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per cross-tab column that has all required headers, with the cleaned header values.

    Columns at or beyond ``last_col`` are included. Blank headers are not forward-filled.
    """
    names = distinct_field_names(layout.headers for layout in layouts)
    col_no = col("col_no")

    def is_header_valid(name: str) -> Column:
        not_required = layout_setting(
            layouts, lambda layout: layout.headers.get(name)
        ).isNull()
        placeholders = (
            _MISSING_DRUG_HEADER_VALUES
            if name in ("drug_name", "pack_size")
            else _MISSING_HEADER_VALUES
        )
        return not_required | ~col(name).isin(*placeholders)

    def clean_header(name: str) -> Column:
        return transform(name, lambda cell: LABEL_CLEANERS[name](cell_text(cell)))

    width = greatest(lit(1), *map(array_size, names))
    in_range = col_no >= layout_setting(
        layouts, lambda layout: layout.first_col if layout.headers else None
    )
    return (
        outlines.withColumns({name: clean_header(name) for name in names})
        .withColumn("col_no", explode(sequence(lit(1), width)))
        .withColumns({name: cell_at(name, col_no) for name in names})
        .filter(in_range & all_of(map(is_header_valid, names)))
    )


def select_data_rows(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Filter to rows below the headers, requiring a row id if the layout defines an id column.

    The id check excludes subtotals and notes. Rows at or beyond ``last_row`` are included.
    """
    id_col = layout_setting(layouts, lambda layout: layout.row_id_col)
    return (
        select_sheets(rows, layouts)
        .filter(
            col("row_no") >= layout_setting(layouts, lambda layout: layout.first_row)
        )
        .filter(id_col.isNull() | is_row_id(cell_at("cells", id_col)))
    )


def project_fields(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Select each row's position, its cells and the cleaned labels from its layout's fixed columns."""

    def extract_label(name: str) -> Column:
        col_no = layout_setting(layouts, lambda layout: layout.fields.get(name))
        return LABEL_CLEANERS[name](cell_text(cell_at("cells", col_no))).alias(name)

    arrived_at = (
        col("arrived_at")
        if "arrived_at" in rows.columns
        else lit(None).cast("timestamp_ntz")
    )
    labels = map(
        extract_label, distinct_field_names(layout.fields for layout in layouts)
    )
    return rows.select(
        *SHEET_KEY, "row_no", arrived_at.alias("arrived_at"), "cells", *labels
    )


def sheet_extents(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return each sheet's last row, last column and number of data rows to load."""
    outlines = sheet_outlines(rows, layouts).select(
        *SHEET_KEY, "last_row", "last_col", "bands"
    )
    data_rows = select_data_rows(rows, layouts).select(*SHEET_KEY, "row_no")
    in_range_df = join_outlines(data_rows, outlines).filter(
        col("row_no") <= last_data_row(layouts)
    )
    return (
        in_range_df.unionByName(outlines, allowMissingColumns=True)
        .groupBy("file_name", "sheet_name", "last_row", "last_col")
        .agg(count("row_no").alias("data_rows"))
    )


def _layout_no(names: list[str]) -> Column:
    return array_position(lit(names), col("sheet_name")).cast("int")


def _aggregate_outlines(
    rows: DataFrame,
    layouts: Sequence[Layout],
    extra_aggs: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate rows tagged with ``layout_no`` into sheet outlines, plus ``extra_aggs``. Only header cells are kept."""

    def get_header_cells(name: str) -> Column:
        is_header = col("row_no") == layout_setting(
            layouts, lambda layout: layout.headers.get(name)
        )
        return when(is_header, col("cells"))

    headers = {
        name: get_header_cells(name)
        for name in distinct_field_names(layout.headers for layout in layouts)
    }
    return (
        rows.withColumns({"width": size("cells"), **headers})
        .groupBy(*SHEET_KEY)
        .agg(
            coalesce(F.max("declared_rows"), F.max("row_no")).alias("last_row"),
            coalesce(F.max("declared_cols"), F.max("width")).alias("last_col"),
            expr(f"bit_or(shiftleft(1L, {_BAND_EXPR}))").alias("bands"),
            *(first(name, ignorenulls=True).alias(name) for name in headers),
            *(aggregate(name).alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn(
            "bands",
            expr(f"filter(sequence(0, {BANDS - 1}), band -> bit_get(bands, band) = 1)"),
        )
    )
