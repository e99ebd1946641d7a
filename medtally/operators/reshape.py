"""Reshape sheets into records: one per row for listings and one per cell for cross-tabs.

Callers that have already computed ``workbook_outlines`` can pass the result as ``outlines`` to avoid a scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    transform,
    try_subtract,
    upper,
    when,
)

from medtally.functions.cells import cell_at, cell_texts
from medtally.functions.numbers import to_integer
from medtally.functions.periods import file_month, file_year, month_number
from medtally.layouts import MEASURE_TEXT, Layout
from medtally.operators import sheets
from medtally.operators.sheets import SHEET_KEY


def facility_records(
    rows: DataFrame, layouts: Sequence[Layout], outlines: DataFrame | None = None
) -> DataFrame:
    """Extract one record per named facility from the listing sheets, uppercasing codes and lowercasing names."""
    data_rows = sheets.project_fields(
        sheets.select_data_rows(rows, layouts), layouts
    ).drop("cells")
    facilities = sheets.join_outlines(
        data_rows.filter(col("facility_name") != ""),
        _outlines_with_period(rows, layouts, outlines),
    )
    return facilities.filter(col("row_no") <= sheets.last_data_row(layouts)).select(
        "file_name",
        "sheet_name",
        "row_no",
        lit(0).alias("col_no"),
        "arrived_at",
        lit("facility").alias("target"),
        upper("mflcode").alias("mflcode"),
        lower("facility_name").alias("facility_name"),
        lower("county_name").alias("county_name"),
    )


def select_measure_columns(
    rows: DataFrame, layouts: Sequence[Layout], outlines: DataFrame | None = None
) -> DataFrame:
    """Return the labelled columns to load, with their sheet's extent and their file's reporting period."""
    columns_df = sheets.labelled_columns(
        _outlines_with_period(rows, layouts, outlines), layouts
    )
    in_range_df = columns_df.filter(col("col_no") <= sheets.last_data_col(layouts))
    return in_range_df.withColumn("target", sheets.sheet_target(layouts))


def unpivot(
    rows: DataFrame,
    layouts: Sequence[Layout],
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    outlines: DataFrame | None = None,
) -> DataFrame:
    """Unpivot cross-tabs into one record per data row and labelled column, including blank cells.

    Headers vary between files, so they are extracted into a separate DataFrame and joined to the data
    rows. A column may have one or more header rows and may start a block of measures; ``short_block``
    flags a block that extends past the last data column. The year and each measure are returned both
    as text and as an integer, which is null if the text cannot be parsed.

    Rows and headers are parsed before the join. The per-record step only selects values, which keeps
    its generated code small enough for the JVM to compile. ``enrich`` is also applied to both sides
    before the join, to add columns that depend only on labels, such as dimension ids.
    """
    measures = sheets.distinct_field_names(layout.measures for layout in layouts)
    data_rows, columns_df = _parse_data_rows(rows, layouts), _with_measure_positions(
        select_measure_columns(rows, layouts, outlines), layouts
    )
    if enrich:
        data_rows, columns_df = enrich(data_rows), enrich(columns_df)

    # The same label can be a row field in one layout and a header in another.
    shared_cols = [
        name
        for name in columns_df.columns
        if name in data_rows.columns and name not in SHEET_KEY
    ]
    header_aliases = {name: f"header_{name}" for name in shared_cols}
    output_cols = {
        name: coalesce(name, alias) for name, alias in header_aliases.items()
    }
    for measure in measures:
        position = col(f"places.{measure}")
        output_cols |= {
            MEASURE_TEXT[measure]: cell_at("texts", position),
            measure: cell_at("integers", position),
        }

    cells = sheets.join_outlines(
        data_rows, columns_df.withColumnsRenamed(header_aliases)
    )
    records = cells.filter("row_no <= last_row").withColumns(output_cols)
    return records.drop(
        "texts", "integers", "places", "layout_no", "last_row", *header_aliases.values()
    )


def _parse_data_rows(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the data rows with their labels, and their cells parsed into ``texts`` and ``integers`` arrays."""
    data_rows = sheets.project_fields(sheets.select_data_rows(rows, layouts), layouts)
    integers = transform("cells.text", to_integer)
    return data_rows.withColumns(
        {"texts": cell_texts("cells"), "integers": integers}
    ).drop("cells")


def _with_measure_positions(
    columns_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Add each sheet column's measure positions (``places``), last data row and reporting month."""
    col_no = col("col_no")
    last_col = sheets.last_data_col(layouts)

    def get_position(measure: str) -> Column:
        position = col_no + sheets.layout_setting(
            layouts, lambda layout: layout.measures.get(measure)
        )
        return when(position <= last_col, position).alias(measure)

    has_sheet_month = sheets.layout_setting(
        layouts, lambda layout: "period_month" in (*layout.headers, *layout.fields)
    )
    month = when(has_sheet_month == 0, col("file_month"))
    derived_cols = {
        "places": struct(
            *map(
                get_position,
                sheets.distinct_field_names(layout.measures for layout in layouts),
            )
        ),
        "short_block": col_no
        + sheets.layout_setting(layouts, lambda layout: max(layout.measures.values()))
        > last_col,
        "last_row": sheets.last_data_row(layouts),
        "period_month": (
            month.otherwise(col("period_month"))
            if "period_month" in columns_df.columns
            else month
        ),
    }
    if any(layout.months_look_back for layout in layouts):
        is_after_file_month = month_number("period_month") > nullif(
            month_number("file_month"), lit(0)
        )
        years_back = when(
            is_after_file_month,
            sheets.layout_setting(layouts, lambda layout: layout.months_look_back),
        ).otherwise(0)
        derived_cols["period_year"] = try_subtract("period_year", years_back)
    return columns_df.withColumns(derived_cols).drop("last_col", "file_month")


def _outlines_with_period(
    rows: DataFrame, layouts: Sequence[Layout], outlines: DataFrame | None
) -> DataFrame:
    """Return sheet outlines with the reporting period parsed from the file name, dropping files without one."""
    period_cols = {
        "file_month": file_month("file_name"),
        "year_text": file_year("file_name"),
    }
    selected_outlines = (
        sheets.sheet_outlines(rows, layouts)
        if outlines is None
        else sheets.select_sheet_outlines(outlines, layouts)
    )
    with_period_df = selected_outlines.withColumns(period_cols).filter(
        isnotnull("year_text")
    )
    return with_period_df.withColumn("period_year", to_integer(col("year_text")))
