"""Audits for structural problems in reports that cause silent data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    make_date,
    max_by,
    month,
    posexplode,
    struct,
    trim,
    upper,
    when,
    year,
)

from medtally.functions.cells import cell_at, cell_text
from medtally.functions.numbers import to_integer
from medtally.functions.periods import file_month_start, file_sender, month_number
from medtally.layouts import (
    CENTRAL_STOCK,
    DRUG_LAYOUTS,
    FACILITY_FACT_LAYOUTS,
    STANDARD_LAYOUTS,
    Layout,
    sheet_names,
)
from medtally.operators import sheets
from medtally.operators.joins import disable_broadcast
from medtally.operators.ordering import with_lag
from medtally.operators.reshape import select_measure_columns, unpivot
from medtally.operators.sheets import SHEET_KEY

TOTALS_LABEL = "total"


def missing_sheets(
    rows: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """List each file's missing sheets, with any near match that differs only in case or surrounding spaces."""

    def check_sheet(expected_name: str) -> Column:
        is_near_match = lower(trim("sheet_name")) == expected_name.lower().strip(" ")
        near_match = F.min(when(is_near_match, struct("sheet_name", "count")))
        return struct(
            lit(expected_name).alias("sheet_name"),
            near_match["sheet_name"].alias("near_name"),
            coalesce(near_match["count"], lit(0)).alias("near_rows"),
            bool_or(col("sheet_name") == expected_name).alias("present"),
        )

    row_counts = rows.groupBy("file_name", "sheet_name").agg(
        count_if(col("row_no") > 0).alias("count")
    )
    files = row_counts.groupBy("file_name").agg(
        array(*map(check_sheet, sheet_names(layouts))).alias("findings")
    )
    return (
        files.select("file_name", inline("findings"))
        .filter("present IS NOT TRUE")
        .drop("present")
    )


def unread_edge_data(
    rows: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Find sheets with data rows or columns that are skipped as totals or lie beyond the declared extent."""
    outlines = sheets.sheet_outlines(rows, layouts)

    # On sheets without row ids, data rows are identified by a non-null facility code.
    code_col = sheets.layout_setting(
        layouts,
        lambda layout: None if layout.row_id_col else layout.fields.get("mflcode"),
    )
    data_rows = sheets.select_data_rows(rows, layouts).filter(
        code_col.isNull() | cell_at("cells", code_col)["text"].isNotNull()
    )
    skipped = (
        sheets.join_outlines(data_rows.select(*SHEET_KEY, "row_no"), outlines)
        .filter(col("row_no") > sheets.last_data_row(layouts))
        .select("file_name", "sheet_name", "row_no", lit(None).alias("col_no"))
    )

    if header_cols := [
        name for name in ("regimen_code", "drug_name") if name in outlines.columns
    ]:
        skipped_cols = sheets.labelled_columns(outlines, layouts).filter(
            (col("col_no") > sheets.last_data_col(layouts))
            & (lower(coalesce(*header_cols)) != TOTALS_LABEL)
        )
        skipped = skipped.unionByName(
            skipped_cols.select("file_name", "sheet_name", "col_no"),
            allowMissingColumns=True,
        )
    counts = count("row_no").alias("lost_rows"), count("col_no").alias("lost_cols")
    return skipped.groupBy("file_name", "sheet_name").agg(*counts)


def totals_row_check(
    rows: DataFrame, layouts: Sequence[Layout] = FACILITY_FACT_LAYOUTS
) -> DataFrame:
    """Reconcile each column's sum against the sheet's totals row and return the mismatches."""
    computed_totals = (
        unpivot(rows, layouts)
        .groupBy("file_name", "sheet_name", "target", "col_no")
        .agg(
            coalesce(F.sum("total"), lit(0)).alias("record_total"),
            count_if(isnull("total")).alias("unreadable_cells"),
        )
    )
    totals_rows = (
        sheets.project_fields(sheets.select_sheets(rows, layouts), layouts)
        .filter(lower("mflcode") == TOTALS_LABEL)
        .groupBy("file_name", "sheet_name")
        .agg(max_by("cells", "row_no").alias("cells"))
    )
    stated_totals = totals_rows.select(
        "file_name", "sheet_name", posexplode("cells").alias("offset", "cell")
    ).select(
        "file_name",
        "sheet_name",
        (col("offset") + 1).alias("col_no"),
        to_integer(cell_text(col("cell"))).alias("stated_total"),
    )
    return (
        computed_totals.join(
            disable_broadcast(stated_totals), ["file_name", "sheet_name", "col_no"]
        )
        .filter(col("stated_total") != col("record_total"))
        .select(
            "file_name",
            "target",
            "col_no",
            "stated_total",
            "record_total",
            "unreadable_cells",
        )
    )


def header_drift(
    rows: DataFrame, layouts: Sequence[Layout] = DRUG_LAYOUTS
) -> DataFrame:
    """Find the drug columns added or dropped in each report since the same sender's previous report."""
    label = struct(
        upper("drug_name").alias("drug_name"), upper("pack_size").alias("pack_size")
    )
    by_sheet = select_measure_columns(rows, layouts).groupBy(
        *SHEET_KEY, "target", "last_row"
    )
    # The size of each collected set is bounded by the width of one header row.
    headers = by_sheet.agg(collect_set(label).alias("labels"))
    first_rows = (
        sheets.select_data_rows(rows, layouts)
        .groupBy(*SHEET_KEY)
        .agg(F.min("row_no").alias("first_row"))
    )
    reports = (
        headers.join(disable_broadcast(first_rows), list(SHEET_KEY))
        .filter(col("first_row") <= sheets.last_data_row(layouts))
        .select(
            file_sender("file_name").alias("sender"),
            col("target").alias("ledger"),
            file_month_start("file_name").alias("month_start"),
            "file_name",
            "labels",
        )
        .filter(isnotnull("month_start"))
    )
    report = struct("file_name", "labels")
    with_previous = with_lag(
        reports, ["sender", "ledger"], ["month_start", "file_name"], report, "previous"
    )
    differences = create_map(
        lit("added"),
        array_except("labels", "previous.labels"),
        lit("dropped"),
        array_except("previous.labels", "labels"),
    )
    changes = with_previous.select(
        "file_name",
        "ledger",
        col("previous.file_name").alias("previous_file"),
        explode(differences).alias("change_type", "changed"),
    )
    return changes.select(
        "file_name", "ledger", inline("changed"), "previous_file", "change_type"
    )


def year_end_blocks(rows: DataFrame, layout: Layout = CENTRAL_STOCK) -> DataFrame:
    """Find month blocks that are later than the report month and therefore belong to the previous year.

    The load assigns every block to the year in the file name.
    """
    report_month = col("report_month")
    block_month = month_number("period_month")
    stored_month = make_date(year(report_month), block_month, lit(1))
    blocks = select_measure_columns(rows, [layout]).withColumn(
        "report_month", file_month_start("file_name")
    )
    row_counts = (
        sheets.sheet_extents(rows, [layout])
        .filter(col("data_rows") > 0)
        .select("file_name", "data_rows")
    )
    return (
        blocks.filter(block_month > month(report_month))
        .join(disable_broadcast(row_counts), "file_name")
        .select(
            "file_name",
            "col_no",
            stored_month.alias("stored_month"),
            add_months(stored_month, -12).alias("likely_month"),
            col("data_rows").alias("record_count"),
        )
    )
