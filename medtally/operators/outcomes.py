"""Load auditing: rejected records and files, and the status of each sheet and workbook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from medtally.functions.messages import file_message, reject_message, sheet_message
from medtally.functions.periods import is_badly_named
from medtally.layouts import TARGETS, Layout, sheet_names
from medtally.operators.joins import disable_broadcast, skew_safe_join, union_all
from medtally.operators.validation import BAD_FILE_NAME, UNREADABLE_FILE
from medtally.tables import FILE_METADATA_COLUMNS, POSITION_COLUMNS

INSERTED = "inserted"
SKIPPED = "skipped"
REJECTED = "rejected"
COMPLETED, FAILED = "completed", "failed"

_COUNT_COLUMNS = (
    "row_count",
    "record_count",
    "inserted",
    "rejected",
    "inserted_total",
    "formula_cells",
    "unsaved_formulas",
)


def reject_log_arguments(layouts: Sequence[Layout]) -> Column:
    """Return a rejected record's cleaned text values in log message order, or null for a valid record."""
    arguments = when(isnull("reason"), None)
    for target in dict.fromkeys(layout.target for layout in layouts):
        arguments = arguments.when(
            col("target") == target, array(*TARGETS[target].arguments)
        )
    return arguments


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that have a rejection reason, each with its log message."""
    message = reject_message(*map(col, ("sheet_name", "reason", "target", "arguments")))
    rejected_df = records.filter(isnotnull("reason"))
    return rejected_df.select(
        *POSITION_COLUMNS, "target", "reason", "arguments", message.alias("message")
    )


def rejected_files(rows: DataFrame) -> DataFrame:
    """Return the files in decoded ``rows`` that are unreadable or have an invalid name, each with its log message."""
    errors = rows.select("file_name", "damage", _file_error().alias("reason")).filter(
        isnotnull("reason")
    )
    message = file_message(*map(col, ("file_name", "reason", "damage")))
    return errors.distinct().select("file_name", "reason", message.alias("message"))


def record_outcomes(records: DataFrame, inserted_df: DataFrame) -> DataFrame:
    """Classify each record as inserted, skipped or rejected, given the rows that were written.

    The join uses 64-cell chunks of each sheet row, so file and sheet names are shuffled only once per chunk.
    """
    chunk_key = ["file_name", "sheet_name", "row_no", "stretch"]
    chunk_no = shiftright("col_no", 6)
    bitmaps = inserted_df.withColumn("stretch", chunk_no).groupBy(chunk_key)
    bitmaps = bitmaps.agg(expr("bit_or(shiftleft(1L, col_no & 63))").alias("written"))
    # collect_list uses sort-based aggregation here; a leading hash key avoids most string comparisons.
    chunks = records.filter(isnull("reason")).withColumn("stretch", chunk_no)
    chunks = chunks.groupBy(
        xxhash64(*chunk_key).alias("line"), *chunk_key, "target", "reason"
    )
    chunks = chunks.agg(collect_list("col_no").alias("columns"))
    cells = skew_safe_join(
        chunks, disable_broadcast(bitmaps), chunk_key, "left"
    ).withColumn("col_no", explode("columns"))
    outcome = when(expr("bit_get(written, col_no & 63) = 1"), INSERTED).otherwise(
        SKIPPED
    )
    valid_df = cells.select(
        *POSITION_COLUMNS, "target", outcome.alias("outcome"), "reason"
    )
    rejected_df = records.filter(isnotnull("reason")).withColumn(
        "outcome", lit(REJECTED)
    )
    return valid_df.union(rejected_df.select(valid_df.columns))


def workbook_status(
    rows: DataFrame,
    layouts: Sequence[Layout],
    records: DataFrame,
    inserted_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per file with its status, its counts and a map of per-sheet results.

    ``rows`` may be decoded rows or their outlines. A sheet fails if any of its records is rejected.
    A file fails if it is unreadable, has an invalid name or has a failed sheet. Otherwise it is
    completed, even if it has no recognized sheets.
    """
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    sheet_ok = col("rejected") == 0
    is_loadable = isnull("file_error")
    sheet = struct(
        "record_count",
        "inserted",
        "rejected",
        sheet_ok.alias("sheet_ok"),
        sheet_message(sheet_ok).alias("message"),
    )
    was_read = isnotnull("sheet_name") & ~is_badly_named("file_name")
    # The map has at most one entry per layout.
    sheets = map_from_entries(
        sort_array(collect_list(when(was_read, struct("sheet_name", sheet))))
    )
    return (
        _count_contributions(rows, layouts, records, inserted_df)
        .groupBy("file_name", "sheet_name", *FILE_METADATA_COLUMNS)
        .agg(*sums)
        .groupBy("file_name")
        .agg(
            *(F.max(name).alias(name) for name in FILE_METADATA_COLUMNS),
            sheets.alias("sheets"),
            *sums,
        )
        .filter(col("row_count") > 0)
        .withColumn("file_error", _file_error())
        .withColumns(
            {
                "status": when(is_loadable & sheet_ok, COMPLETED).otherwise(FAILED),
                "skipped": col("record_count") - col("inserted") - col("rejected"),
                "formula_cells": when(is_loadable, col("formula_cells")).otherwise(0),
                "unsaved_formulas": when(
                    is_loadable, col("unsaved_formulas")
                ).otherwise(0),
            }
        )
    )


def sheet_status(workbooks: DataFrame) -> DataFrame:
    """Explode ``workbook_status`` rows or manifest entries into one row per sheet."""
    workbook_ok = (col("status") == COMPLETED).alias("workbook_ok")
    sheets = workbooks.select(
        "file_name", explode("sheets").alias("sheet_name", "sheet"), workbook_ok
    )
    details = (
        "sheet.record_count",
        "sheet.rejected",
        "sheet.sheet_ok",
        "sheet.message",
    )
    return sheets.select("file_name", "sheet_name", *details, "workbook_ok")


def _count_contributions(
    rows: DataFrame,
    layouts: Sequence[Layout],
    records: DataFrame,
    inserted_df: DataFrame | None,
) -> DataFrame:
    """Return the contribution of each sheet row, record and inserted row to its sheet's ``_COUNT_COLUMNS``."""
    known_sheet = when(col("sheet_name").isin(sheet_names(layouts)), col("sheet_name"))
    sheet_key = ("file_name", "sheet_name")
    file_exprs = (
        *FILE_METADATA_COLUMNS,
        "1 AS row_count",
        "formula_cells",
        "unsaved_formulas",
    )
    record_exprs = (
        "1 AS record_count",
        "IF(reason IS NULL, 0, 1) AS rejected",
        "0 AS inserted",
        "0 AS inserted_total",
    )
    count_dfs = [
        rows.withColumn("sheet_name", known_sheet).selectExpr(*sheet_key, *file_exprs),
        records.selectExpr(*sheet_key, *record_exprs),
    ]
    if inserted_df is not None:
        total = "total" if "total" in inserted_df.columns else "0"
        count_dfs.append(
            inserted_df.selectExpr(
                *sheet_key, "1 AS inserted", f"{total} AS inserted_total"
            )
        )
    return union_all(count_dfs)


def _file_error() -> Column:
    return when(isnotnull("damage"), UNREADABLE_FILE).when(
        is_badly_named("file_name"), BAD_FILE_NAME
    )
