"""Message formatting for the error logs and status reports shown to senders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    regexp_replace,
    when,
)

# Log entry templates, the placeholder for blank cells, and sheet status messages.
RECORD_ERROR = "SHEET: %s ERROR: %s PROCEDURE: CALL proc_save_%s('%s');"
FILE_ERROR = "FILE: %s ERROR: %s"
BLANK_ARGUMENT = "None"
SHEET_SUCCEEDED = "Sheet Import Success!"
SHEET_FAILED = "Sheet Import Failed!"


def reject_message(
    sheet: Column, reason: Column, target: Column, arguments: Column
) -> Column:
    """Format the log entry for a rejected record, quoting each field value."""
    return format_string(
        RECORD_ERROR,
        sheet,
        reason,
        target,
        array_join(arguments, "','", BLANK_ARGUMENT),
    )


def file_message(file_name: Column, reason: Column, detail: Column) -> Column:
    """Format the log entry for a file that could not be loaded at all."""
    return concat_ws(" DETAIL: ", format_string(FILE_ERROR, file_name, reason), detail)


def sheet_message(sheet_ok: Column) -> Column:
    return when(sheet_ok, SHEET_SUCCEEDED).otherwise(SHEET_FAILED)


def single_line(text: Column | str) -> Column:
    """Replace each line break with a space."""
    return regexp_replace(text, r"\R", " ")
