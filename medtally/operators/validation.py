"""Validate records against the store's type and length constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, when

from medtally.functions.logic import any_of
from medtally.layouts import MEASURE_TEXT, Layout
from medtally.operators.sheets import distinct_field_names

# Rejection reasons for files and records, in order of precedence.
UNREADABLE_FILE = "unreadable_file"
BAD_FILE_NAME = "bad_file_name"
SHORT_BLOCK = "short_block"
TOO_LONG = "too_long"
BAD_INTEGER = "bad_integer"
AMBIGUOUS_KEY = "ambiguous_key"
UNRESOLVED_KEY = "unresolved_key"
RECORD_REASONS = (SHORT_BLOCK, TOO_LONG, BAD_INTEGER, AMBIGUOUS_KEY, UNRESOLVED_KEY)

# Maximum length, in characters, of each string column in the store.
MAX_LENGTH = {
    "mflcode": 20,
    "facility_name": 150,
    "county_name": 30,
    "regimen_code": 6,
    "drug_name": 255,
    "pack_size": 20,
    "period_month": 3,
}


def is_too_long(records: DataFrame) -> Column:
    """Return true where any string column exceeds its ``MAX_LENGTH``."""
    return any_of(
        length(name) > MAX_LENGTH[name]
        for name in records.columns
        if name in MAX_LENGTH
    )


def validate_records(
    records: DataFrame, layouts: Sequence[Layout], blank_as_zero: bool = False
) -> DataFrame:
    """Add a rejection ``reason`` to unpivoted records that violate the store's type or length constraints.

    With ``blank_as_zero``, a blank (null) measure cell is treated as 0. This never applies to empty strings.
    """

    def is_required(measure: str) -> Column:
        return col("target").isin(
            [layout.target for layout in layouts if measure in layout.measures]
        )

    def fill_blank_with_zero(measure: str) -> Column:
        return when(isnull(MEASURE_TEXT[measure]) & is_required(measure), 0).otherwise(
            col(measure)
        )

    measures = distinct_field_names(layout.measures for layout in layouts)
    if blank_as_zero:
        records = records.withColumns(
            {measure: fill_blank_with_zero(measure) for measure in measures}
        )
    has_bad_integer = any_of(
        [
            isnull("period_year"),
            *(isnull(name) & is_required(name) for name in measures),
        ]
    )
    reason = (
        when(col("short_block"), SHORT_BLOCK)
        .when(is_too_long(records), TOO_LONG)
        .when(has_bad_integer, BAD_INTEGER)
    )
    return records.withColumn("reason", reason)
