"""Parse and convert reporting periods across file names, stored facts and calendar dates.

Stored months are free text and stored years can be any integer. Only January to December of the years
2000 to 2099 count as calendar months, so a monthly series never has more than 1,200 entries.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    make_date,
    nullif,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    try_to_date,
    upper,
    when,
)

from medtally.functions.text import ASCII_WHITESPACE, month_label

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
FIRST_YEAR, LAST_YEAR = 2000, 2099
UNDATED_PERIOD = 0

_CALENDAR_PERIOD = rf"\A\s*((?:{'|'.join(MONTHS)})\s*_20[0-9][0-9])(?:_|\z)"


def file_year(file_name: Column | str) -> Column:
    """Extract the raw year string from ``<sender>-<month>_<year>.xlsx``, or null if it is missing."""
    return get(split(_extract_period_text(file_name), "_"), 1)


def file_month(file_name: Column | str) -> Column:
    """Extract the month label from ``<sender>-<month>_<year>.xlsx``, or null if the name has no period."""
    period = _extract_period_text(file_name)
    return when(period.contains("_"), month_label(substring_index(period, "_", 1)))


def file_month_start(file_name: Column | str) -> Column:
    """Return the first day of the report month, or null if the name lacks a valid month and four-digit year."""
    period = regexp_extract(upper(_extract_period_text(file_name)), _CALENDAR_PERIOD, 1)
    return try_to_date(translate(period, ASCII_WHITESPACE, ""), "MMM_yyyy")


def file_sender(file_name: Column | str) -> Column:
    """Extract the sending office from a file name, in lower case."""
    return lower(substring_index(file_name, "-", 1))


def is_badly_named(file_name: Column | str) -> Column:
    """Check whether a file name is missing its period. Such files are not loaded."""
    return file_year(file_name).isNull()


def month_number(month: Column | str) -> Column:
    """Map ``Jan``-``Dec`` (case-insensitive) to 1-12, and any other string to 0."""
    return array_position(lit(list(MONTHS)), upper(month)).cast("int")


def month_index(year: Column, month: Column | str) -> Column:
    """Return a sequential index for a calendar month, or null for an invalid period."""
    return _encode_period(year, 12, nullif(month_number(month), lit(0)) - 1)


def month_index_of(day: datetime.date) -> int:
    """Return the ``month_index`` of the month containing ``day``."""
    return day.year * 12 + day.month - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index``."""
    return make_date(year_of(index), index % 12 + 1, lit(1))


def year_of(index: Column) -> Column:
    """Return the year for a ``month_index``."""
    return (index / 12).cast("int")


def period_of_fact() -> Column:
    """Return a fact's partition key, such as ``202305`` for May 2023.

    Invalid months share one partition per year (``202300``) and invalid years share partition 0,
    so no report can create more than 1,301 partitions.
    """
    period = _encode_period(col("period_year"), 100, month_number("period_month"))
    return coalesce(period, lit(UNDATED_PERIOD))


def period_of_date(day: Column | str) -> Column:
    """Return the monthly partition key for a date, such as ``202305``."""
    return F.year(day) * 100 + F.month(day)


def in_years_of(periods: Collection[int]) -> Column:
    """Build a ``period_year`` predicate that covers all facts in ``periods`` and can be pushed down to any source."""
    year = col("period_year")
    in_years = year.isin(
        sorted({period // 100 for period in periods if period != UNDATED_PERIOD})
    )
    return (
        in_years | ~year.between(FIRST_YEAR, LAST_YEAR)
        if UNDATED_PERIOD in periods
        else in_years
    )


def _encode_period(year: Column, multiplier: int, offset: Column) -> Column:
    """Return ``year * multiplier + offset``, or null if the year is outside the supported range.

    Uses 64-bit arithmetic to avoid overflow, because the optimizer may evaluate it before the range check.
    """
    return when(
        year.between(FIRST_YEAR, LAST_YEAR),
        (year.cast("long") * multiplier + offset).try_cast("int"),
    )


def _extract_period_text(file_name: Column | str) -> Column:
    return replace(get(split(file_name, "-"), 1), lit(".xlsx"))
