"""Normalization rules for codes, labels and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    rtrim,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    return btrim(text, lit(ASCII_WHITESPACE))


def clean_key(text: Column | str) -> Column:
    """Remove apostrophes and surrounding whitespace from a code or name."""
    return strip(_remove_apostrophes(text))


def clean_label(text: Column | str) -> Column:
    """Clean a drug name or pack size as in ``clean_key``, and replace double spaces with single spaces.

    Replacement is done in a single pass, so three or four spaces become two.
    """
    return strip(replace(_remove_apostrophes(text), lit("  "), lit(" ")))


def month_label(text: Column | str) -> Column:
    """Normalize a month for storage, so that ``' JAN'`` becomes ``'Jan'``.

    The first character of each word is converted to upper case, not Unicode title case.
    """

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), substr(word, lit(2)))

    return array_join(transform(split(lower(strip(text)), " "), capitalize), " ")


def normalize_stored_key(text: Column | str) -> Column:
    """Normalize a stored code or name for matching: trim trailing spaces and convert to upper case."""
    return upper(rtrim(text))


def drug_label(
    generic: Column, abbreviation: Column, strength: Column, formulation: Column
) -> Column:
    """Build the drug label used in reports, such as ``Tovaquex (TVQ) 20mg Syrup``.

    Parentheses are omitted only for an empty abbreviation. A null abbreviation leaves an unmatched closing
    parenthesis, which must be preserved because reports spell those drugs the same way.
    """
    suffix = concat_ws(" ", strength, formulation)
    with_abbreviation = concat(
        concat_ws(" (", generic, abbreviation), lit(") "), suffix
    )
    return when(abbreviation == "", concat_ws(" ", generic, suffix)).otherwise(
        with_abbreviation
    )


def _remove_apostrophes(text: Column | str) -> Column:
    return replace(text, lit("'"))
