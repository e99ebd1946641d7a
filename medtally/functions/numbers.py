"""Numeric helpers for parsing manually entered integers, safe division and medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, lit, shiftright, try_divide, when

_PLAIN_INTEGER = r"\A-?[0-9]{1,9}\z"
_DECIMAL_NUMBER = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def to_integer(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer, rounding half away from zero. Return null on failure.

    ``'-12.5'`` gives -13 and ``' 1e3 '`` gives 1000, while ``'1,000'`` and ``'NaN'`` give null.
    Rounding uses decimal arithmetic, so it is exact. The magnitude is checked first because
    casting a value with an extreme exponent, such as ``1e-999999999``, to decimal would take hours.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        .when(magnitude < 0.25, 0)
        .when(magnitude < 2.0**32, text.try_cast("decimal(10, 0)").try_cast("int"))
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two values if its length is even."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
