"""Numeric string parsing and ratios with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, rlike, try_divide, when

from scorebook.functions.text import as_column

_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def parse_double(text: Column | str) -> Column:
    """Parse a decimal string as a double, or null. A plain cast also accepts 1d, NaN or 0x1p3."""
    return when(rlike(text, lit(_DECIMAL_PATTERN)), as_column(text).try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a bigint, ignoring surrounding spaces; null if invalid."""
    return when(rlike(text, lit(_INTEGER_PATTERN)), as_column(text).try_cast("bigint"))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, rounding half up to two decimal places.

    The numerator must be an integer or decimal, and the denominator positive. Integer division
    keeps ties exact: as a double, 201/200 is just below 1.005.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    hundredths = call_function(
        "div", F.abs(numerator) * 200 + denominator, denominator * 2
    )
    return when(numerator < 0, -hundredths).otherwise(hundredths) / 100


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    return rounded_ratio(as_column(part) * 100, total)


def format_percent(percentage: Column | str) -> Column:
    """Format a percentage as a string, such as 33.33% or 100.0%."""
    return concat(as_column(percentage).cast("string"), lit("%"))
