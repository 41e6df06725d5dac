"""Strict parsing and formatting of the league's dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    replace,
    rlike,
    substring_index,
    when,
)

# Dates are formatted as M/d/yyyy in the raw exports and dd-MM-yyyy in the curated tables.
_RAW_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
CURATED_DATE_FORMAT = "dd-MM-yyyy"

_NOT_YEAR_ZERO = "(?<!0000)"


def is_well_formed_date(text: Column | str) -> Column:
    """Return whether the text matches the raw date format, even if invalid, such as 2/30/2011."""
    return rlike(text, lit(_RAW_DATE_PATTERN))


def parse_date(text: Column | str) -> Column:
    """Parse a raw date string, returning null if it is invalid.

    The string is rewritten as an ISO date and then cast. Spark's pattern parser would also accept
    001/1/2011 and signed years, and its result depends on the session time zone.
    """
    slash, dash = lit("/"), lit("-")
    year = substring_index(text, "/", -1)
    month_and_day = substring_index(text, "/", 2)
    iso_date = concat(year, dash, replace(month_and_day, slash, dash))
    return when(
        rlike(text, lit(_RAW_DATE_PATTERN + _NOT_YEAR_ZERO)), iso_date.try_cast("date")
    )


def format_date(date: Column | str) -> Column:
    """Format a date using the curated tables' date format."""
    return date_format(date, CURATED_DATE_FORMAT)
