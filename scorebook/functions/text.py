"""Clean up text decoding errors and detect missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    replace,
    startswith,
    trim,
    when,
)

# The character a decoder substitutes for invalid byte sequences.
REPLACEMENT_CHARACTER = "\ufffd"

# Strings, in lower case, that represent missing values in the exports.
NULL_TOKENS = ("", "null", "n/a")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def strip_replacement_characters(text: Column | str) -> Column:
    return replace(text, lit(REPLACEMENT_CHARACTER))


def starts_with_replacement_character(text: Column | str) -> Column:
    return startswith(text, lit(REPLACEMENT_CHARACTER))


def normalise_text(text: Column | str) -> Column:
    """Trim and lower-case manually entered text for comparison."""
    return lower(trim(text))


def is_null_like(text: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return whether the text is null or matches one of the lower-case ``tokens``.

    Matching is case-insensitive and does not trim the text.
    """
    return coalesce(lower(text).isin(*tokens), lit(True))


def nullify(text: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that match any of ``tokens`` with null."""
    return when(~is_null_like(text, tokens), as_column(text))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
