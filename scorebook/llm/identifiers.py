"""Detection of direct identifiers (PII): email and IP addresses, payment card and phone numbers.

The patterns are written to run in linear time and without recursion. Their lookbehinds and
possessive quantifiers do not change what matches, but prevent backtracking on a very long word or
number from stalling a task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rlike,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex and validator for one kind of identifier.

    Leftmost non-overlapping matches of ``pattern`` are accepted if they pass ``is_valid``. Rejected
    matches are not rescanned.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(reverse(regexp_extract_all(match, lit("[0-9]"), 0)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


IDENTIFIERS = (
    IdentifierPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
    ),
    IdentifierPattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    IdentifierPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    IdentifierPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

# One pattern per entry in IDENTIFIERS, for a substring that every valid match must contain.
_PREFILTER_PATTERNS = (
    r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
    r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    r"[0-9](?:[\x20-]?[0-9]){13}",
    r"\+[0-9](?:[\x20().-]*+[0-9]){9}",
)


def may_contain_identifier(text: Column | str) -> Column:
    """Apply a single-pass prefilter that rules out most texts, even those with many numbers."""
    return rlike(text, lit(f"(?=[0-9@+])(?:{'|'.join(_PREFILTER_PATTERNS)})"))
