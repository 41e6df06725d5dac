"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def digest(*values: Column | str) -> Column:
    """Hash large values into a non-null 128-bit key for joins and aggregations."""
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def bucket(num_buckets: Column | int, *values: Column | str) -> Column:
    """Hash values into one of ``num_buckets`` buckets, deterministically across task retries."""
    return pmod(xxhash64(*values), lit(num_buckets))


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``."""
    return coalesce(crc32(col(key).cast("string")) % num_folds == fold, lit(False))
