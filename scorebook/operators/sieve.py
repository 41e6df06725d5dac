"""Bloom filtering to isolate the few rows that need a shuffle and avoid shuffling the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from scorebook.operators.frames import quoted
from scorebook.runtime.session import broadcast_bytes

# Each Bloom filter word is broadcast as a row of two numbers: its index and its 64 bits.
_WORD_BYTES = 32


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, *hashes: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have one of their ``hashes`` in ``lookup_df``, and the rest.

    ``lookup_df`` is a single column of 64-bit hashes, used to build a Bloom filter that is always
    small enough to broadcast. More hashes mean more false positives, but there are no false
    negatives. Rows with equal hashes go to the same output. Each output re-evaluates ``df``, so it
    must be deterministic.
    """
    num_words = max(1, broadcast_bytes(df.sparkSession) // _WORD_BYTES)
    bloom = (
        lookup_df.toDF("hash")
        .groupBy(expr(f"pmod(hash, {num_words}) AS word"))
        .agg(expr(f"bit_or({_bit_mask_sql('hash')}) AS bits"))
    )
    probed, conditions = df, []
    for index, hash_expr in enumerate(hashes):
        hash_col, word_col, bits_col = (
            f"_{name}_{index}" for name in ("hash", "word", "bits")
        )
        probed = probed.withColumn(hash_col, hash_expr).join(
            broadcast(bloom.toDF(word_col, bits_col)),
            expr(f"pmod({hash_col}, {num_words}) = {word_col}"),
            "left",
        )
        conditions.append(
            f"({_bit_mask_sql(hash_col)} & ~coalesce({bits_col}, 0L)) = 0"
        )
    is_hit = expr(" OR ".join(conditions))
    columns = [quoted(name) for name in df.columns]
    return probed.filter(is_hit).selectExpr(*columns), probed.filter(
        ~is_hit
    ).selectExpr(*columns)


def _bit_mask_sql(hash_col: str) -> str:
    """Return SQL for the mask of three bits that a hash sets in its word."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return f"({' | '.join(bits)})"
