"""Deduplication operators. All of them combine duplicates map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from scorebook.operators.frames import quoted
from scorebook.operators.sieve import split_by_bloom_filter


def distinct_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicates from a flat batch or streaming DataFrame, treating nulls as equal.

    For batch input, only the candidates from :func:`split_duplicate_candidates` are shuffled and
    compared in full. The input is read more than once, so it must be deterministic. Passing its
    natural key as ``keys`` saves work and never changes the result.

    For streaming input, Spark would send every duplicate to the single task that holds the row's
    state, so each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    if df.isStreaming:
        return df.mapInArrow(
            deduplicate_batches, df.schema.toNullable()
        ).dropDuplicates()
    candidates_df, unique_df = split_duplicate_candidates(df, keys)
    return unique_df.union(candidates_df.dropDuplicates())


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates (every occurrence) and rows known to be unique.

    Only row hashes are shuffled. ``df`` is read more than once, so materialise it if it is expensive.
    ``keys`` restricts hashing to columns that distinguish most rows. Key values may repeat or be
    null; rows that share them are simply treated as candidates.
    """
    key_df = df.select(*map(quoted, keys)) if keys else df
    # Skip collated columns: strings that are equal under a collation may hash differently.
    hash_cols = [
        quoted(name) for name, dtype in key_df.dtypes if "collate" not in dtype
    ]
    row_hash = expr(f"xxhash64({', '.join(hash_cols) or 0})")
    duplicate_hashes = df.groupBy(row_hash.alias("hash")).count().filter("count > 1")
    return split_by_bloom_filter(df, duplicate_hashes.select("hash"), row_hash)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key (treating nulls as equal) and add the key's row count as ``copies``.

    The greatest row is kept, comparing the ``prefer`` columns and then all others, so the result
    does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *prefer}]
    ordering_sql = ", ".join(f"`{name}`" for name in [*prefer, *other_cols])
    return (
        df.groupBy(*keys)
        .agg(expr(f"max(struct({ordering_sql})) AS _kept"), count("*").alias("copies"))
        .selectExpr(
            *(
                f"`{name}`" if name in keys else f"_kept.`{name}`"
                for name in df.columns
            ),
            "copies",
        )
    )
