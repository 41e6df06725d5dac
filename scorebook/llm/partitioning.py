"""Sampling, blocking and join helpers that keep task sizes bounded under data skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from scorebook.llm.columns import bucket
from scorebook.operators.joins import lookup_join

_HASH_RANGE = 2**53


def bounded_sample(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``limit`` rows with the lowest key hashes.

    Rows are prefiltered by hash, so the sort never processes much more than the sample.
    """
    key_hash = bucket(_HASH_RANGE, lit("sample"), key)
    fraction = min(1.0, (limit + 6 * math.sqrt(limit)) / max(total_rows, 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(limit)
    )


def group_into_tiles(
    df: DataFrame,
    keys: list[str],
    hash_column: str,
    block_rows: int,
    clique: str | None = None,
) -> GroupedData:
    """Group rows into bounded-size tiles so that any two with the same ``keys`` share a tile.

    Groups larger than ``block_rows`` are hash-partitioned into blocks by ``hash_column``. Each pair
    of blocks ``low <= high`` forms one tile, whose ``block`` column distinguishes the two sides.

    Rows with the same non-null value in the ``clique`` column need not be compared. A group's
    largest clique gets dedicated blocks, paired only with the other blocks, so its cost is linear.
    """
    clique_id = col(clique) if clique else lit(None).cast("int")
    oversized_groups = (
        df.groupBy(*keys, clique_id.alias("clique"))
        .agg(count("*").alias("size"))
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("total"),
            expr(
                "max(struct(size, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
            ),
        )
        .filter(col("total") > block_rows)
        .selectExpr(
            *keys,
            "largest.clique AS largest",
            f"ceil((total - nvl(largest.size, 0)) / {block_rows}) AS blocks",
            f"ceil(largest.size / {block_rows}) AS clique_blocks",
        )
    )
    blocks = coalesce("blocks", lit(1))
    clique_blocks = coalesce("clique_blocks", lit(0))
    in_largest_clique = clique_id == col("largest")
    block = when(in_largest_clique, blocks + bucket(clique_blocks, hash_column))
    n_partners = when(in_largest_clique, blocks).otherwise(blocks + clique_blocks)
    return (
        lookup_join(df, oversized_groups)
        .filter(n_partners > 0)
        .withColumn("block", block.otherwise(bucket(blocks, hash_column)))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("largest", "blocks", "clique_blocks", "partner")
        .groupBy(*keys, "low", "high")
    )


def left_join_nested(df: DataFrame, key: Column | str, lookup: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup``, nesting each input row in a ``row`` struct.

    The first column of ``lookup`` is the join key. Nesting prevents column name collisions.
    """
    return lookup_join(
        df.select(struct("*"), key).toDF("row", lookup.columns[0]), lookup
    )
