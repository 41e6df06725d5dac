"""Approximate profiling. Only fixed-size sketches are shuffled, never the raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
)

from scorebook.operators.cells import INTEGRAL_TYPES
from scorebook.operators.frames import rename_by_position, literal_array

# 2**14 registers take 16 KiB and give a standard error of 0.8%.
_LOG_REGISTERS = 14

# Input partitions are merged in this many independent buckets to avoid a single-task bottleneck.
_LANES = 256


def cardinality_summaries(df: DataFrame, period_col: str) -> DataFrame:
    """Compute the exact ``filled_count`` and a HyperLogLog ``sketch`` per period and column."""
    renamed = rename_by_position(df)
    summaries_sql = ", ".join(
        f"struct(count({name}) AS filled_count, "
        f"hll_sketch_agg({_sketch_input_sql(name, sql_type)}, {_LOG_REGISTERS}) AS sketch)"
        for name, sql_type in renamed.dtypes
    )
    return (
        renamed.groupBy(col(f"c{df.columns.index(period_col)}").alias("period"))
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("period", "posexplode(summaries) AS (place, summary)")
        .select(get(literal_array(df.columns), "place"), "period", "summary.*")
        .toDF("column_name", period_col, "filled_count", "sketch")
    )


def estimate_cardinality(
    summaries: DataFrame, period_col: str, overall: str
) -> DataFrame:
    """Estimate distinct counts per period and, in rows flagged ``overall``, across all periods."""
    return summaries.groupingSets(
        [["column_name", period_col], ["column_name"]], "column_name", period_col
    ).agg(
        (grouping(period_col) == 1).alias(overall),
        F.sum("filled_count").alias("filled_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def heavy_values(df: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Return each column's non-null heavy hitters, most frequent first.

    Every value with a relative frequency above ``min_support`` is listed, and none below half of
    it. Counts are off by at most ``min_support / 4`` of the rows. Each bucket reports its top
    values from a frequent-items sketch. A bucket's overcounts and omissions are bounded by a
    fraction of its own row count, so the error bounds also hold for the sum.
    """
    top_k = math.ceil(8 / min_support)
    max_items_tracked = 4 * top_k
    renamed = rename_by_position(df)
    top_k_sql = ", ".join(
        f"CAST(approx_top_k({name}, {top_k}, {max_items_tracked}) "
        "AS array<struct<item: string, count: bigint>>)"
        for name in renamed.columns
    )
    buckets = (
        renamed.selectExpr("*", f"pmod(spark_partition_id(), {_LANES}) AS lane")
        .groupBy("lane")
        .agg(count("*").alias("lane_rows"), expr(f"array({top_k_sql}) AS commonest"))
        .selectExpr("lane_rows", "posexplode(commonest) AS (place, items)")
    )
    # Nulls are never reported, so a null item serves as a sentinel for each bucket's row count.
    items = """inline(array_append(filter(items, entry -> entry.item IS NOT NULL),
                                   named_struct('item', string(NULL), 'count', lane_rows)))"""
    all_columns = df.sparkSession.range(len(df.columns), numPartitions=1)
    is_heavy_hitter = (
        f"entry.item IS NOT NULL AND entry.found >= {0.75 * min_support} * row_count"
    )
    return (
        buckets.selectExpr("place", items)
        .union(all_columns.selectExpr("int(id)", "string(NULL)", "0L"))
        .groupBy("place", "item")
        .agg(F.sum("count").alias("found"))
        .groupBy("place")
        .agg(
            expr("max(found) FILTER (WHERE item IS NULL) AS row_count"),
            expr("sort_array(collect_list(struct(found, item)), false) AS candidates"),
        )
        .withColumn("heavy", expr(f"filter(candidates, entry -> {is_heavy_hitter})"))
        .select(
            get(literal_array(df.columns), "place").alias("column_name"),
            "row_count",
            col("heavy.item").alias("heavy_values"),
            col("heavy.found").alias("approx_counts"),
        )
    )


def _sketch_input_sql(name: str, sql_type: str) -> str:
    """Return SQL for the sketch input: a bigint, or a prefixed string (HLL skips empty strings)."""
    return (
        f"bigint({name})"
        if sql_type in INTEGRAL_TYPES
        else f"concat('.', string({name}))"
    )
