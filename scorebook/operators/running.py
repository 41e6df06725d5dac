"""Skew-resistant window operations for groups of any size.

A window partitioned by group sends each entire group to one task. These functions instead
range-partition rows into evenly sized blocks by sort order. Each block is computed independently,
then offset by the totals of the preceding blocks in its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from scorebook.runtime import scratch
from scorebook.runtime.session import rows_per_task

Order = Sequence[Column | str]

_BLOCK = "_block"
_BUCKET = "_piece"


def running_totals(
    rows: DataFrame, group: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each of the non-null ``values``.

    ``order`` must have no ties within a group.
    """
    running_window = _within_block_window(group, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_df = scratch.checkpoint(
        _assign_range_blocks(rows, group, order).withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
    )
    preceding = _cross_block_window(group).rowsBetween(Window.unboundedPreceding, -1)
    blocks = local_df.groupBy(*group, _BLOCK).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return _add_block_offsets(
        local_df, blocks, group, {name: F.sum(name).over(preceding) for name in values}
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running_totals(rows, group, order, **{output_col: lit(1)})


def number_consecutive_runs(
    rows: DataFrame, group: Sequence[str], order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Number each group's runs of consecutive equal, non-null ``value_col`` values from 1."""
    window = _within_block_window(group, order)
    starts_run = ~equal_null(value_col, lag(value_col).over(window))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    local_df = scratch.checkpoint(
        _assign_range_blocks(rows, group, order)
        .withColumn(output_col, starts_run)
        .withColumn(output_col, count_if(output_col).over(running_window))
    )
    blocks = local_df.groupBy(*group, _BLOCK).agg(
        F.max(output_col).alias("_runs"),
        min_by(value_col, output_col).alias("_first"),
        max_by(value_col, output_col).alias("_last"),
    )
    summary_window = _cross_block_window(group)
    # Avoid double-counting a run that continues from the previous block.
    continues_run = equal_null("_first", lag("_last").over(summary_window)).cast("int")
    blocks = blocks.withColumn(
        "_step", lag("_runs").over(summary_window) - continues_run
    )
    return _add_block_offsets(
        local_df, blocks, group, {output_col: F.sum("_step").over(summary_window)}
    )


def with_offset_values(
    rows: DataFrame, group: Sequence[str], position_col: str, offset: int, **values: str
) -> DataFrame:
    """Add ``values`` from ``offset`` rows ahead in the group (lead), or behind if negative (lag).

    ``position_col`` must number each group's rows without gaps. Rows near a block boundary are
    replicated to the adjacent block, so each block can be processed independently.
    """
    block_size = max(rows_per_task(rows.sparkSession), abs(offset))
    source_block = expr(f"`{position_col}` div {block_size}")
    target_block = expr(f"(`{position_col}` - ({offset})) div {block_size}")
    window = _within_block_window(group, [position_col])
    return (
        rows.withColumn(
            _BLOCK, explode(array_distinct(array(source_block, target_block)))
        )
        .withColumns(
            {name: lead(value, offset).over(window) for name, value in values.items()}
        )
        .filter(col(_BLOCK) == source_block)
        .drop(_BLOCK)
    )


def _assign_range_blocks(
    rows: DataFrame, group: Sequence[str], order: Order
) -> DataFrame:
    """Add a range partition ID. Boundaries are nondeterministic, so callers must checkpoint."""
    return rows.repartitionByRange(*group, *order).withColumn(
        _BLOCK, spark_partition_id()
    )


def _within_block_window(group: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*group, _BLOCK).orderBy(*order)


def _cross_block_window(group: Sequence[str]) -> WindowSpec:
    """Return a window over block summaries. A group has at most one per shuffle partition."""
    return Window.partitionBy(*group).orderBy(_BLOCK)


def _add_block_offsets(
    local_df: DataFrame,
    blocks: DataFrame,
    group: Sequence[str],
    offsets: dict[str, Column],
) -> DataFrame:
    """Add each group's offsets from preceding blocks to the block-local results.

    Only a block's first group can start in an earlier block, so at most one row per block is
    broadcast.
    """
    join_key = struct(*group, _BLOCK)
    offsets_df = blocks.select(
        join_key.alias(_BUCKET), array(*offsets.values()).alias("_carry")
    ).filter("_carry[0] IS NOT NULL")
    adjusted_cols = {
        name: expr(f"`{name}` + coalesce(_carry[{i}], 0)")
        for i, name in enumerate(offsets)
    }
    return (
        local_df.withColumn(_BUCKET, join_key)
        .join(broadcast(offsets_df), _BUCKET, "left")
        .withColumns(adjusted_cols)
        .drop(_BLOCK, _BUCKET, "_carry")
    )
