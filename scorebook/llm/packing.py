"""Pack pieces into training sequences using hierarchical best-fit decreasing bin packing.

Each group is packed independently, placing pieces longest first into the fullest bin with room
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Nearly full bins are finalised.
The rest become the items of the next level, where groups are merged, until one group remains.
If too many bins remain to reduce the group count, bins over half full are finalised as well.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from scorebook.llm.columns import bucket
from scorebook.runtime import scratch


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    length_column: str = "length",
    group_items: int = 20_000,
    nearly_full: float = 0.995,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, overwriting columns with those names.

    Sequences are contiguous from offset 0 and at most ``capacity`` long. Each task packs about
    ``group_items`` items, and bins that reach the fill ratio ``nearly_full`` are finalised. If too
    many remain to merge into fewer groups, those over half full are also finalised, since no two
    of them fit together. The rest are merged level by level into a single group.

    Every row is placed once, including duplicates, and ties on length follow input order. Rows
    whose length is null, negative or above the capacity get nulls. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    size = col(length_column).cast("long")
    indexed = pieces.select(monotonically_increasing_id(), size, struct("*"))
    staged = scratch.written_table(indexed.toDF("item", "size", "row"), "pieces")

    with scratch.workspace(spark, "packing") as workspace:
        items = staged.select("item", "size").filter(col("size").between(0, capacity))
        n_groups = max(1, math.ceil(items.count() / group_items))
        items = items.withColumn("group", bucket(n_groups, "item"))
        levels = [workspace.table(_pack_groups(items, capacity), "level")]
        while n_groups > 1:
            underfull = levels[-1].filter(
                f"item = bin AND fill < {nearly_full * capacity}"
            )
            next_n_groups = math.ceil(underfull.count() / group_items)
            if next_n_groups >= n_groups:
                # Best fit leaves at most one bin per group half full or less, so n_groups shrinks.
                underfull = underfull.filter(2 * col("fill") <= capacity)
                next_n_groups = math.ceil(underfull.count() / max(group_items, 2))
            if not next_n_groups:
                break
            n_groups = next_n_groups
            items = underfull.selectExpr(
                "item", "fill AS size", f"`group` % {n_groups} AS `group`"
            )
            levels.append(workspace.table(_pack_groups(items, capacity), "level"))
        placements = scratch.written_table(_resolve_nested_bins(levels), "placements")

    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return (
        staged.join(placements, "item", "left").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and piece start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", col(ids_column).alias("ids"))))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets"))
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset. A bin is identified by the index of its first item."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    bins, offsets = [], []
    for item_index, size in enumerate(sizes):
        best_index = bisect.bisect_left(free_spaces, size)
        if best_index == len(free_spaces):
            bin_id, free_space = item_index, capacity
        else:
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "fill": np.bincount(bins, sizes)[bins].astype(np.int64),
            }
        )

    return items.groupBy("group").applyInArrow(
        pack_group, "`group` long, item long, bin long, offset long, fill long"
    )


def _resolve_nested_bins(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by joining the levels from the root down."""
    resolved = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        resolved = level.join(
            resolved.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return resolved
