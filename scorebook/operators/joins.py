"""Skew-resistant joins.

When only totals are needed, :func:`weighted_join` joins aggregates, so duplicate keys on both sides
never cause a row explosion. When every row must be preserved, :func:`lookup_join` broadcasts tables
whose measured size is small enough and otherwise salts the hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scorebook.operators.frames import rename_by_position, quoted, union_all
from scorebook.operators.sieve import split_by_bloom_filter
from scorebook.runtime import scratch
from scorebook.runtime.session import broadcast_bytes, rows_per_task, tasks_for

SALT = "_salt"

# Expected occurrences in the hot-key sample of a key with just enough rows to fill one task.
_HOT_KEY_SAMPLE_HITS = 200

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000
_MAX_SALT_BUCKETS = 4096


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the smaller side of a many-to-one join.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    Grouping by a redundant column stops Spark from fusing this aggregation into the join's stage,
    which would disable the skew join optimisation.
    """
    return df.groupBy(*keys, F.hash(*keys).alias(SALT)).agg(*agg_exprs).drop(SALT)


def weighted_join(
    totals_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    measure_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Inner-join aggregated ``totals_df`` to ``other_df``, giving the totals of a row-level join.

    Rows of ``other_df`` are counted by ``keys`` and the ``carry`` columns to include in the output,
    and the additive ``measure_cols`` are multiplied by that count.
    """
    group_cols = [*keys, *carry]
    row_count = count("*").alias("_copies")
    if set(totals_df.columns) == {*keys, *measure_cols}:
        # One total per key cannot be skewed, so the join may reuse the aggregation's shuffle.
        counts_df = other_df.groupBy(*group_cols).agg(row_count)
    else:
        counts_df = aggregate_by_key(other_df, group_cols, row_count)
    scaled = {name: expr(f"`{name}` * _copies") for name in measure_cols}
    return totals_df.join(counts_df, list(keys)).withColumns(scaled).drop("_copies")


def lookup_join(
    df: DataFrame, *lookup_dfs: DataFrame, how: str = "left", by_row_count: bool = False
) -> DataFrame:
    """Join ``df`` to each lookup table on their common columns.

    Each lookup table must have one row per key. ``how`` is left, inner, left_semi or left_anti. The
    result has the columns of ``df`` followed by the added lookup columns. Each lookup table is read
    once to estimate its size and once to join it, so materialise expensive ones first.

    Spark sizes join partitions by compressed bytes. ``by_row_count`` sizes them by row count
    instead, for narrow rows that need many times their compressed size to sort.
    """
    broadcast_threshold = broadcast_bytes(df.sparkSession)
    small_dfs, large_dfs = [], []
    for lookup_df, size in zip(
        lookup_dfs, _estimate_table_sizes(lookup_dfs), strict=True
    ):
        (small_dfs if size <= broadcast_threshold else large_dfs).append(lookup_df)
    if how == "left" and len(large_dfs) > 2:
        joined_df = _join_via_distinct_keys(df, large_dfs, by_row_count)
    else:
        joined_df = _join_salted(df, large_dfs, how, by_row_count)
    for lookup_df in small_dfs:
        joined_df = joined_df.join(broadcast(lookup_df), _keys(df, lookup_df), how)
    column_order = dict.fromkeys(
        name for input_df in (df, *lookup_dfs) for name in input_df.columns
    )
    return joined_df.selectExpr(
        *(quoted(name) for name in column_order if name in joined_df.columns)
    )


def sparse_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run a left_semi or left_anti :func:`lookup_join` where few rows of ``df`` match ``keys_df``.

    If the keys are too large to broadcast, a Bloom filter limits the shuffle to possible matches.
    """
    if _estimate_table_sizes([keys_df])[0] <= broadcast_bytes(df.sparkSession):
        return lookup_join(df, keys_df, how=how)
    # Cast to a common type, since equal values of different types can hash differently.
    common_schema = df.select(*map(quoted, keys_df.columns)).union(keys_df).schema
    key_hash = xxhash64(
        *(col(quoted(field.name)).cast(field.dataType) for field in common_schema)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys_df.select(key_hash), key_hash
    )
    filtered_df = lookup_join(candidates_df, keys_df, how=how)
    return unmatched_df.union(filtered_df) if how == "left_anti" else filtered_df


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Null is treated as a regular key. ``df`` is read more than once, so checkpoint it if expensive.
    """
    keyed_df = df.withColumn("_group", struct(*keys))
    return lookup_join(keyed_df, keyed_df.groupBy("_group").agg(*agg_exprs)).drop(
        "_group"
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the join keys with too many rows for one task, and the number of salt buckets.

    ``tasks`` is the number of tasks needed for all rows; ``hot_tasks`` covers only the hot keys.
    """

    key_types: Mapping[str, str]
    hashes: Sequence[int]
    salts: int
    tasks: int
    hot_tasks: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], weight: int = 1) -> HotKeys:
        """Detect hot keys from a sample. The estimate guides salting and never affects results.

        ``weight`` is the number of rows that each input row expands to within a task.
        """
        fraction = min(
            1.0, weight * _HOT_KEY_SAMPLE_HITS / rows_per_task(df.sparkSession)
        )
        sample_df = df.select(*keys).sample(fraction, seed=0)
        return cls.weigh(sample_df, keys, lit(weight / fraction))

    @classmethod
    def weigh(cls, df: DataFrame, keys: Sequence[str], row_weight: Column) -> HotKeys:
        """Detect hot keys from weighted rows, each representing ``row_weight`` rows."""
        spark = df.sparkSession
        key_counts = dict(
            df.select(xxhash64(*keys).alias("key"), row_weight.alias("size"))
            .rollup("key")
            .agg(F.sum("size").alias("total"))
            .filter(col("total") > rows_per_task(spark))
            .orderBy(desc("total"))
            .take(_MAX_HOT_KEYS + 1)
        )
        # Hashes are never null, so the null key is the rollup's grand total.
        tasks = tasks_for(spark, math.ceil(key_counts.pop(None, 0)))
        hot_tasks = tasks_for(spark, math.ceil(sum(key_counts.values())))
        salts = min(
            math.ceil(max(key_counts.values(), default=1) / rows_per_task(spark)),
            _MAX_SALT_BUCKETS,
        )
        return cls(
            dict(df.select(*keys).dtypes), list(key_counts), salts, tasks, hot_tasks
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, by_row_count: bool = False
    ) -> DataFrame:
        keys = list(self.key_types)
        should_repartition = by_row_count and self.tasks > 1
        # Spark would drop a constant salt from the join keys and then shuffle both sides again.
        if self.hashes or not should_repartition:
            keys, df, lookup_df = (
                [*keys, SALT],
                self.spread(df),
                self.replicate(lookup_df),
            )
        if should_repartition:
            df, lookup_df = (
                side.repartition(self.tasks, *keys) for side in (df, lookup_df)
            )
        return df.join(lookup_df, keys, how).drop(SALT)

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into DataFrames with disjoint keys and bounded partition sizes.

        Regular keys are hash-partitioned, so grouping by them needs no further shuffle. Hot keys,
        if any, form a second DataFrame that is partitioned round-robin.
        """
        if self.tasks == 1:
            return [df]
        regular_df = df.filter(~self._is_hot()).repartition(self.tasks, *self.key_types)
        hot_df = df.filter(self._is_hot()).repartition(self.hot_tasks)
        return [regular_df, hot_df] if self.hashes else [regular_df]

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the large side of the join.

        The salt comes from the input partition id. Unlike a row hash, this separates identical
        rows; unlike a random number, it is stable across task retries.
        """
        salt = pmod(spark_partition_id(), lit(self.salts))
        return df.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row on the small side of the join, once per salt value."""
        max_salt = when(self._is_hot(), self.salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def _is_hot(self) -> Column:
        if not self.hashes:
            return lit(False)
        keys_sql = ", ".join(
            f"try_cast(`{key}` AS {dtype})" for key, dtype in self.key_types.items()
        )
        return expr(
            f"xxhash64({keys_sql}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def _keys(df: DataFrame, lookup_df: DataFrame) -> list[str]:
    keys = [name for name in lookup_df.columns if name in df.columns]
    if not keys:
        raise ValueError(f"no column of {lookup_df.columns} is among {df.columns}")
    return keys


def _join_salted(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], how: str, by_row_count: bool
) -> DataFrame:
    joined_df = df
    for lookup_df in lookup_dfs:
        joined_df = HotKeys.find(df, _keys(df, lookup_df)).join(
            joined_df, lookup_df, how, by_row_count
        )
    return joined_df


def _join_via_distinct_keys(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], by_row_count: bool
) -> DataFrame:
    """Join the lookup tables to the distinct key combinations so ``df`` is shuffled only once."""
    keys = dict.fromkeys(
        key for lookup_df in lookup_dfs for key in _keys(df, lookup_df)
    )
    keyed_df = df.withColumn("_keys", struct(*keys))
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    keys_df = scratch.written_table(counts_df, "keys").withColumn(
        "_keys", struct(*keys)
    )
    enriched_df = _join_salted(keys_df, lookup_dfs, "left", by_row_count).drop(
        *keys, "_rows"
    )
    hot_keys = HotKeys.weigh(keys_df, ["_keys"], col("_rows"))
    return hot_keys.join(keyed_df, enriched_df, "left", by_row_count)


def _estimate_table_sizes(dfs: Sequence[DataFrame]) -> list[int]:
    """Estimate each table's uncompressed size in bytes, using a single query."""

    def estimate_size(index: int, df: DataFrame) -> DataFrame:
        row_bytes = " + ".join(
            _cell_bytes_sql(name, dtype)
            for name, dtype in rename_by_position(df).dtypes
        )
        return rename_by_position(df).selectExpr(
            f"{index} AS number", f"sum({row_bytes}) AS bytes"
        )

    sizes = dict(
        union_all(estimate_size(index, df) for index, df in enumerate(dfs)).collect()
    )
    return [sizes[index] or 0 for index in range(len(dfs))]


def _cell_bytes_sql(name: str, sql_type: str) -> str:
    is_variable_width = sql_type in ("string", "binary") or "<" in sql_type
    return f"16L + nvl(octet_length(string({name})), 0)" if is_variable_width else "16L"
