"""Apply upserts and deletes by key.

A change set has one row per key, with the target's columns and a boolean ``deleted``. Each change
replaces all target rows with its key, or removes them if ``deleted`` is true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.operators.joins import sparse_filter

DELETED = "deleted"


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to the target. Rows with a null key column are left unchanged."""
    unchanged_df = sparse_filter(target_df, changes_df.select(*keys), how="left_anti")
    return unchanged_df.unionByName(_get_upserts(changes_df))


def get_affected_values(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the distinct values of ``column`` in the rows that the changes would remove or add."""
    if column in keys:
        return changes_df.select(column).distinct()
    removed_df = sparse_filter(target_df, changes_df.select(*keys), how="left_semi")
    return (
        removed_df.select(column)
        .union(_get_upserts(changes_df).select(column))
        .distinct()
    )


def _get_upserts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(f"NOT {DELETED}").drop(DELETED)
