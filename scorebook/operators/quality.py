"""Data quality checks for flat tables: nulls, duplicates, encoding, foreign keys and rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    when,
)

from scorebook.functions.text import (
    NULL_TOKENS,
    is_null_like,
    starts_with_replacement_character,
)
from scorebook.operators.cells import COLUMN_KEY, schema_summary
from scorebook.operators.dedup import split_duplicate_candidates
from scorebook.operators.frames import (
    Tables,
    rename_by_position,
    literal_array,
    quoted,
    union_with_label,
    sum_columns,
    union_all,
)

# Possible results of a duplicate check.
DUPLICATES_FOUND = "Duplicates Found"
NO_DUPLICATES_FOUND = "No Duplicates Found"

_COPIES = "_copies"


def null_audit(tables: Tables, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Count nulls per column, including null placeholders in string columns."""

    def count_null_like(name: str, sql_type: str) -> Column:
        if sql_type == "string":
            return count_if(is_null_like(name, tokens))
        return expr(f"count_if({name} IS NULL)")

    return _aggregate_per_column(tables, count_null_like).selectExpr(
        *COLUMN_KEY, "figure AS null_like_count"
    )


def count_non_nulls(tables: Tables) -> DataFrame:
    """Return each column's 1-based position, row count and non-null count."""
    return _aggregate_per_column(tables, lambda name, _: count(name)).selectExpr(
        *COLUMN_KEY, "place + 1 AS column_no", "row_count", "figure AS filled_count"
    )


def table_sizes(tables: Tables) -> DataFrame:
    """Count the rows, columns and null cells in each table."""

    def compute_sizes(df: DataFrame) -> DataFrame:
        df = rename_by_position(df)
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"coalesce(sum({null_count_sql}), 0) AS null_cells",
        )

    return union_with_label({name: compute_sizes(df) for name, df in tables.items()})


def duplicate_check(
    tables: Tables,
    keys: Mapping[str, Sequence[str]] | None = None,
    *,
    tallied: bool = False,
) -> DataFrame:
    """Check each table for exact duplicate rows, using null-safe equality.

    Hashes identify duplicate candidates, and only those rows are compared in full.
    ``keys`` optionally gives each table's natural key, which saves work without changing results.
    Set ``tallied`` if the tables are pre-aggregated to distinct rows with a ``_copies`` count.
    """

    def count_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
        if tallied:
            counts = df.selectExpr(f"{_COPIES} AS held", f"{_COPIES} - 1 AS repeats")
        else:
            duplicates = _count_duplicate_candidates(df, key).selectExpr(
                "0L", f"{_COPIES} - 1"
            )
            counts = df.selectExpr("count(*) AS held", "0L AS repeats").union(
                duplicates
            )
        return counts.selectExpr(
            "coalesce(sum(held), 0) AS row_count",
            "coalesce(sum(held - repeats), 0) AS distinct_rows",
        )

    is_unique = expr("row_count = distinct_rows")
    verdict = when(is_unique, NO_DUPLICATES_FOUND).otherwise(DUPLICATES_FOUND)
    keys = keys or {}
    results = union_with_label(
        {name: count_rows(df, keys.get(name, ())) for name, df in tables.items()}
    )
    return results.withColumn("verdict", verdict)


def duplicate_key_check(
    tables: Tables, keys: Mapping[str, Sequence[str]], *, tallied: bool = False
) -> DataFrame:
    """Check each table for duplicates on its ``keys`` columns.

    See :func:`duplicate_check` for ``tallied``.
    """

    def select_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
        if tallied:
            return df.groupBy(*map(quoted, key)).agg(*sum_columns(_COPIES))
        return df.select(*map(quoted, key))

    key_tables = {name: select_keys(df, keys[name]) for name, df in tables.items()}
    results = duplicate_check(key_tables, tallied=tallied)
    return results.withColumnRenamed("distinct_rows", "distinct_keys")


def quality_summary(
    tables: Tables, keys: Mapping[str, Sequence[str]], counts: DataFrame
) -> DataFrame:
    """Return each column's null-like and distinct counts with its table's duplicate checks.

    ``counts`` is the tables' :func:`cells.cell_counts` output. All counts are 0 for an empty table.

    A duplicate row implies a duplicate key, so both checks share one aggregation of duplicate-key
    candidates. Their duplicate counts are subtracted from the row count derived from ``counts``.
    """
    null_like_count = F.sum(when(is_null_like("cell_value"), col("frequency")))
    per_column = union_all(
        [counts, schema_summary(tables).select(*COLUMN_KEY)]
    ).groupBy(*COLUMN_KEY)
    candidates = {
        name: _count_duplicate_candidates(df, keys[name]).toDF(*df.columns, _COPIES)
        for name, df in tables.items()
    }
    row_check = duplicate_check(candidates, tallied=True).selectExpr(
        "table_name",
        "row_count - distinct_rows AS row_repeats",
        "verdict AS row_verdict",
    )
    key_check = duplicate_key_check(candidates, keys, tallied=True).selectExpr(
        "table_name",
        "row_count - distinct_keys AS key_repeats",
        "verdict AS key_verdict",
    )
    return (
        per_column.agg(
            coalesce(null_like_count, lit(0)).alias("null_like_count"),
            count("frequency").alias("domain_size"),
            expr("coalesce(sum(frequency), 0) AS row_count"),
        )
        .join(row_check, "table_name")
        .join(key_check, "table_name")
        .selectExpr(
            *COLUMN_KEY,
            "null_like_count",
            "domain_size",
            "row_count",
            "row_count - row_repeats AS distinct_rows",
            "row_count - key_repeats AS distinct_keys",
            "row_verdict",
            "key_verdict",
        )
    )


def corrupt_text_scan(tables: Tables) -> DataFrame:
    """Return strings that start with the Unicode replacement character, with their row counts."""

    def unpivot_strings(df: DataFrame) -> DataFrame:
        indices = [
            index
            for index, (_, sql_type) in enumerate(df.dtypes)
            if sql_type == "string"
        ]
        values_sql = f"CAST(array({', '.join(f'c{index}' for index in indices)}) AS array<string>)"
        names = literal_array([df.columns[index] for index in indices])
        return (
            rename_by_position(df)
            .selectExpr(f"posexplode({values_sql}) AS (slot, cell_value)")
            .select(get(names, "slot").alias("column_name"), "cell_value")
        )

    return (
        union_with_label({name: unpivot_strings(df) for name, df in tables.items()})
        .filter(starts_with_replacement_character("cell_value"))
        .groupBy(*COLUMN_KEY, "cell_value")
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class ForeignKey:
    """Child rows that should each match one parent row. Both DataFrames hold only key columns."""

    children: DataFrame
    parents: DataFrame


def audit_foreign_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count null-key, orphan and ambiguous child rows, and child-parent pairs, per foreign key.

    Children and parents are unioned and counted per key, which avoids a join and its fan-out.
    """

    def audit(fk: ForeignKey) -> DataFrame:
        keys = [f"k{index}" for index in range(len(fk.children.columns))]
        children = fk.children.toDF(*keys).selectExpr("*", "1 AS child", "0 AS parent")
        parents = fk.parents.toDF(*keys).selectExpr("*", "0 AS child", "1 AS parent")
        has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)

        def sum_if(value: str, condition: str) -> str:
            return f"coalesce(sum(if({condition}, {value}, 0)), 0)"

        return (
            children.union(parents)
            .groupBy(*keys)
            .agg(F.sum("child").alias("children"), F.sum("parent").alias("parents"))
            .selectExpr(
                f"{sum_if('children', 'true')} AS child_rows",
                f"{sum_if('children', f'NOT ({has_key})')} AS null_key_rows",
                f"{sum_if('children', f'{has_key} AND parents = 0')} AS orphan_rows",
                f"{sum_if('children', f'{has_key} AND parents > 1')} AS ambiguous_rows",
                f"{sum_if('children * parents', has_key)} AS pairings",
            )
        )

    return union_with_label(
        {name: audit(fk) for name, fk in foreign_keys.items()}, "link"
    )


def check_rules(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``, naming the ``violations`` true for each row. Null counts as false."""
    empty_array = array().cast("array<string>")
    broken_rules = [
        when(is_violated, array(lit(rule))).otherwise(empty_array)
        for rule, is_violated in violations.items()
    ]
    return df.withColumn("broken_rules", concat(empty_array, *broken_rules))


def _count_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each distinct row whose ``key`` may be duplicated. Columns are renamed by position."""
    names, df = df.columns, rename_by_position(df)
    key = [
        column for column, name in zip(df.columns, names, strict=True) if name in key
    ]
    candidates, _ = split_duplicate_candidates(df, key)
    return candidates.groupBy(*df.columns).agg(count("*").alias(_COPIES))


def _aggregate_per_column(
    tables: Tables, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    """Compute one metric per column as ``figure``, using a single aggregation per table."""

    def compute_metrics(df: DataFrame) -> DataFrame:
        renamed = rename_by_position(df)
        metrics = array(
            *(agg_func(name, sql_type) for name, sql_type in renamed.dtypes)
        )
        return (
            renamed.agg(count("*").alias("row_count"), metrics.alias("figures"))
            .selectExpr("row_count", "posexplode(figures) AS (place, figure)")
            .withColumn("column_name", get(literal_array(df.columns), "place"))
        )

    return union_with_label({name: compute_metrics(df) for name, df in tables.items()})
