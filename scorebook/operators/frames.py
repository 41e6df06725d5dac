"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(tables: Tables, label: str = "table_name") -> DataFrame:
    """Union DataFrames, adding a leading ``label`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Build a small DataFrame from constant rows, with the given column names and SQL types.

    The rows become a literal in the plan, so unlike ``createDataFrame`` no Python worker is started.
    """
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
    parsed = from_json(lit(records_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Build an empty DataFrame with the given column names and SQL types."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items())
    )


def literal_array(values: Sequence[str]) -> Column:
    """Build a string array literal. ``lit`` would make several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ... so they are safe to use unquoted in SQL."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def get_spark_session(tables: Tables) -> SparkSession:
    if not tables:
        raise ValueError("at least one table is needed")
    return next(iter(tables.values())).sparkSession
