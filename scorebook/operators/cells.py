"""Single-scan value counts for all columns, used as the basis for profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from scorebook.operators.frames import (
    Tables,
    rename_by_position,
    literal_array,
    literal_dataframe,
    get_spark_session,
    union_with_label,
)

COLUMN_KEY = ["table_name", "column_name"]

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint", "boolean")


def value_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each ``cell_value`` (as a string, or null) per ``column_name``.

    Columns in ``by`` are used as grouping keys and are not counted themselves.
    """
    renamed_df = rename_by_position(df)
    group_cols = [renamed_df.columns[df.columns.index(name)] for name in by]
    value_dtypes = [
        (name, dtype) for name, dtype in renamed_df.dtypes if name not in group_cols
    ]
    column_names = literal_array([name for name in df.columns if name not in by])
    cell_value = f"""CASE WHEN is_missing THEN NULL
                          WHEN kind = 'boolean' THEN string(boolean(number))
                          WHEN kind IN {INTEGRAL_TYPES} THEN string(number)
                          ELSE text END"""
    return (
        _unpivot(renamed_df, value_dtypes)
        .groupBy(*group_cols, "slot", "is_missing", "number", "text")
        .count()
        .withColumn(
            "kind", get(literal_array([dtype for _, dtype in value_dtypes]), "slot")
        )
        .select(*group_cols, get(column_names, "slot"), expr(cell_value), "count")
        .toDF(*by, "column_name", "cell_value", "frequency")
    )


def cell_counts(tables: Tables) -> DataFrame:
    """Union the :func:`value_counts` of several tables, labelled by ``table_name``."""
    return union_with_label({name: value_counts(df) for name, df in tables.items()})


def schema_summary(tables: Tables) -> DataFrame:
    """Return one row per column with its 1-based position, data type and nullability."""
    return literal_dataframe(
        get_spark_session(tables),
        (
            (name, field.name, position, field.dataType.simpleString(), field.nullable)
            for name, df in tables.items()
            for position, field in enumerate(df.schema, start=1)
        ),
        table_name="string",
        column_name="string",
        column_no="int",
        data_type="string",
        is_nullable="boolean",
    )


def _unpivot(df: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    """Unpivot to one row per cell, with its column index (``slot``) and ``number`` or ``text`` value.

    This runs for every cell, so it is optimised for speed. Integers and booleans are not cast to
    string, and nulls become ``is_missing`` because Spark's fast hash map does not accept null keys.
    """
    number_exprs, text_cases = [], []
    for index, (name, dtype) in enumerate(dtypes):
        if dtype in INTEGRAL_TYPES:
            number_exprs.append(f"bigint({name})")
        else:
            number_exprs.append("bigint(NULL)")
            text_cases.append(f"WHEN {index} THEN string({name})")
    text_sql = f"CASE slot {' '.join(text_cases)} END" if text_cases else "string(NULL)"
    return (
        df.selectExpr(
            "*", f"posexplode(array({', '.join(number_exprs)})) AS (slot, number)"
        )
        .withColumn("text", expr(text_sql))
        .withColumn("is_missing", expr("number IS NULL AND text IS NULL"))
        .fillna({"number": 0, "text": ""})
    )
