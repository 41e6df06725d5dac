"""Audits of raw CSV lines that detect problems a positional read would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from scorebook.functions.csv_cells import (
    header_names,
    has_value_sql,
    is_well_quoted,
    split_cells,
    cast_cell_sql,
)
from scorebook.functions.text import normalise_text
from scorebook.operators.csv_lines import is_data_line, with_typed_cells
from scorebook.operators.frames import literal_dataframe, union_all
from scorebook.operators.joins import aggregate_by_key
from scorebook.schemas import LEAGUE_TABLES, TableSpec

REJECTION_COLUMNS = [
    "file_id",
    "line_no",
    "file_kind",
    "reason",
    "column_name",
    "line_text",
]

# Types declared by the source system, where they are narrower than the types stored here.
_NARROW_TYPES = {"bigint": "int", "decimal(20,0)": "decimal(10,0)"}


def judge_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the data lines of one file kind into typed columns, with a ``reason`` if invalid.

    For a bad value, ``column_name`` is the leftmost invalid column. Valid lines have null
    ``reason``, ``column_name`` and ``line_text``.
    """
    cast_failure_branches = " ".join(
        f"WHEN {name} IS NULL AND {has_value_sql(f'get(cells, {position})')} THEN '{name}'"
        for position, (name, sql_type) in enumerate(spec.columns.items())
        if sql_type != "string"
    )
    reason = (
        when(~is_well_quoted("line_text"), "bad_quoting")
        .when(size("cells") < len(spec.columns), "too_few_cells")
        .when(size("cells") > len(spec.columns), "too_many_cells")
        .when(col("column_name").isNotNull(), "bad_value")
    )
    return (
        with_typed_cells(lines, spec)
        .withColumn("column_name", expr(f"CASE {cast_failure_branches} END"))
        .withColumn("reason", reason)
        .selectExpr(
            *spec.names,
            "file_id",
            "line_no",
            "file_kind",
            "reason",
            "if(reason = 'bad_value', column_name, NULL) AS column_name",
            "nvl2(reason, line_text, NULL) AS line_text",
        )
    )


def reject_unknown_kind_lines(lines: DataFrame) -> DataFrame:
    """Return rejection records for data lines whose file kind matches no table."""
    is_known = col("file_kind").isin([spec.file_kind for spec in LEAGUE_TABLES])
    return (
        lines.filter(is_data_line() & ~is_known)
        .withColumns(
            {"reason": lit("unknown_kind"), "column_name": lit(None).cast("string")}
        )
        .select(*REJECTION_COLUMNS)
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its schema and report ok, reordered or different."""
    schemas = literal_dataframe(
        lines.sparkSession,
        ((spec.file_kind, spec.names) for spec in LEAGUE_TABLES),
        file_kind="string",
        expected="array<string>",
    )
    line_counts = aggregate_by_key(
        lines.filter(is_data_line()), ["file_id"], count("*").alias("data_lines")
    )
    name_matches_sql = "zip_with(found, expected, (one, other) -> one <=> other)"
    return (
        lines.filter("line_no = 1")
        .join(broadcast(schemas), "file_kind")
        .withColumn(
            "found",
            transform(header_names("line_text"), lambda name: normalise_text(name)),
        )
        .selectExpr(
            "file_id",
            "file_kind",
            """CASE WHEN found = expected THEN 'ok'
                    WHEN sort_array(found) = sort_array(expected) THEN 'reordered'
                    ELSE 'different' END AS status""",
            "size(expected) AS expected_columns",
            "size(found) AS found_columns",
            f"int(nullif(array_position({name_matches_sql}, false), 0)) AS first_mismatch",
        )
        .join(line_counts, "file_id", "left")
        .fillna(0, ["data_lines"])
    )


def audit_cast_loss(lines: DataFrame) -> DataFrame:
    """Count the populated cells that a cast would turn into null, per numeric or boolean column.

    ``lost_wide`` uses this library's types. ``lost_narrow`` uses 32-bit integers, ten-digit
    decimals and booleans written only as true or false.
    """
    typed_columns = [
        (spec.file_kind, position, spec.name, name, sql_type)
        for spec in LEAGUE_TABLES
        for position, (name, sql_type) in enumerate(spec.columns.items())
        if sql_type != "string"
    ]
    column_metadata = literal_dataframe(
        lines.sparkSession,
        typed_columns,
        file_kind="string",
        place="int",
        table_name="string",
        column_name="string",
        sql_type="string",
    )
    wide_checks = {
        sql_type: _cast_fails_sql(sql_type) for *_, sql_type in typed_columns
    }
    narrow_checks = {
        sql_type: _cast_fails_sql(_NARROW_TYPES.get(sql_type, sql_type))
        for sql_type in wide_checks
    }
    narrow_checks["boolean"] = "lower(cell) NOT IN ('true', 'false')"
    # Cell values are highly repetitive, so group first and parse each distinct value only once.
    value_counts = (
        lines.filter(is_data_line())
        .select(
            "file_kind", posexplode(split_cells("line_text")).alias("place", "cell")
        )
        .groupBy("file_kind", "place", "cell")
        .count()
        .filter(has_value_sql("cell"))
        .join(broadcast(column_metadata), ["file_kind", "place"])
    )
    metric_conditions = {
        "given_cells": "true",
        "lost_narrow": _case_by_type_sql(narrow_checks),
        "lost_wide": _case_by_type_sql(wide_checks),
    }
    return (
        union_all([value_counts, column_metadata])
        .groupBy("table_name", "column_name")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )


def _cast_fails_sql(sql_type: str) -> str:
    return f"{cast_cell_sql('cell', sql_type)} IS NULL"


def _case_by_type_sql(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{sql_type}' THEN {condition}"
        for sql_type, condition in conditions.items()
    )
    return f"CASE sql_type {branches} END"
