"""Parsing a table, or a stream, of CSV lines (see ``schemas.CSV_LINES``)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from scorebook.functions.csv_cells import split_cells, cast_cell_sql
from scorebook.schemas import TableSpec


def filter_by_file_kind(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return lines.filter(col("file_kind") == spec.file_kind)


def is_data_line() -> Column:
    return expr("line_no > 1 AND trim(line_text) != ''")


def with_typed_cells(
    lines: DataFrame, spec: TableSpec, columns: Collection[str] | None = None
) -> DataFrame:
    """The data lines of one kind, with their ``cells`` and all or some typed ``columns``."""
    typed = ", ".join(
        f"{cast_cell_sql(f'get(cells, {place})', sql_type)} AS {name}"
        for place, (name, sql_type) in enumerate(spec.columns.items())
        if columns is None or name in columns
    )
    # Inside a generator a line is split once, and not again in every filter on one of its cells.
    parsed = (
        f"inline(transform(array(split), cells -> struct(cells AS cells, {typed})))"
    )
    return (
        filter_by_file_kind(lines, spec)
        .filter(is_data_line())
        .withColumn("split", split_cells("line_text"))
        .selectExpr("* EXCEPT (split)", parsed)
    )
