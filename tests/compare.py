"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from scorebook.schemas import BALL_CORRECTIONS, CSV_LINES, LEAGUE_TABLES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for spec in (*LEAGUE_TABLES, BALL_CORRECTIONS, CSV_LINES):
        path = Path(data_dir, f"{spec.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {spec.name} AS SELECT * FROM '{files}'")
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final plan chosen by adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    found = _sorted_rows(actual)
    wanted = _sorted_rows(expected)
    for actual_row, expected_row in zip(found, wanted):
        rows_equal = len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        )
        assert rows_equal, f"found {actual_row}, expected {expected_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str):
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (cell is not None, cell) for cell in row if not isinstance(cell, float)
        ]
        return repr(non_floats), [cell for cell in row if isinstance(cell, float)]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _cells_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
