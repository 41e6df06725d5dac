"""Builders for small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import BALL_CORRECTIONS, CSV_LINES, LEAGUE_TABLES, TableSpec
from scorebook.sources.lake import Lake
from scorebook.tables import League

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(20,0)": pa.decimal128(20, 0),
    "timestamp_ntz": pa.timestamp("us"),
}


def records(column_names: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.ddl)


def build_league(spark: SparkSession, tables: Mapping[TableSpec, Rows]) -> League:
    return League(lambda spec: frame(spark, spec, tables.get(spec, [])))


def write_dataset(output_dir: Path, tables: Mapping[TableSpec, Rows]) -> str:
    """Write every table as Parquet, empty by default, with small row groups to allow splitting."""
    output_dir.mkdir(exist_ok=True)
    for spec in (*LEAGUE_TABLES, BALL_CORRECTIONS, CSV_LINES):
        table = arrow_table(spec, tables.get(spec, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet", row_group_size=300)
    return str(output_dir)


def write_raw_zone(lake: Lake, tables: Mapping[TableSpec, Rows]) -> None:
    """Write each league table as a single CSV file with a header."""
    for spec in LEAGUE_TABLES:
        write_csv(Path(lake.raw_path(spec)), spec, tables.get(spec, []))


def write_csv(path: Path, spec: TableSpec, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, spec.names)
        writer.writeheader()
        writer.writerows(rows)


def data_files(directory: str) -> set[Path]:
    """List the data files under a directory recursively. Spark never reuses a file name."""
    return set(Path(directory).rglob("part-*"))
