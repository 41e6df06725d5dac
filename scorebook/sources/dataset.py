"""Readers for a dataset: a directory of named Parquet tables, such as ``player.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import BALL_BY_BALL, BALL_CORRECTIONS, CSV_LINES, TableSpec
from scorebook.tables import League


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))


def read_league(spark: SparkSession, data_dir: str) -> League:
    return League(lambda spec: read_table(spark, data_dir, spec))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BALL_BY_BALL)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BALL_CORRECTIONS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)
