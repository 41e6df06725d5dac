"""Read and audit a dataset's raw CSV files, which are stored as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import csv_audits
from scorebook.operators.quality import table_sizes
from scorebook.plans.extracts import snapshot_raw_zone
from scorebook.plans.quarantine import validate_lines
from scorebook.schemas import MATCH_INFO, PLAYER, PLAYER_MATCH
from scorebook.sources import csv_files, line_archive
from scorebook.sources.dataset import read_lines
from scorebook.sources.lake import Lake


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the appearance files with an explicit schema; unparsable values become null."""
    lake = Lake.open(spark)
    line_archive.unpack_to_raw_zone(read_lines(spark, data_dir), lake, [PLAYER_MATCH])
    return lake.raw().appearances


def csv_string_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match files as strings, resolving columns by each file's header."""
    path = line_archive.unpack_with_original_headers(
        read_lines(spark, data_dir), MATCH_INFO
    )
    return csv_files.read_by_header(spark, path, MATCH_INFO.names)


def csv_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player files by column position, treating each file's first line as data."""
    path = line_archive.unpack_headerless(read_lines(spark, data_dir), PLAYER)
    return csv_files.read_headerless(spark, path, width=len(PLAYER.columns))


def raw_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert all raw files to five typed tables without cleaning, and return the table sizes."""
    with line_archive.landing_zone(Lake.open(spark, root)) as lake:
        line_archive.unpack_to_raw_zone(read_lines(spark, data_dir), lake)
        return table_sizes(snapshot_raw_zone(lake))


def csv_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid lines to typed tables and return quarantined lines with a rejection reason."""
    lines = read_lines(spark, data_dir)
    return validate_lines(Lake.open(spark, root), lines).quarantine


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its schema, since positional reads skip this check."""
    return csv_audits.header_check(read_lines(spark, data_dir))


def csv_cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that a typed read casts to null, for both narrow and wide types."""
    return csv_audits.audit_cast_loss(read_lines(spark, data_dir))
