"""Profiling and audit jobs that leave their input unchanged and write to the quality zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.league.csv_audits import audit_cast_loss, header_check
from scorebook.operators.cells import cell_counts
from scorebook.operators.frames import Tables
from scorebook.operators.profile_report import profile_report
from scorebook.operators.profiling import column_domains, column_profile
from scorebook.operators.quality import quality_summary
from scorebook.plans.quarantine import validate_lines
from scorebook.runtime import scratch
from scorebook.schemas import LEAGUE_TABLES
from scorebook.sources.lake import QUALITY, Lake
from scorebook.sources.line_archive import read_raw_zone_lines


def store_profiles(lake: Lake, tables: Tables) -> DataFrame:
    """Store column profiles in one section per table, overwriting the previous run."""
    profiles = column_profile(cell_counts(tables), labels=True)
    return lake.store_sections(QUALITY, "profiles", profiles, "table_name")


def store_profile_report(lake: Lake, tables: Tables) -> DataFrame:
    """Store the full profiling report for ``tables`` and return it sorted for display."""
    stored = lake.store(
        QUALITY, "profile_report", profile_report(tables).hint("rebalance")
    )
    return stored.orderBy("table_name", "section", "column_name", "item_no", "metric")


def check_processed_zone(lake: Lake) -> DataFrame:
    """Check the curated tables for nulls and duplicates; store the results and column domains."""
    tables = lake.processed().named()
    keys = {spec.name: spec.key for spec in LEAGUE_TABLES}
    with scratch.workspace(lake.spark, "checks") as workspace:
        counts = workspace.table(cell_counts(tables), "counts")
        lake.store(QUALITY, "column_domains", column_domains(counts))
        return lake.store(QUALITY, "checks", quality_summary(tables, keys, counts))


def audit_raw_zone(lake: Lake) -> Tables:
    """Validate raw file headers, lines and values. ``raw_files`` maps each file_id to its path."""
    lines = lake.store(QUALITY, "raw_lines", read_raw_zone_lines(lake))
    results = {
        "raw_files": lines.select("file_id", "file_path").distinct(),
        "header_check": header_check(lines),
        "cast_loss": audit_cast_loss(lines),
    }
    stored = {name: lake.store(QUALITY, name, df) for name, df in results.items()}
    return {**stored, "line_quarantine": validate_lines(lake, lines).quarantine}
