"""Validation jobs that separate valid rows from invalid ones.

Each input is validated and written once, to the partitions ``verdict=accepted`` and
``verdict=rejected``. So every row is in exactly one of the two tables, and both commit together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorebook.league.audits import delivery_violations
from scorebook.league.csv_audits import (
    REJECTION_COLUMNS,
    judge_lines,
    reject_unknown_kind_lines,
)
from scorebook.operators.frames import Tables, union_all
from scorebook.operators.quality import check_rules
from scorebook.runtime.session import map_concurrently
from scorebook.schemas import BALL_BY_BALL, LEAGUE_TABLES, TableSpec
from scorebook.sources.lake import QUALITY, Lake


@dataclass(frozen=True)
class ValidationResult:
    """Output of a validation job: the valid rows by table name, and the quarantined rows."""

    accepted: Tables
    quarantine: DataFrame


def validate_lines(lake: Lake, lines: DataFrame) -> ValidationResult:
    """Write valid CSV lines to five typed tables; quarantine the rest with raw text and reason."""

    def validate_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        accepted, rejected = _store_accepted_and_rejected(
            lake,
            f"checked_lines/{spec.name}",
            judge_lines(lines, spec),
            "reason IS NULL",
        )
        return accepted.selectExpr(*spec.names), rejected.select(*REJECTION_COLUMNS)

    accepted, rejected = zip(
        *map_concurrently(lake.spark, validate_table, LEAGUE_TABLES), strict=True
    )
    quarantine = union_all([*rejected, reject_unknown_kind_lines(lines)])
    return ValidationResult(
        {spec.name: df for spec, df in zip(LEAGUE_TABLES, accepted, strict=True)},
        lake.store(QUALITY, "line_quarantine", quarantine),
    )


def validate_deliveries(lake: Lake, deliveries: DataFrame) -> ValidationResult:
    """Write deliveries that pass the scoring rules; quarantine the rest with their violations."""
    checked = check_rules(deliveries, delivery_violations())
    accepted, rejected = _store_accepted_and_rejected(
        lake, "checked_deliveries", checked, "size(broken_rules) = 0"
    )
    return ValidationResult(
        {BALL_BY_BALL.name: accepted.drop("broken_rules")}, rejected
    )


def _store_accepted_and_rejected(
    lake: Lake, name: str, df: DataFrame, valid_condition: str
) -> tuple[DataFrame, DataFrame]:
    labelled = df.selectExpr(
        "*", f"if({valid_condition}, 'accepted', 'rejected') AS verdict"
    )
    stored = lake.store_sections(QUALITY, name, labelled, "verdict")
    accepted = stored.filter("verdict = 'accepted'")
    rejected = stored.filter("verdict = 'rejected'")
    return accepted.drop("verdict"), rejected.drop("verdict")
