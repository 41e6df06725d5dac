"""Cricket data audits: dates, foreign keys, run reconciliation, scoring rules and missing balls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import audits, dismissals, result_checks
from scorebook.league.corrections import build_delivery_changes
from scorebook.operators.merge import apply_changes
from scorebook.plans.quarantine import validate_deliveries
from scorebook.runtime import scratch
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY
from scorebook.sources.dataset import read_corrections, read_deliveries, read_league
from scorebook.sources.lake import Lake


def matches_without_win_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches whose ``win_type`` is SQL NULL, not a placeholder string."""
    return read_league(spark, data_dir).matches.filter("win_type IS NULL")


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that curation would parse to null, by reason."""
    return audits.audit_date_parsing(read_league(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no parent or multiple parents for each foreign key the reports use."""
    return audits.audit_referential_integrity(read_league(spark, data_dir))


def report_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each season's run totals between the deliveries and the top-scorers report."""
    return audits.reconcile_reported_runs(read_league(spark, data_dir))


def appearance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player attributes in appearances that conflict with the player table."""
    return audits.appearance_conflicts(read_league(spark, data_dir))


def delivery_rule_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the deliveries that violate a scoring rule, and count them by key and rule."""
    deliveries = read_deliveries(spark, data_dir)
    validation = validate_deliveries(Lake.open(spark, root), deliveries)
    return audits.count_rule_violations(validation.quarantine)


def incomplete_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overs with missing deliveries or the wrong number of legal balls."""
    return audits.find_incomplete_overs(read_deliveries(spark, data_dir))


def season_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from reports because their season differs from their match's."""
    return audits.audit_season_labels(read_league(spark, data_dir))


def result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded winner and margin with the result derived from corrected deliveries."""
    league = read_league(spark, data_dir)
    changes = scratch.written_table(
        build_delivery_changes(read_corrections(spark, data_dir)), "changes"
    )
    corrected = apply_changes(league.deliveries, changes, DELIVERY_KEY)
    return result_checks.result_audit(league.with_table(BALL_BY_BALL, corrected))


def dismissal_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dismissal flag for consistency with ``out_type``."""
    return dismissals.audit_dismissal_flags(read_deliveries(spark, data_dir))
