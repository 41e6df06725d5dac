"""Apply scorers' corrections to stored tables. The merge and refresh jobs are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.league import corrections as rules
from scorebook.league.corrections import BATTING_TOTALS
from scorebook.operators.merge import DELETED, apply_changes
from scorebook.runtime import scratch
from scorebook.schemas import DELIVERY_KEY
from scorebook.sources.lake import PRESENTATION, QUALITY, Lake
from scorebook.sources.stored import StoredTable


def merge_corrections(
    lake: Lake, deliveries: StoredTable, corrections: DataFrame
) -> None:
    """Upsert or delete stored deliveries. Corrections with an incomplete key are quarantined."""
    lake.store(
        QUALITY, "unaddressed_corrections", rules.filter_incomplete_keys(corrections)
    )
    with scratch.workspace(lake.spark, "corrections") as workspace:
        deliveries.upsert(
            workspace.table(rules.build_delivery_changes(corrections), "changes")
        )


def store_batting_totals(lake: Lake, deliveries: DataFrame) -> None:
    lake.table(PRESENTATION, BATTING_TOTALS).replace(rules.batting_totals(deliveries))


def refresh_batting_totals(
    lake: Lake, deliveries: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recompute the stored totals from the corrected deliveries and return those that changed.

    Totals are overwritten rather than incremented, so a second refresh is a no-op.
    """
    totals = lake.table(PRESENTATION, BATTING_TOTALS)
    required_cols = [*DELIVERY_KEY, "season", "striker", "runs_scored"]
    messages = corrections.select(*rules.RECENCY_COLUMNS, "voided", *required_cols)
    changes = scratch.checkpoint(rules.build_delivery_changes(messages))
    corrected = apply_changes(deliveries.select(*required_cols), changes, DELIVERY_KEY)
    new_totals = rules.batting_totals(corrected)
    changed_totals = scratch.checkpoint(
        rules.diff_batting_totals(totals.read(), new_totals)
    )
    totals.upsert(
        changed_totals.selectExpr(
            *BATTING_TOTALS.key,
            "new_deliveries AS deliveries",
            "new_runs AS runs",
            f"new_deliveries = 0 AS {DELETED}",
        )
    )
    return changed_totals
