"""Scorers' corrections to deliveries, with last-write-wins semantics per delivery key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scorebook.functions.scoring import bat_runs
from scorebook.functions.text import all_not_null
from scorebook.operators.dedup import deduplicate_by_key
from scorebook.operators.merge import DELETED
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY, TableSpec

# Sort columns that determine the latest correction, in order of precedence.
RECENCY_COLUMNS = ("issued_at", "correction_id")

BATTING_TOTALS = TableSpec(
    name="batting_totals",
    columns={
        "season": "int",
        "striker": "bigint",
        "deliveries": "bigint",
        "runs": "bigint",
    },
    key=("season", "striker"),
    season_column="season",
)


def filter_complete_keys(corrections: DataFrame) -> DataFrame:
    """Return the corrections whose delivery key columns are all non-null."""
    return corrections.filter(all_not_null(*DELIVERY_KEY))


def filter_incomplete_keys(corrections: DataFrame) -> DataFrame:
    return corrections.filter(~all_not_null(*DELIVERY_KEY))


def build_delivery_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per delivery as a change record for :mod:`operators.merge`."""
    latest = deduplicate_by_key(
        filter_complete_keys(corrections), DELIVERY_KEY, prefer=RECENCY_COLUMNS
    )
    columns = [name for name in BALL_BY_BALL.names if name in corrections.columns]
    return latest.selectExpr(*columns, f"coalesce(voided, false) AS {DELETED}")


def batting_totals(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter(all_not_null(*BATTING_TOTALS.key))
        .groupBy(*BATTING_TOTALS.key)
        .agg(count("*").alias("deliveries"), F.sum(bat_runs()).alias("runs"))
    )


def diff_batting_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the batting totals that differ between two versions, treating missing totals as 0."""
    key = list(BATTING_TOTALS.key)
    return (
        old.selectExpr(*key, "deliveries AS old_deliveries", "runs AS old_runs")
        .join(
            new.selectExpr(*key, "deliveries AS new_deliveries", "runs AS new_runs"),
            key,
            "full",
        )
        .fillna(0)
        .filter("old_deliveries != new_deliveries OR old_runs != new_runs")
        .select(*key, "old_deliveries", "new_deliveries", "old_runs", "new_runs")
    )
