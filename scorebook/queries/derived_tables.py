"""Build and refresh materialised tables derived from the league tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import dimensions, repairs
from scorebook.plans import amendments
from scorebook.plans.extracts import store_sample
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY
from scorebook.sources.dataset import read_corrections, read_deliveries, read_league
from scorebook.sources.lake import PROCESSED, Lake

# Corrections contain raw values, so they are merged into a table separate from the curated one.
AMENDED_DELIVERIES = dataclasses.replace(BALL_BY_BALL, name="amended_deliveries")


def merge_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the deliveries partitioned by season and merge in the scorers' corrections."""
    lake = Lake.open(spark, root)
    table = lake.table(PROCESSED, AMENDED_DELIVERIES)
    table.replace(read_deliveries(spark, data_dir), rereadable=True)
    amendments.merge_corrections(lake, table, read_corrections(spark, data_dir))
    return table.read()


def refresh_after_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write season batting totals, refresh them with the corrections and return the changes."""
    lake = Lake.open(spark, root)
    deliveries = read_deliveries(spark, data_dir)
    amendments.store_batting_totals(lake, deliveries)
    return amendments.refresh_batting_totals(
        lake, deliveries, read_corrections(spark, data_dir)
    )


def delivery_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one fact row per delivery with match and player attributes, partitioned by season."""
    fact = dimensions.delivery_fact(read_league(spark, data_dir))
    return Lake.open(spark, root).store(PROCESSED, "delivery_fact", fact, "season")


def repair_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair missing or incorrect match ids, player ids and seasons, and write the deliveries."""
    repaired = repairs.repair_deliveries(read_league(spark, data_dir))
    stored = Lake.open(spark, root).store(
        PROCESSED, "repaired_deliveries", repaired, "season"
    )
    return stored.select(
        *DELIVERY_KEY,
        "season",
        "striker",
        "non_striker",
        "bowler",
        "runs_scored",
        "repaired_cells",
    )


def sample_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a 10% sample of whole matches, stratified by season, and list the sampled matches."""
    return store_sample(Lake.open(spark, root), read_league(spark, data_dir))
