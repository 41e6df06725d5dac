"""Profiling and generic data quality checks for the league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import cells, distributions, profiling, quality, sketches
from scorebook.plans.inspection import (
    check_processed_zone,
    store_profile_report,
    store_profiles,
)
from scorebook.plans.season import curate_history
from scorebook.schemas import (
    BALL_BY_BALL,
    LEAGUE_TABLES,
    PLAYER,
    PLAYER_MATCH,
    TableSpec,
)
from scorebook.sources.dataset import read_deliveries, read_league, table_path
from scorebook.sources.lake import QUALITY, Lake

# Delivery columns where a change in recording practice would appear as drift.
DRIFT_COLUMNS = (
    "team_batting",
    "team_bowling",
    "striker_batting_position",
    "extra_type",
    "runs_scored",
    "extra_runs",
    "out_type",
    "bowler_wicket",
)

# Appearance columns that may functionally determine others, making those redundant.
DETERMINANTS = ("match_id", "player_id", "player_name", "player_team")


def profile_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile every column of the five tables and write the profiles, one section per table."""
    tables = read_league(spark, data_dir).named()
    return store_profiles(Lake.open(spark, root), tables)


def profile_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a full profile of each table: overview, columns, warnings, samples and duplicates."""
    tables = read_league(spark, data_dir).named()
    return store_profile_report(Lake.open(spark, root), tables)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, missing values and duplicate rows in each table."""
    return profiling.table_overview(read_league(spark, data_dir).named())


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each column, with their percentage of rows."""
    return profiling.frequent_values(_cell_counts(spark, data_dir))


def column_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are all null, mostly null, constant or unique."""
    return profiling.column_alerts(
        profiling.column_sizes(_cell_counts(spark, data_dir))
    )


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 distinct values of every player, appearance and delivery column."""
    counts = _cell_counts(spark, data_dir, PLAYER, PLAYER_MATCH, BALL_BY_BALL)
    return profiling.column_domains(counts)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and null placeholders in every player, appearance and delivery column."""
    tables = read_league(spark, data_dir).named(PLAYER, PLAYER_MATCH, BALL_BY_BALL)
    return quality.null_audit(tables)


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for exact duplicate rows."""
    return quality.duplicate_check(read_league(spark, data_dir).named())


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for duplicate natural keys."""
    keys = {spec.name: spec.key for spec in LEAGUE_TABLES}
    return quality.duplicate_key_check(read_league(spark, data_dir).named(), keys)


def check_lake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all seasons, then check the output's cardinality, nulls and row and key uniqueness."""
    lake = Lake.open(spark)
    curate_history(lake, read_league(spark, data_dir))
    return check_processed_zone(lake)


def corrupt_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player and appearance values that start with the Unicode replacement character."""
    return quality.corrupt_text_scan(
        read_league(spark, data_dir).named(PLAYER, PLAYER_MATCH)
    )


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the Parquet schemas of the five tables."""
    return cells.schema_summary(
        {
            spec.name: spark.read.parquet(table_path(data_dir, spec))
            for spec in LEAGUE_TABLES
        }
    )


def delivery_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per raw value of the batting team, bowling team and season columns."""
    deliveries = read_deliveries(spark, data_dir).select(
        "team_batting", "team_bowling", "season"
    )
    return cells.value_counts(deliveries).withColumnRenamed("frequency", "deliveries")


def season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in delivery columns between consecutive seasons."""
    deliveries = read_deliveries(spark, data_dir).select("season", *DRIFT_COLUMNS)
    return distributions.compute_drift(deliveries, "season")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies to find redundant appearance columns."""
    return distributions.functional_dependencies(
        read_league(spark, data_dir).appearances, DETERMINANTS
    )


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate each delivery column's cardinality per season and overall, from stored sketches.

    The overall estimate also includes sketches already stored under ``root`` for other seasons.
    """
    deliveries = read_deliveries(spark, data_dir)
    summaries = sketches.cardinality_summaries(deliveries, "season")
    spec = TableSpec.like("cardinality_sketches", summaries, "season")
    table = Lake.open(spark, root).table(QUALITY, spec)
    table.replace_seasons(summaries)
    return sketches.estimate_cardinality(table.read(), "season", overall="all_seasons")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each delivery column's heavy hitters (over 2% of rows), including skewed join keys."""
    return sketches.heavy_values(read_deliveries(spark, data_dir))


def _cell_counts(spark: SparkSession, data_dir: str, *specs: TableSpec) -> DataFrame:
    return cells.cell_counts(read_league(spark, data_dir).named(*specs))
