"""Per-table curation and optional cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import cleaning
from scorebook.operators import dedup
from scorebook.operators.quality import count_non_nulls
from scorebook.plans.extracts import store_pruned_tables
from scorebook.plans.season import store_curated
from scorebook.schemas import (
    BALL_BY_BALL,
    DELIVERY_KEY,
    MATCH_INFO,
    PLAYER,
    PLAYER_MATCH,
    TEAM,
    TableSpec,
)
from scorebook.sources.dataset import read_deliveries, read_league
from scorebook.sources.lake import Lake
from scorebook.tables import DEFAULT_SEASON, parse_season


def curate_team(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the team table with the unmodified source rows."""
    return _curate(TEAM, spark, data_dir, root)


def curate_player(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the player table with cleaned birth dates and playing styles."""
    return _curate(PLAYER, spark, data_dir, root)


def curate_match(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Write one season's matches with cleaned dates."""
    return _curate(MATCH_INFO, spark, data_dir, root, season)


def curate_player_match(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Write one season's appearances, dropping placeholder rows and cleaning dates and styles."""
    return _curate(PLAYER_MATCH, spark, data_dir, root, season)


def curate_ball_by_ball(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Write one season's deliveries with cleaned dates."""
    return _curate(BALL_BY_BALL, spark, data_dir, root, season)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries with exact duplicate rows removed."""
    return dedup.distinct_rows(read_deliveries(spark, data_dir), DELIVERY_KEY)


def dedup_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate appearances by match and player, preferring non-placeholder rows."""
    appearances = read_league(spark, data_dir).appearances
    return dedup.deduplicate_by_key(
        appearances, PLAYER_MATCH.key, prefer=["player_match_sk"]
    )


def nullify_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with the N/A bowling style placeholder replaced by null."""
    return cleaning.nullify_placeholders(read_league(spark, data_dir).players)


def drop_unused_columns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write three tables without their unused columns and count non-nulls per remaining column."""
    league = read_league(spark, data_dir)
    return count_non_nulls(store_pruned_tables(Lake.open(spark, root), league))


def resolve_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery's batting and bowling teams, given as names or ids, to numeric ids."""
    league = read_league(spark, data_dir)
    delivery_teams = league.deliveries.select(
        *DELIVERY_KEY, "team_batting", "team_bowling"
    )
    return cleaning.resolve_team_ids(delivery_teams, league.teams)


def _curate(
    spec: TableSpec,
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    season: int | str = DEFAULT_SEASON,
) -> DataFrame:
    season = parse_season(season)
    source = read_league(spark, data_dir)
    return store_curated(Lake.open(spark, root), source, spec, season).read([season])
