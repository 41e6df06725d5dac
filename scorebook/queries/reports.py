"""Queries that build and store each of the five season reports, then return it sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import reports
from scorebook.plans.season import store_report
from scorebook.sources.dataset import read_league
from scorebook.sources.lake import Lake
from scorebook.tables import DEFAULT_SEASON, parse_season


def top_scorers(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish total runs off the bat by batter name, highest first."""
    return _publish(reports.TOP_SCORERS, spark, data_dir, season, root)


def powerplay_economy(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish mean runs conceded per delivery in overs 1-6 by bowler name, lowest first."""
    return _publish(reports.POWERPLAY_ECONOMY, spark, data_dir, season, root)


def toss_impact(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish, for each match, whether the toss winner also won the match."""
    return _publish(reports.TOSS_IMPACT, spark, data_dir, season, root)


def runs_in_wins(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish mean runs per delivery by batter name in matches their team won, lowest first."""
    return _publish(reports.RUNS_IN_WINS, spark, data_dir, season, root)


def venue_scores(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish the mean and highest match score by venue, highest mean first."""
    return _publish(reports.VENUE_SCORES, spark, data_dir, season, root)


def _publish(
    report: reports.Report,
    spark: SparkSession,
    data_dir: str,
    season: int | str,
    root: str | None,
) -> DataFrame:
    season = parse_season(season)
    league = read_league(spark, data_dir).seasons([season])
    table = store_report(Lake.open(spark, root), league, report, [season])
    return report.in_order(table.read([season]))
