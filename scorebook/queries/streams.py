"""Streaming jobs run against a replay of stored tables. Each returns its final output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY
from scorebook.sources.dataset import (
    read_corrections,
    read_deliveries,
    read_league,
    read_lines,
)
from scorebook.sources.lake import PROCESSED, Lake
from scorebook.streaming import ingest, live_reports
from scorebook.streaming.feeds import replay
from scorebook.streaming.live_table import LiveTable

_BALLS_PER_MATCH = 240


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate delivery lines as they land, appending each to the stored table exactly once."""
    lake = Lake.open(spark)
    replay(partial(ingest.ingest_delivery_lines, lake), read_lines(spark, data_dir))
    return lake.table(PROCESSED, BALL_BY_BALL).read()


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each delivery, handling late and duplicate messages."""
    lake = Lake.open(spark)
    messages = read_corrections(spark, data_dir).select(
        *DELIVERY_KEY, *ingest.MESSAGE_COLUMNS
    )
    replay(partial(ingest.apply_corrections, lake), messages)
    return LiveTable.of(lake, ingest.CORRECTED_DELIVERIES).read()


def stream_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every season's top-scorers report as deliveries arrive."""
    lake = Lake.open(spark)
    league = read_league(spark, data_dir)
    deliveries = league.deliveries.select(
        "season", "match_id", "striker", "runs_scored"
    )
    replay(partial(live_reports.top_scorers, lake, league), deliveries)
    report = LiveTable.of(lake, live_reports.TOP_SCORERS).read()
    return report.select("season_year", "player_name", "total_runs")


def stream_venue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the venue report from separate delivery and match streams."""
    lake = Lake.open(spark)
    league = read_league(spark, data_dir)
    replay(
        partial(live_reports.venue_scores, lake),
        league.deliveries.select("season", "match_id", "runs_scored"),
        league.matches.select("season_year", "match_id", "venue_name"),
        rows_per_key=_BALLS_PER_MATCH,
    )
    report = LiveTable.of(lake, live_reports.VENUE_SCORES).read()
    return report.select("season_year", "venue_name", "average_score", "highest_score")


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live score for every innings, deduplicating the input stream."""
    lake = Lake.open(spark)
    replay(partial(live_reports.scoreboard, lake), read_deliveries(spark, data_dir))
    return LiveTable.of(lake, live_reports.SCOREBOARD).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in incoming deliveries over seven-day sliding windows on match date."""
    lake = Lake.open(spark)
    monitored_cols = [
        *DELIVERY_KEY,
        "match_date",
        "runs_scored",
        "bowler_wicket",
        "team_batting",
    ]
    deliveries = read_deliveries(spark, data_dir).select(*monitored_cols)
    replay(
        partial(live_reports.quality_monitor, lake),
        deliveries,
        rows_per_key=_BALLS_PER_MATCH,
    )
    return LiveTable.of(lake, live_reports.QUALITY_WINDOWS).read()
