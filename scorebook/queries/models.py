"""Rating, forecasting and clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import (
    anomalies,
    forecasts,
    ratings,
    remaining_runs,
    strengths,
    styles,
    toss,
)
from scorebook.models.forecasts import HELD_OUT_SEASON
from scorebook.sources.dataset import read_deliveries, read_league
from scorebook.sources.lake import MODELS, Lake


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams from their results, adjusted for opponent strength."""
    return strengths.team_strengths(read_league(spark, data_dir).matches)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every batter and bowler in runs per delivery, adjusted for their opponents."""
    return ratings.opponent_adjusted_ratings(read_deliveries(spark, data_dir))


def expected_remaining_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining first-innings runs by over and wickets lost."""
    return remaining_runs.expected_remaining_runs(read_deliveries(spark, data_dir))


def chase_win_probability(
    spark: SparkSession,
    data_dir: str,
    season: int = HELD_OUT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Predict a season's chase win probabilities after each over, training on earlier seasons."""
    model_path = Lake.open(spark, root).path(MODELS, "chase_win_probability")
    return forecasts.chase_win_probability(
        read_deliveries(spark, data_dir), model_path, season
    )


def innings_score_forecast(
    spark: SparkSession,
    data_dir: str,
    season: int = HELD_OUT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Forecast a season's first-innings totals at mid-innings, training on earlier seasons."""
    model_path = Lake.open(spark, root).path(MODELS, "innings_score_forecast")
    return forecasts.innings_score_forecast(
        read_deliveries(spark, data_dir), model_path, season
    )


def toss_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how choosing to field, home advantage and venue affect the toss winner's odds."""
    return toss.toss_effects(read_league(spark, data_dir).matches)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their dot balls, boundaries and dismissals."""
    return styles.cluster_batter_styles(read_deliveries(spark, data_dir))


def unusual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank matches by anomaly score, so the most likely scoring errors are reviewed first."""
    return anomalies.rank_anomalous_matches(read_league(spark, data_dir))
