"""Queries for scorecards, career statistics, match-ups and league standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.league import batting, bowling, dismissals, innings, people, results
from scorebook.sources.dataset import read_deliveries, read_league


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scorecard row per batter and innings."""
    return batting.batting_scorecards(read_deliveries(spark, data_dir))


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bowling figures per bowler and innings."""
    return bowling.bowling_scorecards(read_deliveries(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partnerships of each innings, numbered in order, with each batter's runs."""
    return innings.partnerships(read_deliveries(spark, data_dir))


def run_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative runs and wickets after each over and, in a chase, the runs still needed."""
    return innings.run_progression(read_deliveries(spark, data_dir))


def batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative career runs and a five-match rolling average per batter and match."""
    return batting.batting_form(read_deliveries(spark, data_dir))


def season_batting_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten run scorers, grouped by player id as names are not unique."""
    return batting.season_batting_leaders(read_league(spark, data_dir))


def bowling_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return economy and wickets per bowler, season and phase (powerplay, middle, death)."""
    return bowling.bowling_by_phase(read_deliveries(spark, data_dir))


def batting_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's runs per innings in wins and in other matches."""
    return batting.batting_by_result(read_league(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score quantiles by season and innings."""
    return batting.score_quantiles(read_deliveries(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three bowlers against each batter, ranked by dismissals."""
    return bowling.toughest_bowlers(read_deliveries(spark, data_dir))


def style_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and wickets by batting hand and bowling style."""
    return bowling.style_matchups(read_league(spark, data_dir))


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder and season."""
    return dismissals.fielding_records(read_league(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins and losses per team, opponent and season."""
    return results.head_to_head(read_league(spark, data_dir).matches)


def toss_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate as a cube over season, venue and toss decision."""
    return results.toss_win_rates(read_league(spark, data_dir).matches)


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles of first-innings totals and the number of successful chases per venue."""
    return results.venue_par_scores(read_league(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's standings: matches, wins, losses, points and net run rate."""
    return results.season_standings(read_league(spark, data_dir))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history with validity dates (SCD Type 2)."""
    return people.build_team_history(read_league(spark, data_dir))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player ids by person, distinguishing different players who share a name."""
    return people.resolve_player_identities(read_league(spark, data_dir))
