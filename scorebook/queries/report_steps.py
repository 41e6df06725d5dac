"""Intermediate report steps across all seasons, for tracing a metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from scorebook.functions.scoring import BALLS_PER_OVER
from scorebook.league import reports
from scorebook.league.cleaning import filter_valid_appearances
from scorebook.league.reports import MEASURE_COLUMNS, APPEARANCE_KEY, MATCH_KEY, SEASON
from scorebook.operators.joins import weighted_join
from scorebook.schemas import DELIVERY_KEY
from scorebook.sources.dataset import read_deliveries, read_league
from scorebook.tables import DEFAULT_SEASON, League


def season_appearances(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return the raw appearances used as input to a season's run."""
    return read_league(spark, data_dir).seasons([season]).appearances


def usable_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appearances eligible for report joins: those with a valid surrogate key."""
    return filter_valid_appearances(read_league(spark, data_dir).appearances)


def powerplay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries used by the powerplay report."""
    deliveries = reports.powerplay(read_deliveries(spark, data_dir))
    return deliveries.select(
        "season", *DELIVERY_KEY, "bowler", "runs_scored", "bowler_wicket"
    )


def matches_with_toss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rows used by the toss report."""
    return reports.filter_matches_with_toss(read_league(spark, data_dir).matches)


def toss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's result for every match row, even those the toss report excludes."""
    matches = read_league(spark, data_dir).matches
    return matches.select(*MATCH_KEY, reports.toss_outcome().alias("match_outcome"))


def winning_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning teams, whose batters count towards the runs-in-wins report."""
    return reports.get_winning_teams(read_league(spark, data_dir).matches)


def runs_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs off the bat per match before any joins; the sum is null if all values are null."""
    return reports.match_totals(read_deliveries(spark, data_dir))


def deliveries_per_striker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries faced per batter and match, which the reports call ``innings_played``."""
    totals = reports.striker_totals(read_deliveries(spark, data_dir))
    return totals.select(*APPEARANCE_KEY, "deliveries")


def wicket_flags_per_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null wicket flags and true wicket flags per bowler and match."""
    totals = reports.bowler_totals(read_deliveries(spark, data_dir))
    return totals.select(*APPEARANCE_KEY, "total_wickets", "wickets_taken")


def scores_at_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match scores that the venue report averages."""
    return reports.match_scores(read_league(spark, data_dir))


def season_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and highest match score per season, as a baseline for comparing venues."""
    return (
        scores_at_venues(spark, data_dir)
        .groupBy(SEASON)
        .agg(avg("runs").alias("average_score"), F.max("runs").alias("highest_score"))
    )


def strikers_with_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each batter's per-match totals to their appearances."""
    league = read_league(spark, data_dir)
    return _join_player_teams(reports.striker_totals(league.deliveries), league)


def bowlers_with_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bowler's per-match totals to their appearances."""
    league = read_league(spark, data_dir)
    return _join_player_teams(reports.bowler_totals(league.deliveries), league)


def appearances_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join appearances to match winners, with each row's join multiplicity in ``pairings``."""
    league = read_league(spark, data_dir)
    appearances = filter_valid_appearances(league.appearances).groupBy(
        *APPEARANCE_KEY, "player_team"
    )
    counts = appearances.agg(count("*").alias("pairings"))
    return weighted_join(
        counts, league.matches, MATCH_KEY, ["pairings"], carry=["match_winner"]
    )


def winning_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appearances for the winning team, excluding rows with a null team or winner."""
    return appearances_with_results(spark, data_dir).filter(
        "player_team = match_winner"
    )


def top_scorers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season runs by player ID and name, so players who share a name are not merged."""
    return reports.top_scorers(read_league(spark, data_dir), by_id=True)


def regular_powerplay_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the powerplay report with wickets taken, for bowlers with 2+ overs in a season."""
    league = read_league(spark, data_dir)
    return reports.powerplay_economy(
        league, min_deliveries=2 * BALLS_PER_OVER, with_wickets_taken=True
    )


def top_scorers_of_every_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters sorted by season, then by total runs descending."""
    return reports.TOP_SCORERS.in_order(
        reports.top_scorers(read_league(spark, data_dir))
    )


def highest_scoring_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue scores for all seasons, sorted by mean score descending."""
    venues = reports.venue_scores(read_league(spark, data_dir))
    return venues.orderBy(desc("average_score"), SEASON, "venue_name")


def _join_player_teams(totals: DataFrame, league: League) -> DataFrame:
    appearances = filter_valid_appearances(league.appearances)
    totals = totals.select(*APPEARANCE_KEY, *MEASURE_COLUMNS)
    return weighted_join(
        totals, appearances, APPEARANCE_KEY, MEASURE_COLUMNS, carry=["player_team"]
    )
