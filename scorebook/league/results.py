"""Match results aggregated by toss, venue and team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    percentile,
    row_number,
    when,
)

from scorebook.functions.scoring import is_legal_ball, runs_per_over, team_runs
from scorebook.functions.text import all_not_null, normalise_text
from scorebook.league.dimensions import match_details
from scorebook.operators.frames import sum_columns
from scorebook.tables import League

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def fixtures(matches: DataFrame) -> DataFrame:
    """Return the distinct matches between two different teams, with their recorded winners."""
    return (
        matches.filter(all_not_null("match_id", "season_year"))
        .filter("team1 != team2")
        .select("match_id", "season_year", "team1", "team2", "match_winner")
        .distinct()
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return each team's record per opponent and season. Each match counts for both teams."""
    return (
        fixtures(matches)
        .selectExpr(
            "*", "stack(2, team1, team2, team2, team1) AS (team_name, opponent)"
        )
        .groupBy("season_year", "team_name", "opponent")
        .agg(
            count("*").alias("played"),
            expr("count_if(match_winner = team_name) AS won"),
            expr("count_if(match_winner = opponent) AS lost"),
        )
    )


def filter_decided_tosses(matches: DataFrame) -> DataFrame:
    """Keep match rows with a bat or field decision whose toss and match winners are participants."""
    return (
        matches.filter(
            "toss_winner IN (team1, team2) AND match_winner IN (team1, team2)"
        )
        .withColumns(
            {
                "decision": normalise_text("toss_name"),
                "toss_winner_won": expr("toss_winner = match_winner"),
            }
        )
        .filter("decision IN ('bat', 'field')")
    )


def toss_win_rates(matches: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate over a cube of season, venue and toss decision."""
    grouping_flags = {
        "season_year": "all_seasons",
        "venue_name": "all_venues",
        "decision": "all_decisions",
    }
    return (
        filter_decided_tosses(matches)
        # Pre-aggregate so the cube's eightfold expansion applies to groups rather than match rows.
        .groupBy(*grouping_flags)
        .agg(
            count("*").alias("match_count"),
            count_if("toss_winner_won").alias("toss_winner_wins"),
        )
        .cube(*grouping_flags)
        .agg(
            *(
                (grouping(column) == 1).alias(flag)
                for column, flag in grouping_flags.items()
            ),
            *sum_columns("match_count", "toss_winner_wins"),
        )
        .withColumn("win_rate", expr("toss_winner_wins / match_count"))
    )


def innings_total(innings_no: int) -> Column:
    """Return an expression summing one innings' runs in a match; null if it has no deliveries."""
    return F.sum(when(col("innings_no") == innings_no, team_runs()))


def venue_par_scores(league: League) -> DataFrame:
    """Compute exact quartiles of first-innings totals and count successful chases per venue.

    ``percentile`` stores a count per distinct total rather than a list of matches, so its
    aggregation buffer stays small for every venue.
    """
    return (
        league.deliveries.groupBy("match_id")
        .agg(
            innings_total(1).alias("first_total"),
            innings_total(2).alias("second_total"),
        )
        .join(match_details(league.matches), "match_id")
        .filter(all_not_null("first_total", "venue_name"))
        .groupBy("venue_name")
        .agg(
            count("*").alias("match_count"),
            percentile("first_total", [0.25, 0.5, 0.75]).alias("quartiles"),
            expr("count_if(second_total > first_total) AS chased_down"),
        )
        .selectExpr(
            "venue_name",
            "match_count",
            "quartiles[0] AS lower_quartile",
            "quartiles[1] AS median_total",
            "quartiles[2] AS upper_quartile",
            "chased_down",
        )
    )


def season_standings(league: League) -> DataFrame:
    """Build each season's league table, ranked by points, then net run rate, then name."""
    team_key = ["season_year", "team_name"]
    records = (
        head_to_head(league.matches)
        .groupBy(*team_key)
        .agg(*sum_columns("played", "won", "lost"))
        .selectExpr("*", "played - won - lost AS no_result")
        .selectExpr(
            "*",
            f"{POINTS_FOR_WIN} * won + {POINTS_FOR_NO_RESULT} * no_result AS points",
        )
    )
    # Each window partition has one row per team, so its size does not grow with data volume.
    ranking_window = Window.partitionBy("season_year").orderBy(
        desc("points"), desc("net_run_rate"), "team_name"
    )
    return records.join(_net_run_rates(league), team_key, "left").select(
        *team_key,
        row_number().over(ranking_window).alias("place"),
        "played",
        "won",
        "lost",
        "no_result",
        "points",
        "net_run_rate",
    )


def _net_run_rates(league: League) -> DataFrame:
    """Compute batting run rate minus bowling run rate, per season and team name."""

    def compute_run_rate(side: str) -> Column:
        return runs_per_over(
            expr(f"sum(if(side = '{side}', runs, 0))"),
            expr(f"sum(if(side = '{side}', legal_balls, 0))"),
        )

    unpivot_sql = "stack(2, 'batting', battingteam_sk, 'bowling', bowlingteam_sk) AS (side, team_sk)"
    return (
        league.deliveries.filter("innings_no IN (1, 2)")
        .groupBy("season", "battingteam_sk", "bowlingteam_sk")
        .agg(
            F.sum(team_runs()).alias("runs"),
            count_if(is_legal_ball()).alias("legal_balls"),
        )
        .selectExpr("season AS season_year", "runs", "legal_balls", unpivot_sql)
        .join(league.teams.select("team_sk", "team_name").distinct(), "team_sk")
        .groupBy("season_year", "team_name")
        .agg(
            (compute_run_rate("batting") - compute_run_rate("bowling")).alias(
                "net_run_rate"
            )
        )
    )
