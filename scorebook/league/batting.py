"""Batting statistics, from innings level to career level. Deliveries are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    rank,
    when,
)

from scorebook.functions.dates import parse_date
from scorebook.functions.numbers import percent
from scorebook.functions.scoring import bat_runs
from scorebook.functions.text import all_not_null
from scorebook.league.cleaning import filter_valid_appearances
from scorebook.league.dimensions import player_names
from scorebook.operators.joins import aggregate_by_key
from scorebook.operators.running import running_totals, with_offset_values
from scorebook.tables import League

_FORM_MATCHES = 5

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one scorecard row per innings for every batter who came to the crease."""
    batter_innings = _aggregate_batter_innings(deliveries, ["match_id", "innings_no"])
    return batter_innings.drop("on_strike").withColumn(
        "strike_rate", percent("runs", "balls_faced")
    )


def season_batting_leaders(league: League, top_n: int = 10) -> DataFrame:
    """Return each season's top run scorers by player id, including ties at the cutoff."""
    rank_window = Window.partitionBy("season").orderBy(desc("total_runs"))
    leaders = (
        _aggregate_batter_innings(
            league.deliveries, ["season", "match_id", "innings_no"]
        )
        .groupBy("season", "player_id")
        .agg(
            expr("sum(runs) AS total_runs"),
            expr("count_if(on_strike) AS innings_batted"),
            expr("max(if(on_strike, runs, NULL)) AS highest_score"),
            expr("count_if(dismissed) AS dismissals"),
        )
        .filter("innings_batted > 0")
        # Filtering on the rank lets each task shuffle only its local top N.
        .withColumn("season_rank", rank().over(rank_window))
        .filter(col("season_rank") <= top_n)
    )
    return leaders.join(player_names(league.players), "player_id", "left").selectExpr(
        "season",
        "season_rank",
        "player_id",
        "player_name",
        "total_runs",
        "innings_batted",
        "highest_score",
        "dismissals",
        "try_divide(total_runs, dismissals) AS batting_average",
    )


def individual_scores(deliveries: DataFrame) -> DataFrame:
    """Return the ``score`` of each striker (``player_id``) per innings, excluding null seasons."""
    innings_key = ["season", "match_id", "innings_no"]
    return (
        deliveries.filter(all_not_null(*innings_key, "striker"))
        .groupBy(*innings_key, col("striker").alias("player_id"))
        .agg(F.sum(bat_runs()).alias("score"))
    )


def score_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of individual scores by season and innings."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        individual_scores(deliveries)
        .groupBy("season", "innings_no")
        .agg(count("*").alias("score_count"), quantiles.alias("scores"))
        .selectExpr(
            "* EXCEPT (scores)",
            "scores[0] AS p50",
            "scores[1] AS p90",
            "scores[2] AS p99",
        )
    )


def batting_by_result(league: League) -> DataFrame:
    """Return each batter's innings count and mean score per season, in wins and other matches."""
    winners = league.matches.selectExpr("match_id", "match_winner AS player_team")
    join_key = ["match_id", "player_team"]
    winning_players = (
        filter_valid_appearances(league.appearances)
        .select(*join_key, "player_id")
        .distinct()
        .join(aggregate_by_key(winners, join_key, count("*")), join_key)
        .selectExpr("match_id", "player_id", "true AS won")
        .distinct()
    )
    return (
        individual_scores(league.deliveries)
        .join(winning_players, ["match_id", "player_id"], "left")
        .groupBy("season", "player_id")
        .agg(
            expr("count(won) AS innings_in_wins"),
            expr("avg(if(won, score, NULL)) AS avg_in_wins"),
            expr("count_if(won IS NULL) AS other_innings"),
            expr("avg(if(won, NULL, score)) AS other_avg"),
        )
    )


def batting_form(deliveries: DataFrame) -> DataFrame:
    """Compute each batter's cumulative runs and five-match moving average, in match date order.

    A match's date is the earliest valid date on its deliveries. Matches without one are excluded.
    """
    match_dates = aggregate_by_key(
        deliveries.select("match_id", "match_date").distinct(),
        ["match_id"],
        F.min(parse_date("match_date")).alias("played_on"),
    )
    match_scores = (
        deliveries.filter("striker IS NOT NULL")
        .groupBy("striker", "match_id")
        .agg(F.sum(bat_runs()).alias("runs"))
        .join(match_dates.filter("played_on IS NOT NULL"), "match_id")
    )
    career_totals = running_totals(
        match_scores,
        ["striker"],
        ["played_on", "match_id"],
        match_no=lit(1),
        career_runs=col("runs"),
    )
    career_totals = with_offset_values(
        career_totals, ["striker"], "match_no", -_FORM_MATCHES, before="career_runs"
    )
    return career_totals.selectExpr(
        "striker",
        "match_id",
        "played_on",
        "match_no",
        "runs",
        "career_runs",
        f"(career_runs - coalesce(before, 0)) / least(match_no, {_FORM_MATCHES}) AS last_five_avg",
    )


def _aggregate_batter_innings(
    deliveries: DataFrame, innings_key: Sequence[str]
) -> DataFrame:
    """Aggregate per innings and player (striker, non-striker or dismissed) in a single scan."""
    explode_roles = (
        "posexplode(array(striker, non_striker, player_out)) AS (role, player_id)"
    )
    return (
        deliveries.filter(all_not_null(*innings_key))
        .selectExpr(*innings_key, "runs_scored", "wides", explode_roles)
        .filter("player_id IS NOT NULL")
        .selectExpr("*", "role = 0 AS on_strike", "role = 2 AS is_out")
        .groupBy(*innings_key, "player_id")
        .agg(
            F.sum(when(col("on_strike"), bat_runs()).otherwise(0)).alias("runs"),
            expr("count_if(on_strike AND coalesce(wides, 0) <= 0) AS balls_faced"),
            expr("count_if(on_strike AND runs_scored = 4) AS fours"),
            expr("count_if(on_strike AND runs_scored = 6) AS sixes"),
            expr("bool_or(is_out) AS dismissed"),
            expr("bool_or(on_strike) AS on_strike"),
        )
    )
