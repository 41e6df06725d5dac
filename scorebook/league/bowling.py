"""Bowling statistics and bowler-batter matchups. Deliveries are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    bat_runs,
    conceded_runs,
    is_legal_ball,
    phase,
    runs_per_over,
)
from scorebook.functions.text import all_not_null
from scorebook.league.dimensions import player_styles
from scorebook.operators.frames import sum_columns
from scorebook.operators.joins import with_group_totals
from scorebook.runtime import scratch
from scorebook.tables import League

_BOWLING_FIGURE_COLUMNS = ["legal_balls", "runs_conceded", "wickets_taken"]


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return each bowler's figures per innings."""
    group_key = ["match_id", "innings_no", "bowler"]
    is_maiden = (
        f"over_id IS NOT NULL AND legal_balls >= {BALLS_PER_OVER} AND runs_conceded = 0"
    )
    return (
        deliveries.filter(all_not_null(*group_key))
        .groupBy(*group_key, "over_id")
        .agg(*_bowling_aggregates())
        .groupBy(*group_key)
        .agg(
            *sum_columns(*_BOWLING_FIGURE_COLUMNS),
            expr(f"count_if({is_maiden}) AS maidens"),
        )
        .withColumn("economy", runs_per_over("runs_conceded", "legal_balls"))
    )


def bowling_by_phase(deliveries: DataFrame) -> DataFrame:
    """Return each bowler's figures by season and phase, with the phase's overall economy rate."""
    figures = scratch.checkpoint(
        deliveries.filter(all_not_null("season", "bowler", "over_id"))
        .groupBy("season", phase().alias("phase"), "bowler")
        .agg(*_bowling_aggregates())
    )
    phase_economy = runs_per_over(F.sum("runs_conceded"), F.sum("legal_balls")).alias(
        "phase_economy"
    )
    figures = figures.withColumn(
        "economy", runs_per_over("runs_conceded", "legal_balls")
    )
    return with_group_totals(figures, ["season", "phase"], phase_economy)


def toughest_bowlers(deliveries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top bowlers per batter by most dismissals, most deliveries, then fewest runs."""
    matchup_key = ["striker", "bowler"]
    rank_window = Window.partitionBy("striker").orderBy(
        desc("dismissals"), desc("deliveries"), "runs", "bowler"
    )
    return (
        deliveries.filter(all_not_null(*matchup_key))
        .groupBy(*matchup_key)
        .agg(
            count("*").alias("deliveries"),
            F.sum(bat_runs()).alias("runs"),
            expr("count_if(bowler_wicket AND player_out = striker) AS dismissals"),
            count_distinct("match_id").alias("matches_met"),
        )
        # Filtering on the rank lets each task shuffle only its local top N per batter.
        .withColumn("matchup_rank", row_number().over(rank_window))
        .filter(col("matchup_rank") <= top_n)
        .selectExpr("striker", "matchup_rank", "* EXCEPT (striker, matchup_rank)")
    )


def style_matchups(league: League) -> DataFrame:
    """Aggregate runs and wickets by batting hand and bowling style; unknown styles are null."""
    styles = player_styles(league.players)
    sum_exprs = sum_columns("deliveries", "runs", "wickets_taken")
    return (
        league.deliveries.groupBy("striker", "bowler")
        .agg(
            count("*").alias("deliveries"),
            F.sum(bat_runs()).alias("runs"),
            count_if("bowler_wicket").alias("wickets_taken"),
        )
        .join(
            styles.selectExpr("player_id AS striker", "batting_hand"), "striker", "left"
        )
        .groupBy("batting_hand", "bowler")
        .agg(*sum_exprs)
        .join(
            styles.selectExpr("player_id AS bowler", "bowling_skill"), "bowler", "left"
        )
        .groupBy("batting_hand", "bowling_skill")
        .agg(*sum_exprs)
        .withColumn("runs_per_ball", expr("runs / deliveries"))
    )


def _bowling_aggregates() -> list[Column]:
    return [
        count_if(is_legal_ball()).alias("legal_balls"),
        F.sum(conceded_runs()).alias("runs_conceded"),
        count_if("bowler_wicket").alias("wickets_taken"),
    ]
