"""Over totals, running scores and partnerships per innings. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, when

from scorebook.functions.scoring import ball_sort_key, bat_runs, team_runs
from scorebook.functions.text import all_not_null
from scorebook.operators.running import with_row_number
from scorebook.schemas import DELIVERY_KEY

INNINGS_KEY = ["match_id", "innings_no"]
OVER_KEY = [*INNINGS_KEY, "over_id"]


def over_totals(deliveries: DataFrame) -> DataFrame:
    """Return the runs, wickets and minimum ``season`` of each recorded over.

    Aggregating to one row per over keeps per-match window partitions small, regardless of how many
    deliveries a match has.
    """
    return (
        deliveries.filter(all_not_null("match_id", "over_id"))
        .groupBy(*OVER_KEY)
        .agg(
            F.sum(team_runs()).alias("over_runs"),
            count("player_out").alias("over_wickets"),
            F.min("season").alias("season"),
        )
    )


def with_running_score(overs: DataFrame) -> DataFrame:
    """Add the cumulative score after each over and, in the second innings, the runs still needed."""
    # Apply the match window first so the innings window can reuse its shuffle.
    first_innings_total = F.sum(expr("if(innings_no = 1, over_runs, NULL)"))
    cumulative_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_id")
    return (
        overs.withColumn(
            "target", first_innings_total.over(Window.partitionBy("match_id")) + 1
        )
        .withColumns(
            {
                "total_runs": F.sum("over_runs").over(cumulative_window),
                "total_wickets": F.sum("over_wickets").over(cumulative_window),
            }
        )
        .withColumn(
            "runs_needed", expr("if(innings_no = 2, target - total_runs, NULL)")
        )
        .drop("target")
    )


def run_progression(deliveries: DataFrame) -> DataFrame:
    """Return each innings' running score by over. Overs without deliveries are not filled in."""
    overs = over_totals(deliveries.filter("innings_no IS NOT NULL")).drop("season")
    return with_running_score(overs)


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs per innings and batting pair, numbering pairs by their first ball together."""

    def sum_batter_runs(batter_column: str) -> Column:
        return F.sum(when(expr(f"striker = {batter_column}"), bat_runs()).otherwise(0))

    batter_columns = ["batter_a", "batter_b"]
    partnership_totals = (
        deliveries.filter(all_not_null(*DELIVERY_KEY))
        .filter("striker != non_striker")
        .withColumns(
            {
                "batter_a": least("striker", "non_striker"),
                "batter_b": greatest("striker", "non_striker"),
            }
        )
        .groupBy(*INNINGS_KEY, *batter_columns)
        .agg(
            F.min(ball_sort_key()).alias("first_ball"),
            count("*").alias("deliveries"),
            F.sum(team_runs()).alias("runs"),
            sum_batter_runs("batter_a").alias("runs_a"),
            sum_batter_runs("batter_b").alias("runs_b"),
        )
    )
    return with_row_number(
        partnership_totals, INNINGS_KEY, ["first_ball", *batter_columns], "number"
    ).selectExpr(
        *INNINGS_KEY,
        "int(number) AS partnership_no",
        *batter_columns,
        "deliveries",
        "runs",
        "runs_a",
        "runs_b",
    )
