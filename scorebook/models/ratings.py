"""Batting and bowling ratings adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from scorebook.functions.text import all_not_null
from scorebook.operators.frames import union_with_label, sum_columns
from scorebook.operators.joins import lookup_join
from scorebook.operators.linear import SparseMatrix, solve
from scorebook.runtime import scratch

# The system is diagonally dominant by a margin of the penalty, so if every residual is within
# penalty * this tolerance, the error in every effect is within this tolerance.
_ERROR_TOLERANCE = 5e-7


def opponent_adjusted_ratings(
    deliveries: DataFrame, penalty: float = 120.0
) -> DataFrame:
    """Return raw and opponent-adjusted runs per delivery for every batter and bowler.

    Runs per delivery are modelled as the overall mean plus a batter effect plus a bowler effect,
    fitted by ridge regression. This is equivalent to adding ``penalty`` average deliveries to each
    player's record.

    Given the bowler effects, each batter effect has a closed form. Substituting it leaves a system
    in the bowler effects alone, which needs half as many iterations as the full one.
    """
    pairs = scratch.written_table(
        deliveries.filter(all_not_null("striker", "bowler", "runs_scored"))
        .groupBy("striker", "bowler")
        .agg(count("*").alias("deliveries"), F.sum("runs_scored").alias("runs")),
        "pairs",
    )
    num_pairs, mean = pairs.selectExpr(
        "count(*)", "coalesce(sum(runs) / sum(deliveries), 0)"
    ).first()

    def aggregate_by_player(role: str) -> DataFrame:
        totals = pairs.groupBy(col(role).alias("node")).agg(
            *sum_columns("deliveries", "runs")
        )
        return totals.selectExpr(
            "*",
            f"deliveries + {penalty}D AS weight",
            f"runs - {mean}D * deliveries AS surplus",
        )

    batters = aggregate_by_player("striker")
    bowlers = aggregate_by_player("bowler")
    delivery_shares = lookup_join(
        pairs, batters.selectExpr("node AS striker", "weight")
    ).selectExpr("bowler", "striker", "deliveries / weight")
    with (
        SparseMatrix(
            pairs.select("striker", "bowler", "deliveries"), num_pairs
        ) as count_matrix,
        SparseMatrix(delivery_shares, num_pairs) as share_matrix,
    ):
        batter_contributions = share_matrix.times(
            batters.selectExpr("node", "surplus AS value")
        )
        bowler_effects = solve(
            bowlers.join(batter_contributions, "node").selectExpr(
                "node", "weight", "surplus - value"
            ),
            lambda effects: share_matrix.products(count_matrix.times(effects)),
            tolerance=penalty * _ERROR_TOLERANCE,
        )
        bowler_contributions = scratch.checkpoint(count_matrix.times(bowler_effects))
    batter_stats = batters.join(bowler_contributions, "node")
    effects = {
        "batting": batter_stats.withColumn("value", expr("(surplus - value) / weight")),
        "bowling": bowlers.join(bowler_effects, "node"),
    }
    return union_with_label(effects, "rating_kind").selectExpr(
        "rating_kind",
        "node AS player_id",
        "deliveries",
        "runs / deliveries AS raw_rate",
        f"{mean}D + value AS adjusted_rate",
    )
