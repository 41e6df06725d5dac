"""Detect matches that are outliers within their season and may contain scoring errors."""

from __future__ import annotations

import functools
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, desc, expr

from scorebook.functions.scoring import bat_runs, is_boundary, is_dot_ball
from scorebook.league.audits import delivery_violations
from scorebook.league.results import innings_total
from scorebook.operators.joins import aggregate_by_key, with_group_totals
from scorebook.operators.running import with_row_number
from scorebook.runtime import scratch
from scorebook.tables import League

_COUNT_COLUMNS = (
    "runs",
    "extras",
    "dismissals",
    "boundaries",
    "dot_balls",
    "rule_breaks",
)

# Added to the covariance diagonal to keep the distance stable when counts are collinear.
_RIDGE = 0.02


def rank_anomalous_matches(league: League) -> DataFrame:
    """Rank all matches with deliveries, most anomalous first, and report each one's top signal.

    Each count is first converted to a z-score against the season's expected value for a match of
    that length. ``anomaly_score`` is the Mahalanobis distance of those z-scores, so a high total
    with many boundaries is less anomalous than one with few. If the deliveries show the recorded
    loser outscoring the winner, the run margin is added to the squared distance.

    ``signal_score`` is the number of standard deviations between ``main_signal`` and its expected
    value given the match's other counts.
    """
    matches = scratch.checkpoint(
        _with_results(_match_counts(league.deliveries), league.matches)
    )
    z_scores = with_group_totals(
        matches, ["season"], *_baseline_aggregates()
    ).selectExpr(
        *matches.columns,
        *(f"{_deviation_sql(name)} AS {name}_z" for name in _COUNT_COLUMNS),
    )
    precision = _compute_precision_matrix(z_scores)
    signals = {"result_contradicted": "sqrt(wrong_way_runs)"}
    distance_terms = ["wrong_way_runs"]
    for name, weights, diagonal_entry in zip(
        _COUNT_COLUMNS, precision, precision.diagonal(), strict=True
    ):
        weighted_sum = " + ".join(
            f"{weight}D * {other}_z" for other, weight in zip(_COUNT_COLUMNS, weights)
        )
        signals[name] = f"({weighted_sum}) / sqrt({diagonal_entry}D)"
        distance_terms.append(f"{name}_z * ({weighted_sum})")
    signal_structs = ", ".join(
        f"struct(abs({score}) AS size, '{name}' AS name, {score} AS score)"
        for name, score in signals.items()
    )
    scored = z_scores.withColumn(
        "strongest", expr(f"greatest({signal_structs})")
    ).selectExpr(
        "match_id",
        "season",
        "venue_name",
        f"round(sqrt({' + '.join(distance_terms)}), 6) AS anomaly_score",
        "strongest.name AS main_signal",
        "round(strongest.score, 6) AS signal_score",
        "deliveries",
        *_COUNT_COLUMNS,
    )
    ranked = with_row_number(
        scored, [], [desc("anomaly_score"), "match_id"], "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *scored.columns).orderBy("anomaly_rank")


def _match_counts(deliveries: DataFrame) -> DataFrame:
    has_violation = functools.reduce(operator.or_, delivery_violations().values())
    return (
        deliveries.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            F.min("season").alias("season"),
            count("*").alias("deliveries"),
            F.sum(bat_runs()).alias("runs"),
            expr("coalesce(sum(extra_runs), 0) AS extras"),
            count("player_out").alias("dismissals"),
            count_if(is_boundary()).alias("boundaries"),
            count_if(is_dot_ball()).alias("dot_balls"),
            count_if(has_violation).alias("rule_breaks"),
            innings_total(1).alias("first_total"),
            innings_total(2).alias("second_total"),
        )
    )


def _with_results(counts: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the recorded season and venue, and any margin by which the loser outscored the winner."""
    results = aggregate_by_key(
        matches,
        ["match_id"],
        F.min("season_year").alias("season_year"),
        F.min("venue_name").alias("venue_name"),
        expr("bool_or(lower(win_type) IN ('run', 'runs')) AS defended"),
        expr("bool_or(lower(win_type) = 'wickets') AS chased"),
    )
    margin_sql = """greatest(0, if(defended, second_total - first_total, 0),
                               if(chased, first_total - second_total, 0))"""
    return counts.join(results, "match_id", "left").withColumns(
        {
            "season": coalesce("season_year", "season"),
            "wrong_way_runs": expr(margin_sql),
        }
    )


def _baseline_aggregates() -> list[Column]:
    """Build aggregates for each count's per-delivery rate and variance across matches."""
    aggregates = []
    for name in _COUNT_COLUMNS:
        rate = f"sum({name}) / sum(deliveries)"
        variance = f"avg(pow({name}, 2) / deliveries) - {rate} * avg({name})"
        aggregates += [
            expr(f"{rate} AS {name}_rate"),
            expr(f"{variance} AS {name}_variance"),
        ]
    return aggregates


def _deviation_sql(name: str) -> str:
    # Use the Poisson variance as a floor, since a few similar matches would underestimate it.
    variance = f"greatest({name}_variance, abs({name}_rate))"
    deviation = f"{name} - deliveries * {name}_rate"
    return f"coalesce(try_divide({deviation}, sqrt(deliveries * {variance})), 0D)"


def _compute_precision_matrix(z_scores: DataFrame) -> np.ndarray:
    """Compute the regularised inverse covariance matrix of the z-scores in a single aggregation."""
    covariance_exprs = (
        f"coalesce(avg({left}_z * {right}_z), 0)"
        for left in _COUNT_COLUMNS
        for right in _COUNT_COLUMNS
    )
    covariance = np.reshape(
        z_scores.selectExpr(*covariance_exprs).first(), (len(_COUNT_COLUMNS), -1)
    )
    return np.linalg.inv(covariance + _RIDGE * np.eye(len(_COUNT_COLUMNS)))
