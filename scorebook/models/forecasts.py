"""In-match forecasts, trained on earlier seasons and scored on a held-out season.

Each model is saved and reloaded before scoring, so predictions come from the persisted model.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from scorebook.functions.scoring import (
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    is_boundary,
    team_runs,
)
from scorebook.functions.text import all_not_null
from scorebook.league.innings import over_totals, with_running_score
from scorebook.runtime import scratch

HELD_OUT_SEASON = 2013

_HALFWAY_OVER = OVERS_PER_INNINGS // 2

# Totals above this come from scoring errors, such as multiple matches sharing one id.
_MAX_PLAUSIBLE_TOTAL = 300

# L2 penalty that keeps the fit well defined on small or separable data; negligible on large data.
_REG_PARAM = 1e-4


def chase_win_probability(
    deliveries: DataFrame, model_path: str, season: int = HELD_OUT_SEASON
) -> DataFrame:
    """Predict the chasing team's win probability after each second-innings over in ``season``."""
    states = scratch.checkpoint(_chase_states(deliveries))
    # Features depend only on the match state, so train on one weighted row per state, not per over.
    train_df = scratch.checkpoint(
        states.filter(col("season") < season)
        .groupBy("overs_left", "runs_left", "wickets_down")
        .agg(
            F.expr("avg(double(chase_won)) AS label"),
            F.expr("double(count(*)) AS weight"),
        )
        .withColumn("features", _chase_features())
    )
    holdout_df = states.filter(col("season") == season).withColumn(
        "features", _chase_features()
    )
    if train_df.isEmpty():
        holdout_df = holdout_df.withColumn("prediction", lit(0.5))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=_REG_PARAM, tol=1e-3
        )
        holdout_df = _save_and_reload(estimator.fit(train_df), model_path).transform(
            holdout_df
        )
    return holdout_df.selectExpr(
        "match_id",
        "over_id",
        "runs_needed",
        "total_wickets AS wickets_lost",
        "chase_won",
        "prediction AS win_probability",
    )


def innings_score_forecast(
    deliveries: DataFrame, model_path: str, season: int = HELD_OUT_SEASON
) -> DataFrame:
    """Predict first-innings totals in ``season`` at halfway, for innings that passed that point."""
    innings = scratch.checkpoint(_halfway_states(deliveries))
    innings = innings.withColumn("features", _halfway_features())
    # Least squares is sensitive to outliers, so give implausible totals inverse-square weights.
    magnitude = f"greatest(abs(halfway_runs), abs(final_runs), {_MAX_PLAUSIBLE_TOTAL})"
    weight = F.expr(f"pow({_MAX_PLAUSIBLE_TOTAL} / {magnitude}, 2)")
    train_df = innings.filter(col("season") < season).withColumn("weight", weight)
    holdout_df = innings.filter(col("season") == season)
    if train_df.isEmpty():
        holdout_df = holdout_df.withColumn("prediction", F.expr("2D * halfway_runs"))
    else:
        estimator = GeneralizedLinearRegression(
            labelCol="final_runs", weightCol="weight", regParam=_REG_PARAM
        )
        holdout_df = _save_and_reload(estimator.fit(train_df), model_path).transform(
            holdout_df
        )
    return holdout_df.selectExpr(
        "match_id",
        "halfway_runs",
        "halfway_wickets",
        "final_runs",
        "prediction AS predicted_runs",
    )


def _chase_states(deliveries: DataFrame) -> DataFrame:
    """Return the match state after each over of each chase, labelled with the final outcome."""
    match_window = Window.partitionBy("match_id")
    margin = F.expr("CASE innings_no WHEN 2 THEN over_runs WHEN 1 THEN -over_runs END")
    overs = over_totals(deliveries).withColumns(
        {
            "season": F.min("season").over(match_window),
            "chase_won": F.sum(margin).over(match_window) > 0,
        }
    )
    return (
        with_running_score(overs)
        .filter("runs_needed IS NOT NULL")
        .selectExpr(
            "*",
            f"{OVERS_PER_INNINGS} - least(greatest(over_id, 0), {OVERS_PER_INNINGS}) AS overs_left",
            f"least(greatest(runs_needed, 0), {_MAX_PLAUSIBLE_TOTAL}) AS runs_left",
            f"least(total_wickets, {WICKETS_PER_INNINGS}) AS wickets_down",
        )
    )


def _chase_features() -> Column:
    """Build features for required and expected runs, scaled by the spread of the remaining runs."""
    scale = "sqrt(overs_left + 0.5D)"
    return _assemble_features(
        f"runs_left / {scale}",
        f"overs_left / {scale}",
        f"overs_left * wickets_down / {scale}",
        f"overs_left * wickets_down * wickets_down / {scale}",
        "runs_left = 0",
    )


def _halfway_states(deliveries: DataFrame) -> DataFrame:
    is_first_half = col("over_id") <= _HALFWAY_OVER
    return (
        deliveries.filter(all_not_null("match_id", "over_id"))
        .filter("innings_no = 1")
        .groupBy("match_id")
        .agg(
            F.min("season").alias("season"),
            F.max("over_id").alias("last_over"),
            F.sum(when(is_first_half, team_runs()).otherwise(0)).alias("halfway_runs"),
            count(when(is_first_half, col("player_out"))).alias("halfway_wickets"),
            count_if(is_first_half & is_boundary()).alias("halfway_boundaries"),
            F.sum(team_runs()).alias("final_runs"),
        )
        .filter(col("last_over") > _HALFWAY_OVER)
    )


def _halfway_features() -> Column:
    wickets = f"least(halfway_wickets, {WICKETS_PER_INNINGS})"
    return _assemble_features(
        "halfway_runs", "halfway_boundaries", wickets, f"pow({wickets}, 2)"
    )


def _assemble_features(*features: str) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in features)})")
    )


def _save_and_reload(model: Model, path: str) -> Model:
    model.write().overwrite().save(path)
    return type(model).load(path)
