"""Batting styles: k-means clustering on dot-ball, boundary and dismissal rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, count_if, expr, lit

from scorebook.functions.scoring import is_boundary, is_dot_ball
from scorebook.functions.text import all_not_null
from scorebook.runtime import scratch
from scorebook.runtime.session import map_concurrently

_SHARE_COLUMNS = ["dot_share", "boundary_share", "out_share"]

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 3


def cluster_batter_styles(
    deliveries: DataFrame, num_styles: int = 4, min_deliveries: int = 60
) -> DataFrame:
    """Return the rates and cluster (``style_no``) of each batter with at least ``min_deliveries``.

    Clusters are numbered from 0 by ascending boundary rate. Features are scaled to unit variance so
    that rare dismissals carry as much weight as common dot balls.
    """
    ball_count = count("*")
    batter_stats = scratch.checkpoint(
        deliveries.filter(all_not_null("striker", "runs_scored"))
        .groupBy("striker")
        .agg(
            ball_count.alias("deliveries"),
            (count_if(is_dot_ball()) / ball_count).alias("dot_share"),
            (count_if(is_boundary()) / ball_count).alias("boundary_share"),
            (expr("count_if(player_out = striker)") / ball_count).alias("out_share"),
        )
        .filter(col("deliveries") >= min_deliveries)
    )
    stddevs = batter_stats.selectExpr(
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in _SHARE_COLUMNS
        )
    ).first()
    if not any(stddevs):
        return batter_stats.withColumn("style_no", lit(0))
    scaled = [
        col(name) / (stddev or 1.0)
        for name, stddev in zip(_SHARE_COLUMNS, stddevs, strict=True)
    ]
    features_df = batter_stats.withColumn("features", array_to_vector(array(*scaled)))
    models = map_concurrently(
        deliveries.sparkSession,
        lambda seed: KMeans(k=num_styles, seed=seed, maxIter=100, tol=0.01).fit(
            features_df
        ),
        range(_NUM_INITIALISATIONS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    boundary_rates = [
        centre[_SHARE_COLUMNS.index("boundary_share")]
        for centre in best_model.clusterCenters()
    ]
    cluster_order = sorted(range(len(boundary_rates)), key=boundary_rates.__getitem__)
    style_no = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return best_model.transform(features_df).select(
        *batter_stats.columns, style_no.alias("style_no")
    )
