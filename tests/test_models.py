"""Validate models against dense NumPy solutions, optimality conditions and held-out seasons."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from scorebook.models import anomalies, forecasts, ratings, strengths, styles
from scorebook.queries import models
from scorebook.runtime.session import ROWS_PER_TASK
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO
from scorebook.sources.dataset import read_deliveries
from tests.builders import frame, build_league, records
from tests.compare import assert_rows, fetch, collect_rows

RUNS_SQL = "coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0)"


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_strengths_balance(fitted, results):
    """Assert each team's expected wins equal its actual wins, including two prior pseudo-games."""
    teams = {(row.season_year, row.team_name): row for row in fitted.collect()}
    played = Counter()
    won = Counter()
    expected_wins = Counter()
    for _, season, home, away, winner in results:
        for side, opponent in ((home, away), (away, home)):
            strength = teams[season, side].strength
            opp_strength = teams[season, opponent].strength
            played[season, side] += 1
            won[season, side] += side == winner
            expected_wins[season, side] += strength / (strength + opp_strength)
    assert set(teams) == set(played)
    for team, row in teams.items():
        assert (row.played, row.won) == (played[team], won[team])
        expected_prior_wins = 2 * row.strength / (row.strength + 1)
        assert expected_wins[team] + expected_prior_wins == pytest.approx(
            row.won + 1, abs=1e-7
        )


def test_team_strengths_satisfy_bradley_terry_equations(spark, data_dir):
    results = fetch(
        data_dir,
        """SELECT DISTINCT match_id, season_year, team1, team2, match_winner FROM match_info
           WHERE match_id IS NOT NULL AND season_year IS NOT NULL AND team1 <> team2
             AND match_winner IN (team1, team2)""",
    )
    assert_strengths_balance(models.team_strengths(spark, data_dir), results)


def test_team_strengths_converge_with_many_teams_and_skewed_results(spark):
    win_chain = [(str(team), str(team + 1), str(team)) for team in range(3000)]
    matches = [*win_chain, *["ABA"] * 5000, "BCB", "CBC", "ACA"]
    results = [(match_id, 2008, *match) for match_id, match in enumerate(matches)]
    rows = records("match_id season_year team1 team2 match_winner", *results)
    assert_strengths_balance(
        strengths.team_strengths(frame(spark, MATCH_INFO, rows)), results
    )


def test_ratings_match_dense_ridge_solution(spark, data_dir):
    balls = fetch(
        data_dir,
        """SELECT striker, bowler, runs_scored FROM ball_by_ball
           WHERE striker IS NOT NULL AND bowler IS NOT NULL AND runs_scored IS NOT NULL""",
    )
    mean = np.mean([runs for *_, runs in balls])
    players = sorted(
        {role for ball in balls for role in zip(("batting", "bowling"), ball)}
    )
    player_index = {player: i for i, player in enumerate(players)}
    gram = np.zeros((len(players), len(players)))
    totals = np.zeros(len(players))
    for striker, bowler, runs in balls:
        indices = [player_index["batting", striker], player_index["bowling", bowler]]
        gram[np.ix_(indices, indices)] += 1
        totals[indices] += runs
    counts = gram.diagonal()
    effects = np.linalg.solve(gram + 120 * np.eye(len(players)), totals - mean * counts)

    actual = sorted(collect_rows(models.opponent_adjusted_ratings(spark, data_dir)))
    assert [row[:2] for row in actual] == players
    expected = np.column_stack([counts, totals / counts, mean + effects])
    np.testing.assert_allclose([row[2:] for row in actual], expected, rtol=0, atol=1e-7)


def test_ratings_match_ridge_solution_with_skewed_pair_and_salted_batter(
    spark, configure
):
    configure({ROWS_PER_TASK: "7", "spark.sql.shuffle.partitions": "2"})
    hot_count = 3_000_000
    other_pairs = [(0, bowler, bowler % 5) for bowler in range(1, 20)]
    hot_df = spark.range(hot_count).selectExpr(
        "0L AS striker", "0L AS bowler", "6 AS runs_scored"
    )
    balls = spark.createDataFrame(other_pairs * 50, hot_df.schema).union(hot_df)
    design = np.column_stack([np.ones(20), np.eye(20)])
    counts = np.array([hot_count, *[50] * 19])
    runs = np.array([6, *(runs_scored for *_, runs_scored in other_pairs)])
    mean = counts @ runs / counts.sum()
    gram = (design.T * counts) @ design + 120 * np.eye(21)
    expected = mean + np.linalg.solve(gram, (design.T * counts) @ (runs - mean))
    actual = [
        row[-1]
        for row in sorted(collect_rows(ratings.opponent_adjusted_ratings(balls)))
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)


def test_toss_model_loss_gradient_is_zero_at_fitted_weights(spark, data_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    tosses = fetch(
        data_dir,
        """SELECT toss_winner = match_winner, 'base',
                  if(lower(trim(toss_name)) = 'field', 'field', NULL),
                  if(toss_winner = team1, 'home', NULL), 'venue:' || venue_name
           FROM match_info WHERE toss_winner IN (team1, team2) AND match_winner IN (team1, team2)
             AND lower(trim(toss_name)) IN ('bat', 'field')""",
    )
    fitted = models.toss_effect_model(spark, data_dir).collect()
    weights = {row.term: math.log(row.odds_ratio) for row in fitted}
    gradient, counts = dict(weights), Counter()
    for won, *terms in tosses:
        probability = 1 / (1 + math.exp(-sum(weights[term] for term in terms if term)))
        for term in filter(None, terms):
            gradient[term] += probability - won
            counts[term] += 1
    assert {row.term: row.match_count for row in fitted} == counts
    assert max(map(abs, gradient.values())) < 1e-8


CHASES_SQL = f"""
    SELECT match_id, min(season) AS season, sum({RUNS_SQL}) FILTER (WHERE innings_no = 1) AS to_beat,
           sum({RUNS_SQL}) FILTER (WHERE innings_no = 2) > to_beat AS won
    FROM ball_by_ball WHERE match_id IS NOT NULL AND over_id IS NOT NULL
    GROUP BY match_id HAVING won IS NOT NULL"""

FIRST_INNINGS_SQL = f"""
    SELECT match_id, sum(if(over_id <= 10, {RUNS_SQL}, 0)) AS halfway_runs,
           count(player_out) FILTER (WHERE over_id <= 10) AS halfway_wickets,
           sum({RUNS_SQL}) AS final_runs, min(season) AS season
    FROM ball_by_ball WHERE innings_no = 1 AND match_id IS NOT NULL AND over_id IS NOT NULL
    GROUP BY match_id HAVING max(over_id) > 10"""


def test_chase_features_match_reference_sql(spark, data_dir):
    expected = fetch(
        data_dir,
        f"""SELECT match_id, over_id, to_beat + 1 - sum(sum({RUNS_SQL})) OVER so_far,
                   sum(count(player_out)) OVER so_far, won
            FROM ball_by_ball JOIN ({CHASES_SQL}) chases USING (match_id)
            WHERE innings_no = 2 AND over_id IS NOT NULL AND chases.season = 2009
            GROUP BY match_id, over_id, to_beat, won
            WINDOW so_far AS (PARTITION BY match_id ORDER BY over_id)""",
    )
    actual = collect_rows(models.chase_win_probability(spark, data_dir, season=2009))
    assert expected
    assert_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_halfway_features_match_reference_sql(spark, data_dir):
    holdout_sql = (
        f"SELECT * EXCLUDE season FROM ({FIRST_INNINGS_SQL}) WHERE season = 2009"
    )
    expected = fetch(data_dir, holdout_sql)
    actual = collect_rows(models.innings_score_forecast(spark, data_dir, season=2009))
    assert expected
    assert_rows([row[:-1] for row in actual], expected)
    assert all(math.isfinite(row[-1]) for row in actual)


def test_chase_probabilities_beat_base_rate_on_held_out_season(spark, large_data):
    ((base_rate,),) = fetch(
        large_data, f"SELECT avg(won::INT) FROM ({CHASES_SQL}) WHERE season < 2013"
    )
    predictions = models.chase_win_probability(spark, large_data).toPandas()
    brier_score = ((predictions.win_probability - predictions.chase_won) ** 2).mean()
    assert brier_score <= 0.9 * ((base_rate - predictions.chase_won) ** 2).mean()


@pytest.mark.parametrize("match_id", ["match_id", "if(season = 2008, 1, match_id)"])
def test_score_forecasts_beat_mean_baseline_even_with_training_outlier(
    spark, large_data, tmp_path, match_id
):
    training_mean_sql = (
        f"SELECT avg(final_runs) FROM ({FIRST_INNINGS_SQL}) WHERE season < 2013"
    )
    ((mean,),) = fetch(large_data, training_mean_sql)
    deliveries = read_deliveries(spark, large_data).withColumn(
        "match_id", expr(match_id)
    )
    predictions = forecasts.innings_score_forecast(
        deliveries, str(tmp_path / "model")
    ).toPandas()
    error = math.dist(predictions.predicted_runs, predictions.final_runs)
    assert error <= 0.75 * math.dist([mean] * len(predictions), predictions.final_runs)


@pytest.mark.parametrize(
    ("forecast", "early_forecasts"),
    [
        (
            forecasts.chase_win_probability,
            ["match_id", "if(over_id <= 10, win_probability, 0)"],
        ),
        (forecasts.innings_score_forecast, ["match_id", "predicted_runs"]),
    ],
)
def test_forecasts_have_no_leakage_from_late_overs_of_held_out_innings(
    spark, medium_data, tmp_path, forecast, early_forecasts
):
    deliveries = read_deliveries(spark, medium_data)
    innings = 2 if forecast is forecasts.chase_win_probability else 1
    is_held_out = "min(season) OVER (PARTITION BY match_id) = 2013"
    is_late = f"{is_held_out} AND innings_no = {innings} AND over_id > 10"
    perturbed = deliveries.withColumn(
        "runs_scored", expr(f"if({is_late}, 6, runs_scored)")
    )
    before, after = (
        collect_rows(forecast(df, str(tmp_path / "model")).selectExpr(*early_forecasts))
        for df in (deliveries, perturbed)
    )
    assert_rows(after, before)


def test_forecasts_handle_zero_or_one_training_match(spark, tmp_path):
    balls = [(1, 1, 4), (1, 11, 6), (2, 1, 2)]
    rows = records(
        "match_id season innings_no over_id runs_scored",
        *((season, season, *ball) for season in (2012, 2013) for ball in balls),
    )
    deliveries = frame(spark, BALL_BY_BALL, rows)
    path = str(tmp_path / "model")
    untrained = forecasts.chase_win_probability(deliveries, path, 2012)
    assert_rows(untrained, [(2012, 1, 9, 0, False, 0.5)])
    assert_rows(
        forecasts.innings_score_forecast(deliveries, path, 2012),
        [(2012, 4, 0, 10, 8.0)],
    )
    assert (
        0
        <= forecasts.chase_win_probability(deliveries, path).first().win_probability
        < 0.5
    )
    assert (
        forecasts.innings_score_forecast(deliveries, path).first().predicted_runs == 10
    )


def test_style_features_match_reference_sql_and_clusters_are_compact(
    spark, medium_data
):
    expected = fetch(
        medium_data,
        """SELECT striker, count(*), avg((runs_scored = 0)::INT), avg((runs_scored IN (4, 6))::INT),
                  avg(coalesce(player_out = striker, false)::INT)
           FROM ball_by_ball WHERE striker IS NOT NULL AND runs_scored IS NOT NULL
           GROUP BY striker HAVING count(*) >= 60""",
    )
    actual = collect_rows(models.batter_style_clusters(spark, medium_data))
    assert_rows([row[:-1] for row in actual], expected)
    features = np.array([row[2:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    points = features / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * len(points) * points.var(
        axis=0
    ).sum()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


@pytest.mark.parametrize(
    ("runs", "expected"), [([1, 1, 1], [0, 0, 0]), ([4, 1, 4], [1, 0, 1])]
)
def test_style_clustering_handles_fewer_distinct_points_than_clusters(
    spark, runs, expected
):
    deliveries = frame(
        spark, BALL_BY_BALL, records("striker runs_scored", *enumerate(runs))
    )
    actual = styles.cluster_batter_styles(deliveries, min_deliveries=1)
    assert_rows(actual.select("striker", "style_no"), enumerate(expected))


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    deliveries = [
        {"match_id": match, "innings_no": 1 + ball % 2, "over_id": 1, "ball_id": ball}
        | {"season": 2008, "runs_scored": (1, 0, 4, 1, 2, 0)[ball % 6]}
        | ({"extra_runs": 1, "wides": 1} if match == 7 or ball < 3 else {})
        for match in range(40)
        for ball in range(60)
    ]
    matches = records("match_id win_type", (8, "runs"), (9, "wickets"))
    league = build_league(spark, {BALL_BY_BALL: deliveries, MATCH_INFO: matches})
    ranked = anomalies.rank_anomalous_matches(league).collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, 41))
    assert [(row.match_id, row.main_signal) for row in ranked[:2]] == [
        (9, "result_contradicted"),
        (7, "extras"),
    ]


def test_every_match_is_ranked_once(spark, odd_data):
    ranked = models.unusual_matches(spark, odd_data).collect()
    match_ids_sql = (
        "SELECT DISTINCT match_id FROM ball_by_ball WHERE match_id IS NOT NULL"
    )
    assert_rows([(row.match_id,) for row in ranked], fetch(odd_data, match_ids_sql))
    scores = [row.anomaly_score for row in ranked]
    assert all(map(math.isfinite, scores))
    assert scores == sorted(scores, reverse=True)
