"""Check that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scorebook.operators import sketches
from scorebook.queries import analytics, profiles
from scorebook.schemas import BALL_BY_BALL
from scorebook.sources.dataset import table_path
from tests.builders import records, write_dataset


@pytest.fixture(params=["odd_data", "medium_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def columns(data_dir):
    return pq.read_table(table_path(data_dir, BALL_BY_BALL)).to_pydict()


def assert_heavy_values(actual, values):
    non_null = [value for value in values if value is not None]
    exact = Counter(
        value if isinstance(value, str) else str(value).lower() for value in non_null
    )
    heavy_hitters = {
        value for value, count in exact.items() if count > 0.02 * len(values)
    }
    assert actual.row_count == len(values)
    assert len(set(actual.heavy_values)) == len(actual.heavy_values)
    assert heavy_hitters <= set(actual.heavy_values)
    for value, estimate in zip(actual.heavy_values, actual.approx_counts, strict=True):
        assert exact[value] >= 0.01 * len(values)
        assert abs(estimate - exact[value]) <= 0.005 * len(values)


def test_cardinality_estimates_are_within_error_bounds(spark, data_dir, columns):
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    seasons = set(columns["season"])
    assert len(estimates) == len(columns) * (len(seasons) + 1 if seasons else 0)
    for row in estimates:
        cells = zip(columns[row.column_name], columns["season"], strict=True)
        scope = seasons if row.all_seasons else {row.season}
        non_null = [
            cell for cell, season in cells if season in scope and cell is not None
        ]
        assert row.filled_count == len(non_null)
        assert row.approx_distinct == pytest.approx(len(set(non_null)), rel=0.05)


def test_new_season_sketches_merge_with_stored_sketches(spark, lake, tmp_path):
    for season, strikers in {2008: [1, 2], 2009: [2, 3]}.items():
        rows = records("season striker", *((season, striker) for striker in strikers))
        data_dir = write_dataset(tmp_path / str(season), {BALL_BY_BALL: rows})
        estimates = profiles.approx_column_cardinality(spark, data_dir, lake.root)
    overall = estimates.filter("all_seasons AND column_name = 'striker'").first()
    assert (overall.filled_count, overall.approx_distinct) == (4, 3)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, columns):
    actual = profiles.approx_frequent_values(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(columns)
    for row in actual:
        assert_heavy_values(row, columns[row.column_name])


def test_detects_heavy_hitters_spread_unevenly_across_partitions(spark):
    value = """CASE WHEN id < 2100 THEN -1 WHEN id > 99100 THEN -2
                    WHEN id % 45 = 0 THEN -3 ELSE id END"""
    df = spark.range(100_000, numPartitions=16).selectExpr(f"{value} AS value")
    actual = sketches.heavy_values(df).first()
    assert actual.heavy_values == ["-3", "-1"]
    assert_heavy_values(actual, df.toArrow()["value"].to_pylist())


def test_score_quantiles_are_within_rank_error_bounds(spark, data_dir, columns):
    scores = defaultdict(Counter)
    column_names = ("season", "innings_no", "match_id", "striker", "runs_scored")
    for *innings_key, runs in zip(
        *(columns[name] for name in column_names), strict=True
    ):
        if None not in innings_key:
            scores[tuple(innings_key[:2])][tuple(innings_key[2:])] += runs or 0
    actual = analytics.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == len(scores)
    for row in actual:
        exact = list(scores[row.season, row.innings_no].values())
        assert row.score_count == len(exact)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in exact
            assert (
                sum(score < estimate for score in exact)
                <= (quantile + 0.005) * len(exact) + 1
            )
            assert (
                sum(score <= estimate for score in exact)
                >= (quantile - 0.005) * len(exact) - 1
            )
