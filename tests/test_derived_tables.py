import math
from collections import Counter

from scorebook.league.corrections import (
    BATTING_TOTALS,
    batting_totals,
    filter_incomplete_keys,
)
from scorebook.league.sampling import sample_matches
from scorebook.plans import amendments
from scorebook.queries import derived_tables
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER_MATCH
from scorebook.sources.dataset import read_corrections, read_deliveries, read_table
from scorebook.sources.lake import PRESENTATION, PROCESSED, QUALITY, SAMPLE
from tests.builders import frame, records
from tests.compare import assert_rows, fetch, collect_rows


def test_merge_and_refresh_are_idempotent(spark, lake, odd_data):
    deliveries = read_deliveries(spark, odd_data)
    corrections = read_corrections(spark, odd_data)
    merged = collect_rows(derived_tables.merge_corrections(spark, odd_data, lake.root))
    table = lake.table(PROCESSED, derived_tables.AMENDED_DELIVERIES)
    amendments.merge_corrections(lake, table, corrections)
    assert_rows(table.read(), merged)
    quarantined = spark.read.parquet(lake.path(QUALITY, "unaddressed_corrections"))
    assert quarantined.count() == filter_incomplete_keys(corrections).count() > 0

    changed = derived_tables.refresh_after_corrections(spark, odd_data, lake.root)
    assert changed.count() > 0
    assert_rows(amendments.refresh_batting_totals(lake, deliveries, corrections), [])
    assert_rows(
        lake.table(PRESENTATION, BATTING_TOTALS).read(), batting_totals(table.read())
    )


def test_samples_ten_percent_of_matches_per_season_with_all_related_rows(
    spark, lake, odd_data
):
    sample = derived_tables.sample_matches(spark, odd_data, lake.root).collect()
    seasons_sql = """SELECT match_id, min(season_year) FROM match_info
                WHERE match_id IS NOT NULL GROUP BY match_id"""
    season_by_match = dict(fetch(odd_data, seasons_sql))
    assert all(match.season_year == season_by_match[match.match_id] for match in sample)
    assert_rows(
        [(match.season_year, match.pick_no) for match in sample],
        [
            (season, i + 1)
            for season, match_count in Counter(season_by_match.values()).items()
            for i in range(math.ceil(match_count / 10))
        ],
    )
    row_counts = {}
    for spec in (MATCH_INFO, PLAYER_MATCH, BALL_BY_BALL):
        df = read_table(spark, odd_data, spec)
        expected = df.filter(
            df.match_id.isin([match.match_id for match in sample])
        ).collect()
        assert_rows(spark.read.parquet(lake.path(SAMPLE, spec.name)), expected)
        row_counts[spec] = Counter(row.match_id for row in expected)
    for match in sample:
        assert match.deliveries == row_counts[BALL_BY_BALL][match.match_id]
        assert match.appearances == row_counts[PLAYER_MATCH][match.match_id]


def test_sampling_is_uniform_and_independent_of_row_order(spark, as_if_huge):
    rows = records(
        "match_id season_year", *enumerate([2008, 2008, None] * 2001), (None, 2008)
    )
    sample = collect_rows(sample_matches(frame(spark, MATCH_INFO, rows)))
    assert Counter(season for season, *_ in sample) == {2008: 401, None: 201}
    assert len({match_id for *_, match_id in sample}) == len(sample)
    assert 0.42 < sum(match_id < 3000 for *_, match_id in sample) / len(sample) < 0.58
    assert_rows(sample_matches(frame(spark, MATCH_INFO, rows[::-1] * 2)), sample)
