"""Check the physical plan properties that determine job cost at scale."""

import re

import pytest

from scorebook.league import reports
from scorebook.operators import cells, profiling
from scorebook.plans.season import curate_history
from scorebook.queries import analytics, profiles
from scorebook.sources.dataset import read_deliveries, read_league
from tests.compare import executed_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_delivery_scans(plan):
    return re.findall(r"FileScan .*ball_by_ball.*", plan)


def test_reports_scan_once_with_partition_and_column_pruning(spark, lake, small_data):
    curate_history(lake, read_league(spark, small_data))
    for report in (
        reports.TOP_SCORERS,
        reports.POWERPLAY_ECONOMY,
        reports.VENUE_SCORES,
    ):
        (scan,) = find_delivery_scans(
            executed_plan(report.build(lake.processed([2008])))
        )
        assert re.search(r"PartitionFilters: \[[^]]*season#\d+ = 2008", scan)
        assert scan.partition("ReadSchema")[2].count(",") < 5
        assert ("LessThanOrEqual(over_id,6)" in scan) == (
            report is reports.POWERPLAY_ECONOMY
        )


@pytest.mark.parametrize(
    "query",
    [
        profiles.frequent_values,
        profiles.column_domains,
        profiles.column_alerts,
        profiles.table_overview,
        profiles.null_audit,
        profiles.season_drift,
        profiles.approx_frequent_values,
        analytics.batting_scorecards,
        analytics.season_batting_leaders,
        analytics.season_standings,
    ],
)
def test_scans_deliveries_once_without_python_udfs_or_cross_joins(
    spark, small_data, query
):
    plan = executed_plan(query(spark, small_data))
    assert len(find_delivery_scans(plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_column_profile_uses_two_shuffles_regardless_of_column_count(spark, small_data):
    counts = cells.cell_counts({"deliveries": read_deliveries(spark, small_data)})
    assert executed_plan(profiling.column_profile(counts)).count("+- Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        profiles.frequent_values,
        profiles.column_domains,
        analytics.season_batting_leaders,
        analytics.batter_bowler_matchups,
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(query(spark, small_data))
    )
