import pytest

from scorebook.league import reports
from scorebook.queries import reports as report_queries
from scorebook.schemas import MATCH_INFO, PLAYER, PLAYER_MATCH
from tests.builders import build_league, write_dataset
from tests.compare import assert_rows, collect_rows
from tests.golden_season import REPORTS_OF_2008, TABLES


@pytest.fixture(scope="module")
def league(spark):
    return build_league(spark, TABLES).seasons([2008])


@pytest.mark.parametrize("name", REPORTS_OF_2008)
def test_reports_match_golden_rows_in_order(spark, tmp_path, name):
    report = getattr(report_queries, name)(spark, write_dataset(tmp_path, TABLES))
    assert collect_rows(report) == REPORTS_OF_2008[name]


def test_top_scorers_filters_by_season_parameter(spark, tmp_path):
    report = report_queries.top_scorers(
        spark, write_dataset(tmp_path, TABLES), season="2009"
    )
    assert collect_rows(report) == [("Ash", 2009, 6)]


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_reports_match_declared_schema(league, report):
    assert report.build(league).dtypes == list(report.columns.items())


def test_top_scorers_by_id_separates_players_with_same_name(league):
    assert_rows(
        reports.top_scorers(league, by_id=True),
        [
            (1, "Ash", 2008, 7),
            (5, "Ash", 2008, 2),
            (2, "Bo", 2008, 8),
            (3, "Cy", 2008, 1),
        ],
    )


def test_powerplay_economy_applies_options(league):
    report = reports.powerplay_economy(
        league, last_over=7, min_deliveries=4, with_wickets_taken=True
    )
    assert_rows(report, [("Cy", 3.0, 4, 2008, 1)])


def test_runs_in_wins_can_include_innings_batted(league):
    report = reports.runs_in_wins(league, with_innings_batted=True)
    assert_rows(report, [("Ash", 2.0, 4, 2008, 2), ("Bo", 6.0, 1, 2008, 1)])


def test_duplicate_join_keys_multiply_totals_without_row_explosion(spark):
    copies = 2000
    duplicated_tables = {
        spec: TABLES[spec] * copies for spec in (PLAYER, MATCH_INFO, PLAYER_MATCH)
    }
    league = build_league(spark, TABLES | duplicated_tables).seasons([2008])
    assert_rows(
        reports.top_scorers(league),
        [
            (name, year, runs * copies**3)
            for name, year, runs in REPORTS_OF_2008["top_scorers"]
        ],
    )
