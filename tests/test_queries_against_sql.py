"""Check that every query with a SQL equivalent returns the same columns and rows as that SQL."""

from functools import partial

import pytest

from scorebook.queries.catalog import all_queries, sql_statement
from scorebook.runtime.session import map_concurrently
from tests.compare import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]
DESCRIBE_EMPTY_TABLES = {"profile_report", "approx_frequent_values"}

# These queries choose between broadcast and salted joins, or split their groups into blocks.
SIZE_DEPENDENT = [
    "appearance_conflicts",
    "backfill_seasons",
    "batting_form",
    "bowling_by_phase",
    "csv_string_scan",
    "delivery_fact",
    "merge_corrections",
    "partnerships",
    "player_identity_clusters",
    "player_team_history",
    "refresh_after_corrections",
    "repair_deliveries",
    "resolve_team_ids",
    "result_audit",
    "run_season",
    "style_matchups",
]


def check(spark, name, data_dir):
    query = QUERIES[name]
    try:
        assert_matches_sql(query(spark, data_dir), sql_statement(query), data_dir)
    except Exception as exc:
        exc.add_note(f"on the data set in {data_dir}")
        raise


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_typical_edge_and_empty_data(
    spark, small_data, odd_data, empty_data, name
):
    map_concurrently(
        spark, partial(check, spark, name), [small_data, odd_data, empty_data]
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, odd_data, as_if_huge, name
):
    check(spark, name, odd_data)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(WITH_SQL) - DESCRIBE_EMPTY_TABLES)
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
