"""Tests for incremental file ingestion through batch loads, streaming and season runs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.league.reports import TOP_SCORERS
from scorebook.plans import arrivals
from scorebook.plans import season as jobs
from scorebook.schemas import (
    BALL_BY_BALL,
    LEAGUE_TABLES,
    MATCH_INFO,
    PLAYER,
    PLAYER_MATCH,
    TEAM,
)
from scorebook.sources.lake import PRESENTATION
from scorebook.sources.stored import StoredTable
from scorebook.streaming import feeds, ingest
from tests.builders import write_csv
from tests.compare import assert_rows
from tests.golden_season import REPORTS_OF_2008, TABLES
from tests.test_work_done import metered

SIX_BY_ASH_IN_2009 = TABLES[BALL_BY_BALL][-1]


def write_raw_file(lake, spec, name, rows):
    write_csv(Path(lake.raw_path(spec), f"{name}.csv"), spec, rows)


def assert_scorers(lake, runs_in_2009):
    report = lake.table(PRESENTATION, TOP_SCORERS.spec).read()
    assert_rows(report, [*REPORTS_OF_2008["top_scorers"], ("Ash", 2009, runs_in_2009)])


def stop_after_appending_deliveries(table, rows, load, append=StoredTable.append):
    append(table, rows, load)
    if table.spec == BALL_BY_BALL:
        raise RuntimeError("stopped on purpose")


@pytest.fixture
def lake(lake):
    for spec in LEAGUE_TABLES:
        write_raw_file(lake, spec, "first of 100% é", TABLES[spec])
    return lake


@pytest.fixture
def without_reports(monkeypatch):
    monkeypatch.setattr(arrivals, "publish_reports", lambda lake, seasons: None)


def test_incremental_load_is_idempotent_and_republishes_only_affected_seasons(
    lake, monkeypatch
):
    assert arrivals.load_new_files(lake) == [2008, 2009]
    initial_paths = set(Path(lake.root).rglob("*"))
    assert arrivals.load_new_files(lake) == []
    assert set(Path(lake.root).rglob("*")) == initial_paths

    write_raw_file(lake, BALL_BY_BALL, "second", [SIX_BY_ASH_IN_2009])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StoredTable, "append", stop_after_appending_deliveries)
        arrivals.load_new_files(lake)
    write_raw_file(lake, TEAM, "second", TABLES[TEAM])
    assert arrivals.load_new_files(lake) == [2009]
    assert_scorers(lake, 12)
    assert all(
        path.exists() for path in initial_paths if path.parent.name.endswith("=2008")
    )

    write_raw_file(lake, PLAYER, "second", [{"player_id": 2, "player_name": "Bo"}])
    assert arrivals.load_new_files(lake) == [2008]


def test_streaming_ingestion_is_exactly_once_across_season_loads(lake, monkeypatch):
    def run_stream():
        feeds.run_available_now(lake.spark, ingest.ingest_delivery_files(lake))

    jobs.backfill(lake)
    write_raw_file(lake, BALL_BY_BALL, "second", [SIX_BY_ASH_IN_2009])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", stop_after_appending_deliveries)
        run_stream()
    run_stream()
    jobs.publish_reports(lake, [2008, 2009])
    assert_scorers(lake, 12)

    write_raw_file(lake, BALL_BY_BALL, "third", [SIX_BY_ASH_IN_2009, {"season": 2010}])
    jobs.run_season(lake, 2009)
    assert_scorers(lake, 18)
    run_stream()
    assert arrivals.load_new_files(lake) == []
    season_counts = lake.processed().deliveries.groupBy("season").count()
    assert_rows(season_counts, [(2008, 9), (2009, 3), (2010, 1)])


def test_load_scans_only_new_rows_once_before_reporting(lake, without_reports):
    arrivals.load_new_files(lake)
    write_raw_file(lake, BALL_BY_BALL, "second", [SIX_BY_ASH_IN_2009] * 100)
    with metered(lake.spark) as metrics:
        assert arrivals.load_new_files(lake) == [2009]
    assert metrics["read"] == 100


def test_only_stored_rows_and_players_with_appearances_affect_seasons(
    lake, without_reports
):
    arrivals.load_new_files(lake)
    write_raw_file(lake, MATCH_INFO, "second", [])
    write_raw_file(
        lake, BALL_BY_BALL, "second", [{"match_id": 10}, {"season": -1}, {"season": -1}]
    )
    write_raw_file(
        lake, PLAYER_MATCH, "second", [{"player_match_sk": -1, "season_year": 2009}]
    )
    write_raw_file(lake, PLAYER, "second", [{"player_name": "Bo"}, {"player_id": 99}])
    assert arrivals.load_new_files(lake) == [-1]

    write_raw_file(lake, MATCH_INFO, "third", [{"season_year": 0}])
    write_raw_file(lake, PLAYER, "third", [{"player_id": 2}, {"player_id": 2}])
    assert arrivals.load_new_files(lake) == [0, 2008]
    season_counts = lake.processed().deliveries.groupBy("season").count()
    assert_rows(season_counts, [(-1, 2), (2008, 9), (2009, 1)])


def test_resumed_load_skips_rows_already_curated_by_season_run(
    lake, monkeypatch, without_reports
):
    def failing_append(table, rows, load):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StoredTable, "append", failing_append)
        arrivals.load_new_files(lake)
    jobs.curate_season(lake, 2008)
    assert arrivals.load_new_files(lake) == [2009]
    for spec in (TEAM, PLAYER, MATCH_INFO, BALL_BY_BALL):
        assert lake.processed().table(spec).count() == len(TABLES[spec])
