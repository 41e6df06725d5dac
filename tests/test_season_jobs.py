from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import expr

from scorebook.league.cleaning import Cleaning
from scorebook.league.reports import REPORTS, TOP_SCORERS
from scorebook.plans import extracts
from scorebook.plans import season as jobs
from scorebook.schemas import BALL_BY_BALL, LEAGUE_TABLES, PLAYER
from scorebook.sources.lake import PRESENTATION, PROCESSED, Lake
from tests.builders import data_files, frame, build_league, write_raw_zone
from tests.compare import assert_rows, collect_rows
from tests.golden_season import REPORTS_OF_2008, TABLES


class SimulatedFailure(Exception):
    pass


def make_failure_hook(*failing_outputs):
    def before_step(stage, output):
        if output in failing_outputs:
            raise SimulatedFailure

    return before_step


def assert_reports_of_2008(lake):
    for report in REPORTS:
        stored_df = lake.table(PRESENTATION, report.spec).read([2008])
        assert_rows(stored_df, REPORTS_OF_2008[report.name])


@pytest.fixture
def lake(lake):
    write_raw_zone(lake, TABLES)
    return lake


def test_season_runs_are_idempotent_and_match_backfill(spark, lake, tmp_path):
    jobs.run_season(lake, 2008)
    jobs.run_season(lake, "2009")
    files_2009 = {
        file for file in data_files(lake.root) if file.parent.name.endswith("=2009")
    }
    assert jobs.run_season(lake, 2008).run == 2
    assert files_2009 <= data_files(lake.root)
    assert_reports_of_2008(lake)

    backfill_lake = Lake(spark, str(tmp_path / "other"), "orc")
    for _ in range(2):
        assert jobs.backfill(backfill_lake, lake.raw()) == [2008, 2009]
        assert_rows(jobs.union_reports(backfill_lake), jobs.union_reports(lake))


def test_backfill_clears_season_removed_from_one_source_table(spark, lake):
    jobs.backfill(lake)
    deliveries = [row for row in TABLES[BALL_BY_BALL] if row["season"] == 2008]
    jobs.backfill(lake, build_league(spark, TABLES | {BALL_BY_BALL: deliveries}))
    assert collect_rows(jobs.union_reports(lake, [2009]).select("report")) == [
        ("toss_impact",)
    ]


@pytest.mark.parametrize(
    "season", ["20x8", "2008.0", 2008.5, "", " 2008", None, True, 2**31]
)
def test_invalid_season_is_rejected_before_any_write(lake, season):
    with pytest.raises(ValueError, match="whole number"):
        jobs.run_season(lake, season)
    assert [zone.name for zone in Path(lake.root).iterdir()] == ["raw"]


def test_empty_season_writes_empty_but_readable_reports(spark, lake):
    jobs.run_season(lake, 1999)
    for report in REPORTS:
        assert spark.read.parquet(lake.path(PRESENTATION, report.name)).count() == 0


def test_no_report_is_written_until_all_curation_has_succeeded(lake):
    Path(lake.raw_path(PLAYER)).unlink()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.run_season(lake, 2008)
    assert not Path(lake.root, PRESENTATION).exists()

    write_raw_zone(lake, TABLES)
    finished = jobs.run_season(lake, 2008, resume=True).finished()
    assert {name for name, attempt in finished.items() if attempt == 2} == {
        "player",
        *REPORTS_OF_2008,
    }
    assert_reports_of_2008(lake)


def test_resume_skips_finished_outputs_and_rewrites_partial_outputs(spark, lake):
    with pytest.raises(SimulatedFailure):
        jobs.run_season(lake, 2008, before_step=make_failure_hook("top_scorers"))
    curated_files = data_files(f"{lake.root}/{PROCESSED}")
    partial_df = frame(
        spark, TOP_SCORERS.spec, [{"player_name": "Ash", "season_year": 2008}]
    )
    lake.table(PRESENTATION, TOP_SCORERS.spec).replace(partial_df)

    finished = jobs.run_season(Lake(spark, lake.root), 2008, resume=True).finished()
    assert [name for name, attempt in finished.items() if attempt == 2] == [
        "top_scorers"
    ]
    assert data_files(f"{lake.root}/{PROCESSED}") == curated_files
    assert_reports_of_2008(lake)


def test_resume_ignores_steps_finished_by_earlier_run(lake):
    jobs.run_season(lake, 2008, resume=True)
    write_raw_zone(lake, TABLES | {BALL_BY_BALL: TABLES[BALL_BY_BALL][:1]})
    with pytest.raises(SimulatedFailure):
        jobs.run_season(lake, 2008, before_step=make_failure_hook(*REPORTS_OF_2008))
    jobs.run_season(lake, 2008, resume=True)
    assert_rows(lake.table(PRESENTATION, TOP_SCORERS.spec).read(), [("Ash", 2008, 4)])


def test_resume_is_unaffected_by_failed_player_write_in_another_season(lake):
    with pytest.raises(SimulatedFailure):
        jobs.run_season(lake, 2008, before_step=make_failure_hook(*REPORTS_OF_2008))
    failing_df = lake.raw().players.withColumn(
        "player_sk", expr("1 div (player_id - 5)")
    )
    with pytest.raises(PySparkException):
        jobs.run_season(lake, 2009, source=lake.raw().with_table(PLAYER, failing_df))
    jobs.run_season(lake, 2008, resume=True)
    assert_reports_of_2008(lake)


@pytest.mark.parametrize(
    "step", ["null_placeholders", "team_ids", "drop_unused", "typed_dates"]
)
def test_cleaning_steps_are_independent_and_leave_reports_unchanged(lake, step):
    players = [
        row | {"bowling_skill": "N/A", "dob": "1/2/1990"} for row in TABLES[PLAYER]
    ]
    deliveries = [row | {"team_batting": "Blues"} for row in TABLES[BALL_BY_BALL]]
    write_raw_zone(lake, TABLES | {PLAYER: players, BALL_BY_BALL: deliveries})
    jobs.run_season(lake, 2008, cleaning=Cleaning(**{step: True}))
    assert_reports_of_2008(lake)
    player = lake.processed().players.first()
    delivery = lake.processed().deliveries.first()
    assert player.bowling_skill == (None if step == "null_placeholders" else "N/A")
    assert delivery.team_batting == (2 if step == "team_ids" else "Blues")
    assert len(delivery) == (38 if step == "drop_unused" else 48)
    assert player.dob == (date(1990, 1, 2) if step == "typed_dates" else "02-01-1990")


def test_schema_mismatch_between_seasons_is_rejected(lake):
    jobs.curate_season(lake, 2008)
    jobs.curate_season(lake, 2008, cleaning=Cleaning(typed_dates=True))
    files_before = data_files(lake.root)
    with pytest.raises(ValueError, match="other cleaning"):
        jobs.run_season(lake, 2009)
    with pytest.raises(ValueError, match="match_date"):
        lake.table(PROCESSED, BALL_BY_BALL).append(lake.raw().deliveries, "late")
    assert data_files(lake.root) == files_before


def test_snapshot_copies_raw_rows_without_writing_to_processed_zone(spark, lake):
    extracts.snapshot_raw_zone(lake)
    snapshot = extracts.snapshot_raw_zone(lake)
    for spec in LEAGUE_TABLES:
        assert_rows(snapshot[spec.name], frame(spark, spec, TABLES[spec]))
    assert not Path(lake.root, PROCESSED).exists()
