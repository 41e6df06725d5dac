from pathlib import Path

import pytest

from scorebook.cli import main
from scorebook.league.reports import TOP_SCORERS
from scorebook.queries.catalog import all_queries
from scorebook.schemas import BALL_BY_BALL, TEAM
from scorebook.sources.lake import PRESENTATION, PROCESSED, QUALITY
from scorebook.streaming.ingest import ROWS_WITHOUT_SEASON
from tests.builders import write_dataset, write_raw_zone
from tests.compare import assert_rows
from tests.golden_season import REPORTS_OF_2008, TABLES


@pytest.mark.parametrize(
    "commands", ["run-season", "curate publish", "backfill", "load"]
)
def test_pipeline_commands_build_reports_from_raw_files(lake, commands):
    write_raw_zone(lake, TABLES)
    for command in commands.split():
        main([command, "--root", lake.root])
    report = lake.table(PRESENTATION, TOP_SCORERS.spec).read([2008])
    assert_rows(report, REPORTS_OF_2008["top_scorers"])


def test_profile_and_audit_write_quality_tables(spark, lake):
    write_raw_zone(lake, TABLES)
    main(["profile", "--root", lake.root])
    main(["audit", "--root", lake.root])
    assert spark.read.parquet(lake.path(QUALITY, "profiles")).count() == 97
    assert spark.read.parquet(lake.path(QUALITY, "line_quarantine")).count() == 0
    headers = spark.read.parquet(lake.path(QUALITY, "header_check"))
    assert_rows(
        headers.select("file_kind", "status", "data_lines"),
        [(spec.file_kind, "ok", len(rows)) for spec, rows in TABLES.items()],
    )


def test_check_supports_lake_curated_with_cleaning_options(lake):
    write_raw_zone(
        lake, TABLES | {TEAM: [*TABLES[TEAM], {"team_id": 2, "team_name": "n/a"}]}
    )
    main(["curate", "--root", lake.root, "--typed-dates", "--drop-unused"])
    main(["check", "--root", lake.root])
    checks = lake.read(QUALITY, "checks")
    domains = lake.read(QUALITY, "column_domains")
    assert checks.count() == 81
    expected = (
        "team",
        "team_name",
        1,
        3,
        3,
        3,
        2,
        "No Duplicates Found",
        "Duplicates Found",
    )
    assert_rows(checks.filter("column_name = 'team_name'"), [expected])
    assert_rows(
        domains.filter("column_name = 'team_id'").select("cell_value"), [("1",), ("2",)]
    )


def test_ingest_processes_each_file_once(lake):
    raw_dir = Path(lake.raw_path(BALL_BY_BALL))
    raw_dir.mkdir(parents=True)
    for match_id, season in enumerate(["2008", "2009", "NULL"]):
        cells = {"match_id": str(match_id), "match_date": "4/5/2011", "season": season}
        line = ",".join(cells.get(name, "") for name in BALL_BY_BALL.names)
        (raw_dir / f"{match_id}.csv").write_text(f"header\n{line}\n")
        main(["ingest", "--root", lake.root])
    stored = (
        lake.table(PROCESSED, BALL_BY_BALL)
        .read()
        .select("match_id", "match_date", "season")
    )
    assert_rows(stored, [(0, "05-04-2011", 2008), (1, "05-04-2011", 2009)])
    assert_rows(
        lake.table(QUALITY, ROWS_WITHOUT_SEASON).read().select("match_id"), [(2,)]
    )


def test_runs_query_by_name(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", TABLES)
    output_dir = str(tmp_path / "out")
    main(["query", "venue_scores", "--data", data_dir, "--out", output_dir])
    assert_rows(spark.read.parquet(output_dir), REPORTS_OF_2008["venue_scores"])


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())


def test_invalid_season_raises_usage_error(tmp_path):
    with pytest.raises(SystemExit):
        main(["run-season", "--root", str(tmp_path), "--season", "last"])
