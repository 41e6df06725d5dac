"""Incremental ingestion: curate new raw files and republish the affected reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from scorebook.functions.text import all_not_null
from scorebook.league.cleaning import curate
from scorebook.league.reports import SEASON
from scorebook.operators.joins import lookup_join
from scorebook.plans.ledger import CuratedFileLog
from scorebook.plans.season import publish_reports
from scorebook.runtime import filesystem
from scorebook.runtime.session import map_concurrently
from scorebook.schemas import LEAGUE_TABLES, PLAYER, PLAYER_MATCH, TableSpec
from scorebook.sources import csv_files
from scorebook.sources.lake import PROCESSED, RUNS, Lake


@dataclass(frozen=True)
class _AppendResult:
    """Rows and seasons a load appended to a table. Each use of ``rows`` reparses the raw files."""

    rows: DataFrame
    seasons: set[int]


def load_new_files(lake: Lake) -> list[int]:
    """Ingest raw files that no job has curated yet and return the republished seasons.

    Each load records its file manifest first. If it is interrupted, the next call resumes with
    exactly those files before listing new ones, so no data is lost or duplicated. Files must land
    atomically and be immutable. With no new files, only a new lake's empty tables are written.
    """
    load_count = len(filesystem.glob(lake.spark, _marker_path(lake, "*", "begun")))
    republished: set[int] = set()
    if load_count and not filesystem.exists(
        lake.spark, _marker_path(lake, f"load-{load_count}", "finished")
    ):
        republished |= _complete_load(lake, f"load-{load_count}", just_listed=False)

    load = f"load-{load_count + 1}"
    new_files = {
        spec: CuratedFileLog(lake, spec).waiting_for(load) for spec in LEAGUE_TABLES
    }
    if any(new_files.values()) or not load_count:
        for spec, files in new_files.items():
            CuratedFileLog(lake, spec).record(load, files)
        filesystem.touch(lake.spark, _marker_path(lake, load, "begun"))
        republished |= _complete_load(lake, load, just_listed=True)
    return sorted(republished)


def _complete_load(lake: Lake, load: str, *, just_listed: bool) -> set[int]:
    append = partial(_append_new_files, lake, load, just_listed=just_listed)
    results = map_concurrently(lake.spark, append, LEAGUE_TABLES)
    seasons = _affected_seasons(
        lake, load, dict(zip(LEAGUE_TABLES, results, strict=True))
    )
    publish_reports(lake, seasons)
    filesystem.touch(lake.spark, _marker_path(lake, load, "finished"))
    return seasons


def _append_new_files(
    lake: Lake, load: str, spec: TableSpec, *, just_listed: bool
) -> _AppendResult:
    file_log = CuratedFileLog(lake, spec)
    rows = csv_files.read_typed(lake.spark, file_log.paths(load), spec, with_file=True)
    rows = curate(file_log.not_yet_stored(rows, load, just_listed=just_listed), spec)
    if spec.season_column:
        rows = rows.filter(all_not_null(spec.season_column))
    seasons = lake.table(PROCESSED, spec).append(rows, load)
    if seasons is None and spec.season_column:
        # An interrupted attempt already wrote these rows, so get their seasons from the raw files.
        seasons = _collect_seasons(rows, spec.season_column)
    return _AppendResult(rows, seasons or set())


def _affected_seasons(
    lake: Lake, load: str, results: dict[TableSpec, _AppendResult]
) -> set[int]:
    """Return the seasons that have new rows or in which a newly loaded player appears."""
    seasons = {season for result in results.values() for season in result.seasons}
    other_seasons = lake.table(PROCESSED, PLAYER_MATCH).seasons() - seasons
    if other_seasons and CuratedFileLog(lake, PLAYER).paths(load):
        appearances = (
            lake.processed(other_seasons)
            .appearances.select(SEASON, "player_id")
            .distinct()
        )
        new_players = results[PLAYER].rows.select("player_id").distinct()
        seasons |= _collect_seasons(
            lookup_join(appearances, new_players, how="left_semi"), SEASON
        )
    return seasons


def _collect_seasons(rows: DataFrame, column: str) -> set[int]:
    return {season for (season,) in rows.select(column).dropna().distinct().collect()}


def _marker_path(lake: Lake, load: str, state: str) -> str:
    return lake.path(RUNS, f"loads/{load}.{state}")
