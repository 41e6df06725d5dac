"""Season pipeline: curate raw CSV files into five tables, then publish five reports from them.

Every job is idempotent and overwrites only the season partitions it was given. Where a job takes a
``source``, it is read instead of the lake's raw zone. All seasons of a table share one schema, so
``cleaning`` options that conflict with the schema of other stored seasons are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from scorebook.functions.text import all_not_null
from scorebook.league.cleaning import Cleaning
from scorebook.league.reports import (
    REPORTS,
    SEASON,
    VENUE_SCORES,
    Report,
    striker_totals,
)
from scorebook.operators.frames import union_with_label
from scorebook.plans.ledger import RunAttempt, CuratedFileLog
from scorebook.runtime import scratch
from scorebook.runtime.session import map_concurrently
from scorebook.schemas import BALL_BY_BALL, LEAGUE_TABLES, TableSpec
from scorebook.sources.lake import PRESENTATION, PROCESSED, Lake
from scorebook.sources.stored import StoredTable
from scorebook.tables import DEFAULT_SEASON, League, parse_season

CURATION = "curation"
REPORTING = "reporting"

# Column order for the union of the five reports: dimensions first, then measures.
_STACKED_COLUMNS = (
    "report",
    SEASON,
    "player_name",
    "venue_name",
    "match_id",
    "toss_winner",
    "toss_name",
    "match_winner",
    "match_outcome",
    "total_runs",
    "avg_runs_per_ball",
    "total_wickets",
    "avg_runs_in_wins",
    "innings_played",
    "average_score",
    "highest_score",
)


def run_season(
    lake: Lake,
    season: int | str = DEFAULT_SEASON,
    *,
    source: League | None = None,
    cleaning: Cleaning = Cleaning(),
    resume: bool = False,
    before_step: Callable[[str, str], None] | None = None,
) -> RunAttempt:
    """Curate a season, then publish its reports only if all curation steps succeed.

    With ``resume``, outputs completed by the season's latest run are skipped.
    ``before_step`` is called with the stage and name of each output before it is written; it can
    report progress, or raise to abort the run.
    """
    season = parse_season(season)
    source = source or lake.raw()
    _check_schema_compatibility(lake, cleaning, [season])
    attempt = RunAttempt.begin(lake, season, resume=resume)
    finished = attempt.finished()

    def run_stage(stage: str, writers: dict[str, Callable[[], object]]) -> None:
        def run_step(output: str) -> None:
            if before_step:
                before_step(stage, output)
            writers[output]()
            attempt.record(output)

        map_concurrently(
            lake.spark, run_step, [name for name in writers if name not in finished]
        )

    store = partial(store_curated, lake, source, season=season, cleaning=cleaning)
    run_stage(CURATION, {spec.name: partial(store, spec) for spec in LEAGUE_TABLES})
    with _report_inputs(lake, [season]) as inputs:
        publish = partial(store_report, lake, seasons=[season])
        run_stage(
            REPORTING,
            {
                report.name: partial(publish, inputs[report.name], report)
                for report in REPORTS
            },
        )
    return attempt


def curate_season(
    lake: Lake,
    season: int | str,
    source: League | None = None,
    cleaning: Cleaning = Cleaning(),
) -> None:
    """Curate all five tables for one season and write them to the processed zone."""
    season = parse_season(season)
    _check_schema_compatibility(lake, cleaning, [season])
    store = partial(
        store_curated, lake, source or lake.raw(), season=season, cleaning=cleaning
    )
    map_concurrently(lake.spark, store, LEAGUE_TABLES)


def curate_history(
    lake: Lake,
    source: League | None = None,
    specs: Sequence[TableSpec] = LEAGUE_TABLES,
    cleaning: Cleaning = Cleaning(),
) -> list[int]:
    """Curate every season in one pass over each table, and return the seasons found."""
    source = source or lake.raw()
    _check_schema_compatibility(lake, cleaning, [])

    def curate_table(spec: TableSpec) -> set[int | None]:
        if spec.season_column is None:
            _curate_full_table(lake, source, spec, cleaning)
            return set()
        cleaned = cleaning.apply(source, spec).filter(all_not_null(spec.season_column))
        written_seasons = lake.table(PROCESSED, cleaning.layout(spec)).replace_seasons(
            cleaned
        )
        input_files = source.table(spec).inputFiles()
        for season in written_seasons:
            CuratedFileLog(lake, spec).record_season(season, input_files)
        return written_seasons

    seasons_per_table = map_concurrently(lake.spark, curate_table, specs)
    seasons = set().union(*seasons_per_table)
    for spec, table_seasons in zip(specs, seasons_per_table, strict=True):
        if spec.season_column:
            lake.table(PROCESSED, cleaning.layout(spec)).clear_seasons(
                seasons - table_seasons
            )
    return sorted(seasons)


def publish_reports(lake: Lake, seasons: Iterable[int | str]) -> None:
    """Build all five reports for ``seasons`` and write them to the presentation zone."""
    seasons = [parse_season(season) for season in seasons]
    with _report_inputs(lake, seasons) as inputs:
        map_concurrently(
            lake.spark,
            lambda report: store_report(lake, inputs[report.name], report, seasons),
            REPORTS,
        )


def backfill(
    lake: Lake, source: League | None = None, cleaning: Cleaning = Cleaning()
) -> list[int]:
    """Curate and publish the whole history, and return its seasons."""
    seasons = curate_history(lake, source, cleaning=cleaning)
    publish_reports(lake, seasons)
    return seasons


def store_curated(
    lake: Lake,
    source: League,
    spec: TableSpec,
    season: int,
    cleaning: Cleaning = Cleaning(),
) -> StoredTable:
    """Clean a table and overwrite its ``season`` partition, or the full table if unpartitioned."""
    if spec.season_column is None:
        return _curate_full_table(lake, source, spec, cleaning)
    table = lake.table(PROCESSED, cleaning.layout(spec))
    table.replace_season(cleaning.apply(source.seasons([season]), spec), season)
    CuratedFileLog(lake, spec).record_season(season, source.table(spec).inputFiles())
    return table


def store_report(
    lake: Lake, league: League, report: Report, seasons: Sequence[int]
) -> StoredTable:
    """Build a report from a league prefiltered to ``seasons``, and overwrite those partitions."""
    table = lake.table(PRESENTATION, report.spec)
    if len(seasons) == 1:
        table.replace_season(report.build(league), *seasons)
    else:
        table.replace_seasons(report.build(league), seasons)
    return table


def union_reports(lake: Lake, seasons: Sequence[int] | None = None) -> DataFrame:
    """Union all stored reports, filling missing columns with nulls."""
    report_dfs = {
        report.name: lake.table(PRESENTATION, report.spec).read(seasons)
        for report in REPORTS
    }
    return union_with_label(report_dfs, "report").selectExpr(*_STACKED_COLUMNS)


def run_summary(attempt: RunAttempt) -> DataFrame:
    """Return each output of a completed run with its stage, attempt number and row count."""
    lake, finished = attempt.lake, attempt.finished()
    outputs = [(CURATION, lake.table(PROCESSED, spec)) for spec in LEAGUE_TABLES]
    outputs += [
        (REPORTING, lake.table(PRESENTATION, report.spec)) for report in REPORTS
    ]
    row_counts = {
        table.spec.name: table.read([attempt.season]).selectExpr(
            f"'{stage}' AS stage",
            f"{finished[table.spec.name]} AS attempt",
            "count(*) AS row_count",
        )
        for stage, table in outputs
    }
    return union_with_label(row_counts, "output_name")


def _curate_full_table(
    lake: Lake, source: League, spec: TableSpec, cleaning: Cleaning
) -> StoredTable:
    table = lake.table(PROCESSED, cleaning.layout(spec))
    table.replace(cleaning.apply(source, spec))
    CuratedFileLog(lake, spec).record("whole", source.table(spec).inputFiles())
    return table


def _check_schema_compatibility(
    lake: Lake, cleaning: Cleaning, replaced_seasons: Sequence[int]
) -> None:
    for spec in LEAGUE_TABLES:
        table = lake.table(PROCESSED, spec)
        retained_seasons = spec.season_column and table.seasons() - set(
            replaced_seasons
        )
        if retained_seasons and table.as_stored().spec != cleaning.layout(spec):
            raise ValueError(
                f"{table.path} holds seasons that were stored with other cleaning"
            )


@contextmanager
def _report_inputs(lake: Lake, seasons: Sequence[int]) -> Iterator[dict[str, League]]:
    """Yield the processed tables by report name, caching the striker totals three reports share.

    No cleaning step changes a column that a report reads, so the declared schemas are safe to use.
    """
    league = League(lambda spec: lake.table(PROCESSED, spec).read(seasons))
    with scratch.cached(striker_totals(league.deliveries)) as totals:
        inputs = {report.name: league for report in REPORTS}
        # The venue report only sums runs per match, so it can reuse the cached striker totals.
        runs = totals.selectExpr(
            f"{SEASON} AS season", "match_id", "runs AS runs_scored"
        )
        inputs[VENUE_SCORES.name] = league.with_table(BALL_BY_BALL, runs)
        yield inputs
