"""End-to-end season pipelines: curation, publication, backfill and recovery."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scorebook.functions.scoring import bat_runs
from scorebook.league.cleaning import Cleaning
from scorebook.league.reports import REPORT_INPUTS, REPORTS
from scorebook.operators.cells import COLUMN_KEY, schema_summary
from scorebook.operators.frames import union_all
from scorebook.operators.joins import lookup_join
from scorebook.operators.profiling import column_summary
from scorebook.plans import season as jobs
from scorebook.plans.arrivals import load_new_files
from scorebook.runtime import scratch
from scorebook.schemas import BALL_BY_BALL
from scorebook.sources import line_archive
from scorebook.sources.dataset import read_league, read_lines
from scorebook.sources.lake import PRESENTATION, PROCESSED, Lake
from scorebook.tables import DEFAULT_SEASON, parse_season


class RunStopped(Exception):
    """Raised to simulate a failure during a run."""


def run_season(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Load one season's raw CSV files into curated tables and publish its five reports."""
    season = parse_season(season)
    with line_archive.landing_zone(Lake.open(spark, root)) as lake:
        line_archive.unpack_to_raw_zone(read_lines(spark, data_dir), lake)
        jobs.run_season(lake, season)
    return jobs.union_reports(lake, [season])


def run_season_with_cleaning(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Run a season with all cleaning options enabled and profile every stored column."""
    season = parse_season(season)
    cleaning = Cleaning(
        null_placeholders=True, team_ids=True, drop_unused=True, typed_dates=True
    )
    with line_archive.landing_zone(Lake.open(spark, root)) as lake:
        line_archive.unpack_to_raw_zone(read_lines(spark, data_dir), lake)
        jobs.run_season(lake, season, cleaning=cleaning)
    tables = lake.processed([season]).named()
    for report in REPORTS:
        tables[report.name] = (
            lake.table(PRESENTATION, report.spec).as_stored().read([season])
        )
    # Floating-point means depend on summation order, so omit distinct count and max for doubles.
    return (
        column_summary(tables)
        .join(schema_summary(tables), COLUMN_KEY)
        .selectExpr(
            *COLUMN_KEY,
            "data_type",
            "row_count",
            "filled_count",
            "if(data_type = 'double', NULL, distinct_count) AS distinct_count",
            "if(data_type = 'double', NULL, max_value) AS max_value",
        )
    )


def load_landed_files(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = ("2008-07-01", "2011-01-01"),
) -> DataFrame:
    """Load the files landed before each run date, then the rest; return each run's reports."""
    lines = read_lines(spark, data_dir)
    late_flags = [
        F.max("landed_at") >= lit(date).cast("timestamp_ntz") for date in run_dates
    ]
    first_run = sum((is_late.cast("int") for is_late in late_flags), lit(1))
    scheduled_lines = lookup_join(
        lines, lines.groupBy("file_id").agg(first_run.alias("run_no"))
    )
    snapshots = []
    with line_archive.landing_zone(Lake.open(spark)) as lake:
        for run_no in range(1, len(run_dates) + 2):
            line_archive.unpack_to_raw_zone(
                scheduled_lines.filter(col("run_no") == run_no), lake
            )
            load_new_files(lake)
            reports = jobs.union_reports(lake).select(lit(run_no).alias("run_no"), "*")
            snapshots.append(scratch.written_table(reports, "reports"))
    return union_all(snapshots)


def curate_season(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Curate one season's raw CSV files and profile every stored column."""
    season = parse_season(season)
    with line_archive.landing_zone(Lake.open(spark, root)) as lake:
        line_archive.unpack_to_raw_zone(read_lines(spark, data_dir), lake)
        jobs.curate_season(lake, season)
    return column_summary(lake.processed([season]).named())


def publish_season_reports(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Publish one season's five reports from a processed zone that holds every season."""
    season = parse_season(season)
    lake = Lake.open(spark, root)
    jobs.curate_history(lake, read_league(spark, data_dir), REPORT_INPUTS)
    jobs.publish_reports(lake, [season])
    return jobs.union_reports(lake, [season])


def backfill_seasons(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Curate every season found in the data and publish its five reports, all in one run."""
    lake = Lake.open(spark, root)
    seasons = jobs.backfill(lake, read_league(spark, data_dir))
    return jobs.union_reports(lake, seasons)


def resume_season_run(
    spark: SparkSession,
    data_dir: str,
    season: int | str = DEFAULT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Fail a run at its first report, resume it, and return which attempt wrote each output."""

    def fail_at_reporting(stage: str, output: str) -> None:
        if stage == jobs.REPORTING:
            raise RunStopped(output)

    lake = Lake.open(spark, root)
    source = read_league(spark, data_dir)
    with suppress(RunStopped):
        jobs.run_season(lake, season, source=source, before_step=fail_at_reporting)
    return jobs.run_summary(
        jobs.run_season(Lake(spark, lake.root), season, resume=True)
    )


def reload_season(
    spark: SparkSession, data_dir: str, season: int | str = DEFAULT_SEASON
) -> DataFrame:
    """Simulate reloads: load three seasons, reload the first, overwrite the last with no rows."""
    first = parse_season(season)
    second, last = first + 1, first + 2
    lake = Lake.open(spark)
    source = read_league(spark, data_dir)
    for season_year in (first, second, last, first):
        jobs.store_curated(lake, source, BALL_BY_BALL, season_year)
    without_deliveries = source.with_table(
        BALL_BY_BALL, source.deliveries.filter(lit(False))
    )
    jobs.store_curated(lake, without_deliveries, BALL_BY_BALL, last)
    return (
        lake.table(PROCESSED, BALL_BY_BALL)
        .read()
        .groupBy("season", "match_id")
        .agg(count("*").alias("deliveries"), F.sum(bat_runs()).alias("runs"))
    )
