"""Run a job on a lake, or a ready-made query on a data set."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from scorebook.league.cleaning import Cleaning
from scorebook.operators.quality import table_sizes
from scorebook.plans import arrivals, extracts, inspection, season
from scorebook.queries.catalog import all_queries
from scorebook.runtime.session import build_session
from scorebook.sources.lake import QUALITY, Lake
from scorebook.streaming.feeds import run_available_now
from scorebook.streaming.ingest import ingest_delivery_files
from scorebook.tables import DEFAULT_SEASON, parse_season

Command = Callable[[argparse.Namespace], None]

_CLEANING_STEPS = {
    "null_placeholders": "store the bowling style N/A as null",
    "team_ids": "store the teams of a delivery as ids",
    "drop_unused": "leave out the columns that nothing reads",
    "typed_dates": "store dates as dates, not as text",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(options)


def run_season(options: argparse.Namespace) -> None:
    """Curate one season from the raw zone and then publish its reports."""
    attempt = season.run_season(
        _create_lake(options),
        options.season,
        cleaning=_build_cleaning_options(options),
        resume=options.resume,
        before_step=lambda stage, output: print(f"{stage}: {output}\n", end=""),
    )
    season.run_summary(attempt).show(truncate=False)


def curate(options: argparse.Namespace) -> None:
    """Curate one season from the raw zone."""
    season.curate_season(
        _create_lake(options), options.season, cleaning=_build_cleaning_options(options)
    )


def publish(options: argparse.Namespace) -> None:
    """Publish one season's reports from the processed zone."""
    season.publish_reports(_create_lake(options), [options.season])


def backfill(options: argparse.Namespace) -> None:
    """Curate and publish every season in the raw zone."""
    print(
        "seasons:",
        *season.backfill(
            _create_lake(options), cleaning=_build_cleaning_options(options)
        ),
    )


def load(options: argparse.Namespace) -> None:
    """Curate the raw files of any kind that are new, and republish the reports they affect."""
    print("republished:", *arrivals.load_new_files(_create_lake(options)))


def ingest(options: argparse.Namespace) -> None:
    """Append the delivery files that have landed since the last call to the processed zone."""
    lake = _create_lake(options)
    run_available_now(lake.spark, ingest_delivery_files(lake))


def snapshot(options: argparse.Namespace) -> None:
    """Store the raw zone as typed but uncleaned tables."""
    table_sizes(extracts.snapshot_raw_zone(_create_lake(options))).show()


def profile(options: argparse.Namespace) -> None:
    """Profile the raw zone, read as text."""
    lake = _create_lake(options)
    tables = lake.raw_text().named()
    inspection.store_profile_report(lake, tables)
    inspection.store_profiles(lake, tables).show(100)


def audit(options: argparse.Namespace) -> None:
    """Check the headers, lines and cells of the raw zone's files."""
    lake = _create_lake(options)
    for name, findings in inspection.audit_raw_zone(lake).items():
        print(f"{lake.path(QUALITY, name)}: {findings.count()} rows")


def check(options: argparse.Namespace) -> None:
    """Check the processed zone: distinct values, null-like cells, duplicate rows and keys."""
    inspection.check_processed_zone(_create_lake(options)).orderBy(
        "table_name", "column_name"
    ).show(100)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[options.name](_create_session(options), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows)


def queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _create_lake(options: argparse.Namespace) -> Lake:
    return Lake(_create_session(options), options.root, options.format)


def _build_cleaning_options(options: argparse.Namespace) -> Cleaning:
    return Cleaning(**{step: getattr(options, step) for step in _CLEANING_STEPS})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    curating = (run_season, curate, backfill)
    for command in (*curating, publish, load, ingest, snapshot, profile, audit, check):
        on_lake = add(command)
        on_lake.add_argument("--root", required=True, help="path or URI of the lake")
        on_lake.add_argument("--format", choices=("parquet", "orc"), default="parquet")
        if command in (run_season, curate, publish):
            on_lake.add_argument("--season", type=parse_season, default=DEFAULT_SEASON)
        if command in curating:
            for step, effect in _CLEANING_STEPS.items():
                flag = "--" + step.replace("_", "-")
                on_lake.add_argument(flag, action="store_true", help=effect)
        if command is run_season:
            on_lake.add_argument(
                "--resume", action="store_true", help="finish a stopped run"
            )

    on_data = add(query)
    on_data.add_argument("name", choices=all_queries(), metavar="name")
    on_data.add_argument("--data", required=True, help="folder of Parquet tables")
    on_data.add_argument(
        "--out", help="new folder for the whole result, instead of showing it"
    )
    on_data.add_argument("--rows", type=int, default=20, help="how many rows to show")
    add(queries)
    return parser
