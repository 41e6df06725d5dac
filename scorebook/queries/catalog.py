"""Look up the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "season_runs",
    "reports",
    "curation",
    "raw_files",
    "profiles",
    "audits",
    "derived_tables",
    "analytics",
    "models",
    "streams",
    "stored_tables",
    "report_steps",
    "exploration",
)


def all_queries() -> dict[str, QueryFunction]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def sql_statement(query: QueryFunction) -> str | None:
    """Return the equivalent DuckDB statement, or None if the query has no SQL equivalent."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)
