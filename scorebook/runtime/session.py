"""Spark session defaults tuned for the jobs, and library-specific configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.scorebook.broadcastBytes"
ROWS_PER_TASK = "spark.scorebook.rowsPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

# Below this row count, task startup overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = 5000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 reducers Spark averages block sizes, which would hide skew from adaptive joins.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # There are few seasons, so a task can keep one file open per season instead of sorting.
    _OPEN_FILES: "16",
    # The JVM never JIT-compiles longer methods, and casting a wide CSV row generates one.
    _METHOD_LIMIT: "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Temporary overrides for writes, as {config key: {current value: override}}. None means unset.
_WRITE_SETTINGS: dict[str, dict[str | None, str]] = {
    # Both 1 and 0 keep one file open, but with 1 a task always sorts every row after its first.
    _OPEN_FILES: {None: _SESSION_DEFAULTS[_OPEN_FILES], "1": "0"},
    _METHOD_LIMIT: {None: _SESSION_DEFAULTS[_METHOD_LIMIT]},
    # Only planned writes can skip the sort when the partition column is constant.
    "spark.sql.optimizer.plannedWrite.enabled": {"false": "true"},
}

# Per session: the number of active writes using the overrides, and the original values to restore.
_OVERRIDE_REF_COUNTS: Counter[SparkSession] = Counter()
_SAVED_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}
_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("scorebook")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure any session so that writes keep one file open per partition.

    By default Spark first sorts all of a task's rows. The caller's open file limit is respected,
    but settings that would force a sort on a constant partition column are overridden. The
    original values are restored when the last active context exits.
    """
    with _OVERRIDE_LOCK:
        if not _OVERRIDE_REF_COUNTS[spark]:
            _SAVED_SETTINGS[spark] = _override_write_settings(spark)
        _OVERRIDE_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            _OVERRIDE_REF_COUNTS[spark] -= 1
            if not _OVERRIDE_REF_COUNTS[spark]:
                del _OVERRIDE_REF_COUNTS[spark]
                for key, original in _SAVED_SETTINGS.pop(spark).items():
                    if original is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original)


def max_unsorted_partitions(spark: SparkSession) -> int:
    """Return the number of partitions one write can produce without sorting.

    Spark falls back to sorting as soon as a task reaches the open file limit.
    """
    with unsorted_writes(spark):
        return max(1, int(spark.conf.get(_OPEN_FILES)) - 1)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count``, capped at the session's shuffle partitions.

    Intended for cached data and streaming state, whose partitions AQE cannot coalesce.
    """
    target_partitions = 1 + 10 * row_count // rows_per_task(spark)
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Like :func:`partitions_for`, but increase the count if a task would get too many rows."""
    min_tasks = 1 + row_count // max(rows_per_task(spark), _MIN_ROWS_PER_TASK)
    return max(min_tasks, partitions_for(spark, row_count))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs can use idle task slots.

    Waits for every action to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _override_write_settings(spark: SparkSession) -> dict[str, str | None]:
    """Apply the write overrides and return the original values of the changed settings."""
    saved_settings = {}
    for key, overrides in _WRITE_SETTINGS.items():
        original = spark.conf.get(key, None)
        if override := overrides.get(original and original.strip().lower()):
            spark.conf.set(key, override)
            saved_settings[key] = original
    return saved_settings
