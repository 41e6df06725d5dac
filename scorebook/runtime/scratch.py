"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorebook.runtime import filesystem
from scorebook.runtime.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster does not, since its
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="scorebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return filesystem.unique_path(get_scratch_root(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def written_table(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable pruning and accurate size statistics."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Workspace:
    """A directory for a job's temporary tables."""

    folder: str

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        return _materialize_to_parquet(rows, filesystem.unique_path(self.folder, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a new workspace, deleted on success. Results used afterwards must not read from it."""
    with filesystem.owned_folder(spark, get_scratch_root(spark), label) as temp_dir:
        yield Workspace(temp_dir)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
