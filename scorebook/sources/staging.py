"""Crash-safe table commits: a failure at any point leaves either all old rows or all new rows.

New files are written to a staging directory, marked ready, and only then renamed into place. The
next reader or writer to find a ready marker completes the renames. Nothing is deleted: replaced
files move to the zone's ``_history`` directory, along with the marker as a commit record.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from scorebook.runtime import filesystem

# Write modes: full overwrite, partition overwrite and append.
WHOLE = "whole"
PARTITIONS = "partitions"
ADDED = "added"

_READY_PREFIX = "_READY-"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Staging:
    """Stages and commits writes to ``path``. No other job may use the table during a commit."""

    spark: SparkSession
    path: str

    @contextmanager
    def change(self, mode: str, commit_id: str | None = None) -> Iterator[str]:
        """Yield a new staging path, and commit its contents if the block succeeds."""
        self.recover()
        with filesystem.owned_folder(
            self.spark, self._beside("_staging"), mode
        ) as staging_dir:
            yield f"{staging_dir}/{mode}"
            marker = f"{staging_dir}/{_READY_PREFIX}{commit_id or posixpath.basename(staging_dir)}"
            filesystem.touch(self.spark, marker)
            self._publish(marker)

    def recover(self) -> None:
        """Complete any commit that was interrupted after its files were fully staged."""
        for marker in filesystem.glob(
            self.spark, f"{self._beside('_staging')}/*/{_READY_PREFIX}*"
        ):
            self._publish(marker)

    def has_published(self, commit_id: str) -> bool:
        self.recover()
        return filesystem.exists(
            self.spark, f"{self._beside('_history')}/{commit_id}/{_PUBLISHED}"
        )

    def _publish(self, marker: str) -> None:
        """Move the remaining staged files into the table, so a retry resumes where it stopped."""
        staging_dir, _, commit_id = marker.rpartition(f"/{_READY_PREFIX}")
        history_dir = f"{self._beside('_history')}/{commit_id}"

        def iter_staged(mode: str, pattern: str) -> Iterator[tuple[str, str]]:
            for source in filesystem.glob(self.spark, f"{staging_dir}/{mode}{pattern}"):
                yield source, source.rpartition(
                    f"{posixpath.basename(staging_dir)}/{mode}"
                )[2]

        for source, subpath in (
            *iter_staged(WHOLE, ""),
            *iter_staged(PARTITIONS, "/*=*"),
        ):
            if filesystem.exists(self.spark, self.path + subpath):
                filesystem.move(
                    self.spark, self.path + subpath, f"{history_dir}/replaced{subpath}"
                )
            filesystem.move(self.spark, source, self.path + subpath)
        for source, subpath in iter_staged(ADDED, "/{part-*,*=*/part-*}"):
            filesystem.move(self.spark, source, self.path + subpath)
        filesystem.move(self.spark, marker, f"{history_dir}/{_PUBLISHED}")

    def _beside(self, subdir: str) -> str:
        zone, table = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(zone, subdir, table)
