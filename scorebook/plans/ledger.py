"""Persistent job state: the completed outputs of each season run and the files already curated."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, substring_index

from scorebook.operators.joins import lookup_join
from scorebook.runtime import filesystem
from scorebook.schemas import TableSpec
from scorebook.sources.csv_files import FILE
from scorebook.sources.lake import RAW, RUNS, Lake

_STARTED = "started"
_SEASON_PREFIX = "season-"


@dataclass(frozen=True)
class RunAttempt:
    """One attempt at a season run. Starting over creates a new run; resuming adds an attempt.

    Progress is tracked by empty marker files named ``run.attempt.output``. A marker is written only
    after its output is committed, so files in an output directory alone never imply completion.
    """

    lake: Lake
    season: int
    run: int
    number: int

    @classmethod
    def begin(cls, lake: Lake, season: int, *, resume: bool) -> RunAttempt:
        run, attempt_number, _ = max(_entries(lake, season), default=(0, 0, _STARTED))
        run, attempt_number = (
            (run, attempt_number + 1) if resume and run else (run + 1, 1)
        )
        attempt = cls(lake, season, run, attempt_number)
        attempt.record(_STARTED)
        return attempt

    def record(self, output: str) -> None:
        marker = f"{_folder(self.lake, self.season)}/{self.run}.{self.number}.{output}"
        filesystem.touch(self.lake.spark, marker)

    def finished(self) -> dict[str, int]:
        """Map each completed output of this run to the attempt number that completed it."""
        return {
            output: attempt_number
            for run, attempt_number, output in _entries(self.lake, self.season)
            if run == self.run and output != _STARTED
        }


@dataclass(frozen=True)
class CuratedFileLog:
    """Tracks a table's raw files loaded into the processed zone, to prevent duplicate ingestion.

    Each load has a manifest listing its file paths relative to the raw zone. A season run ingests
    only that season's rows from its files; any other load ingests them in full.
    """

    lake: Lake
    spec: TableSpec

    def record(self, load: str, files: Iterable[str]) -> None:
        """Write a load's manifest from file URIs, skipping files outside a raw zone."""
        names = sorted(filter(None, map(self._name, files)))
        filesystem.write_lines(self.lake.spark, self._entry(load), names)

    def record_season(self, season: int, files: Iterable[str]) -> None:
        self.record(f"{_SEASON_PREFIX}{season}", files)

    def paths(self, load: str) -> list[str]:
        names = filesystem.read_lines(self.lake.spark, self._entry(load))
        return [self.lake.path(RAW, unquote(name)) for name in names]

    def waiting_for(self, load: str) -> list[str]:
        """Return the URIs of raw files that no other load has fully ingested."""
        spark = self.lake.spark
        raw_path = self.lake.raw_path(self.spec)
        if not filesystem.exists(spark, raw_path):
            return []
        full_manifests, _ = self._other_entries(load)
        ingested = {
            name
            for path in full_manifests
            for name in filesystem.read_lines(spark, path)
        }
        raw_files = spark.read.text(raw_path, recursiveFileLookup=True).inputFiles()
        return [file for file in raw_files if self._name(file) not in ingested]

    def not_yet_stored(
        self, df: DataFrame, load: str, *, just_listed: bool = False
    ) -> DataFrame:
        """Return the rows that no other load has stored. ``df`` must have a ``file_path`` column.

        Set ``just_listed`` if the files come directly from :meth:`waiting_for`, which already
        excludes fully ingested files.
        """
        full_manifests, season_manifests = self._other_entries(load)
        suffix = substring_index(FILE, f"/{RAW}/{self._export}", -1)
        df = df.withColumn(FILE, concat(lit(self._export), suffix))
        if full_manifests and not just_listed:
            files = self.lake.spark.read.text(full_manifests).toDF(FILE)
            df = lookup_join(df, files.distinct(), how="left_anti")
        if season_manifests:
            season = substring_index("_metadata.file_name", _SEASON_PREFIX, -1).cast(
                "int"
            )
            file_seasons = self.lake.spark.read.text(season_manifests).select(
                "value", season
            )
            df = lookup_join(
                df, file_seasons.toDF(FILE, self.spec.season_column), how="left_anti"
            )
        return df.drop(FILE)

    @property
    def _export(self) -> str:
        return posixpath.basename(self.lake.raw_path(self.spec))

    def _name(self, file: str) -> str | None:
        _, separator, suffix = file.rpartition(f"/{RAW}/{self._export}")
        return self._export + suffix if separator else None

    def _entry(self, load: str) -> str:
        return self.lake.path(RUNS, f"files/{self.spec.name}/{load}")

    def _other_entries(self, load: str) -> tuple[list[str], list[str]]:
        """Return the manifest paths of other loads, split into full-file and single-season."""
        full_manifests, season_manifests = [], []
        for path in filesystem.glob(self.lake.spark, self._entry("*")):
            if (name := posixpath.basename(path)) != load:
                (
                    season_manifests
                    if name.startswith(_SEASON_PREFIX)
                    else full_manifests
                ).append(path)
        return full_manifests, season_manifests


def _folder(lake: Lake, season: int) -> str:
    return lake.path(RUNS, str(season))


def _entries(lake: Lake, season: int) -> list[tuple[int, int, str]]:
    markers = filesystem.glob(lake.spark, f"{_folder(lake, season)}/[0-9]*.[0-9]*.*")
    name_parts = (posixpath.basename(marker).split(".") for marker in markers)
    return [
        (int(run), int(attempt_number), output)
        for run, attempt_number, output in name_parts
    ]
