"""Data lake layout: zones and table paths under a storage root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.runtime import scratch
from scorebook.schemas import TableSpec
from scorebook.sources import csv_files
from scorebook.sources.staging import WHOLE, Staging
from scorebook.sources.stored import Seasons, StoredTable
from scorebook.tables import League

# Lake zones. Data flows through the first three; the others hold auxiliary outputs.
RAW = "raw"
PROCESSED = "processed"
PRESENTATION = "presentation"
SNAPSHOT = "snapshot"
NARROWED = "narrowed"
SAMPLE = "sample"
QUALITY = "quality"
LIVE = "live"
MODELS = "models"
RUNS = "runs"


@dataclass(frozen=True)
class Lake:
    """A storage root (a path or URI) with a directory per zone and a subdirectory per table.

    The raw zone is read-only. It is located under ``raw_root`` if that is set.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    raw_root: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at ``root``, or a new empty one in the shared scratch directory."""
        return cls(spark, root or scratch.new_scratch_path(spark, "lake"))

    def path(self, zone: str, name: str) -> str:
        root = self.raw_root if zone == RAW and self.raw_root else self.root
        return f"{root.rstrip('/')}/{zone}/{name}"

    def table(self, zone: str, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, self.path(zone, spec.name), spec, self.format)

    def store(
        self, zone: str, name: str, df: DataFrame, season_column: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(zone, TableSpec.like(name, df, season_column))
        table.replace(df)
        return table.read()

    def store_sections(
        self, zone: str, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Like :meth:`store`, partitioned by ``partition_by``. Each partition is itself a table."""
        path = self.path(zone, name)
        with Staging(self.spark, path).change(WHOLE) as staging_path:
            df.write.save(staging_path, self.format, partitionBy=partition_by)
        return self.read(zone, name, df.schema).select(*df.columns)

    def read(self, zone: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table, first completing any interrupted commit."""
        path = self.path(zone, name)
        Staging(self.spark, path).recover()
        return self.spark.read.load(path, self.format, schema)

    def raw_path(self, spec: TableSpec) -> str:
        """Return the path of a table's CSV export, either a single file or a directory of files."""
        return self.path(RAW, f"{spec.file_kind}.csv")

    def raw(self) -> League:
        """Return the raw tables, typed but not cleaned."""
        return League(
            lambda spec: csv_files.read_typed(self.spark, self.raw_path(spec), spec)
        )

    def raw_text(self) -> League:
        """Return the raw tables as string columns, named from each file's header."""
        return League(
            lambda spec: csv_files.read_by_header(self.spark, self.raw_path(spec))
        )

    def processed(self, seasons: Seasons | None = None) -> League:
        """Return the curated tables, including any optional cleaning applied at write time."""
        return League(
            lambda spec: self.table(PROCESSED, spec).as_stored().read(seasons)
        )
