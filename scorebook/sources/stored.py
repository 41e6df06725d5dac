"""File-based tables that support full overwrite, season partition overwrite, append and upsert."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Callable, Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from scorebook.operators.frames import empty_dataframe
from scorebook.operators.merge import apply_changes, get_affected_values
from scorebook.runtime import filesystem
from scorebook.runtime.session import (
    map_concurrently,
    rows_per_task,
    max_unsorted_partitions,
    unsorted_writes,
)
from scorebook.schemas import TableSpec
from scorebook.sources.staging import ADDED, PARTITIONS, WHOLE, Staging

Seasons = Collection[int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A plain Parquet (or ORC) table, partitioned by its spec's season column if it has one.

    A failed write leaves the existing rows intact. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    format: str = "parquet"

    def read(self, seasons: Seasons | None = None) -> DataFrame:
        """Read ``seasons``, or all by default. Unpartitioned tables are always read in full."""
        self.recover()
        df = self.spark.read.load(self.path, self.format, self.spec.ddl)
        if self.spec.season_column is None:
            return df
        if seasons is not None:
            df = df.filter(self._among(seasons))
        return df.selectExpr(*(f"`{name}`" for name in self.spec.names))

    def as_stored(self) -> StoredTable:
        """Return this table with its declared columns matched to the stored schema, if any."""
        self.recover()
        try:
            stored_types = dict(self.spark.read.load(self.path, self.format).dtypes)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self
        columns = {
            name: (
                declared_type if name == self.spec.season_column else stored_types[name]
            )
            for name, declared_type in self.spec.columns.items()
            if name in stored_types
        }
        return dataclasses.replace(
            self, spec=dataclasses.replace(self.spec, columns=columns)
        )

    def create(self) -> StoredTable:
        """Create the table directory if it is missing, so that a new table reads as empty."""
        self.recover()
        filesystem.create_directory(self.spark, self.path)
        return self

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        *,
        rereadable: bool = False,
    ) -> None:
        """Overwrite the entire table with ``df``, including all existing seasons.

        ``validate`` receives the staged rows before they are committed, and can raise to abort.
        Set ``rereadable`` if ``df`` is deterministic and cheap to recompute. Seasons are then
        split across several writes when a single write would require a sort.
        """
        groups = self._write_groups(self._sizes(df)) if rereadable else []
        with self._staging.change(WHOLE) as staging_path:
            if len(groups) > 1:
                self._save_groups(df, groups, staging_path)
            else:
                self._save(df, staging_path)
            if validate:
                validate(dataclasses.replace(self, path=staging_path).read())

    def replace_seasons(self, df: DataFrame, seasons: Seasons = ()) -> set[int | None]:
        """Overwrite the season partitions present in ``df``, and return those seasons.

        Any of ``seasons`` with no rows in ``df`` is truncated; other partitions are unchanged. The
        old rows remain readable until the new ones have been written in full.
        """
        column = self._season_column
        self.recover()
        # Collect the seasons during the write; the struct stops collect_set from dropping null.
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(struct(column)).alias("seasons")
        )
        with unsorted_writes(df.sparkSession):
            self._writer(observed_df, "dynamic").save(self.path, partitionBy=column)
        written_seasons = {season for (season,) in observation.get["seasons"]}
        self.clear_seasons(set(seasons) - written_seasons)
        return written_seasons

    def replace_season(self, df: DataFrame, season: int | None) -> None:
        """Overwrite one season partition with the matching rows of ``df``, even if there are none.

        The partition column is set to a literal, so Spark skips the sort and rows stream through
        their tasks regardless of the session's write settings.
        """
        column = self._season_column
        self.recover()
        observation = Observation()
        observed_df = df.filter(self._among([season])).observe(
            observation, F.count("*").alias("rows")
        )
        season_df = observed_df.withColumn(
            column, lit(season).cast(self.spec.columns[column])
        )
        with unsorted_writes(df.sparkSession):
            self._writer(season_df, "dynamic").save(self.path, partitionBy=column)
        if not observation.get["rows"]:
            self.clear_seasons([season])

    def clear_seasons(self, seasons: Seasons) -> None:
        """Truncate ``seasons``, leaving an empty file in each partition to preserve the schema."""
        for season in seasons:
            empty_df = empty_dataframe(self.spark, self.spec.columns).drop(
                self.spec.season_column
            )
            partition = _NULL_PARTITION if season is None else season
            self._writer(empty_df, "static").save(self._season_path(partition))

    def append(self, df: DataFrame, load_id: str) -> set[int | None] | None:
        """Append ``df`` and return the seasons written.

        If ``load_id`` has already been committed, return None without reading ``df``.
        """
        if self._staging.has_published(load_id):
            return None
        self.check_layout()
        self.create()
        with self._staging.change(ADDED, load_id) as staging_path:
            df = df.selectExpr(*(f"`{name}`" for name in self.spec.names))
            self._save(df, staging_path)
            written_seasons = dataclasses.replace(self, path=staging_path).seasons()
        return written_seasons

    def upsert(self, changes: DataFrame) -> None:
        """Merge changes by key (see :mod:`operators.merge`), writing each affected season once.

        The upsert is idempotent and safe to retry after a failure at any point.
        """
        affected_df = get_affected_values(
            self.read(), changes, self.spec.key, self.spec.season_column
        )
        seasons = [season for (season,) in affected_df.collect()]
        if seasons:
            existing_df = self.read(seasons)
            merged_df = apply_changes(existing_df, changes, self.spec.key)
            row_counts = self._sizes(
                existing_df.unionByName(changes, allowMissingColumns=True)
            )
            groups = self._write_groups(
                {season: row_counts.get(season, 0) for season in seasons}
            )
            with self._staging.change(PARTITIONS) as staging_path:
                self._save_groups(merged_df, groups, staging_path)

    def check_layout(self) -> None:
        """Raise ValueError if a declared column is missing or has a different type in storage."""
        stored_types = self.as_stored().spec.columns
        mismatched = [
            name
            for name, dtype in self.spec.columns.items()
            if stored_types.get(name) != dtype
        ]
        if mismatched:
            raise ValueError(
                f"{self.path} holds rows whose columns {mismatched} differ"
            )

    def recover(self) -> None:
        """Complete an interrupted commit. Every read and write does this first."""
        self._staging.recover()

    def seasons(self) -> set[int | None]:
        """Return the loaded seasons, including those with empty partitions."""
        self.recover()
        partition_paths = filesystem.glob(self.spark, self._season_path("*"))
        values = (path.rpartition("=")[2] for path in partition_paths)
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    @property
    def _staging(self) -> Staging:
        return Staging(self.spark, self.path)

    @property
    def _season_column(self) -> str:
        if self.spec.season_column is None:
            raise ValueError(f"table {self.spec.name} is not partitioned by season")
        return self.spec.season_column

    def _among(self, seasons: Seasons) -> Column:
        season = col(self._season_column)
        predicate = season.isin([year for year in seasons if year is not None])
        return predicate | season.isNull() if None in seasons else predicate

    def _season_path(self, partition: int | str) -> str:
        return f"{self.path}/{self.spec.season_column}={partition}"

    def _sizes(self, df: DataFrame) -> dict[int | None, int]:
        """Return the row count per season, or an empty dict if the table is unpartitioned."""
        column = self.spec.season_column
        return dict(df.groupBy(column).count().collect()) if column else {}

    def _write_groups(self, row_counts: Mapping[int | None, int]) -> list[Seasons]:
        """Group seasons into writes so that no write has to sort, and spill, a large season.

        Seasons that fit in one task share a single write, to avoid a scan per outlier value.
        """
        max_partitions = max_unsorted_partitions(self.spark)
        max_rows = rows_per_task(self.spark)
        if len(row_counts) <= max_partitions:
            return [list(row_counts)]
        large = [season for season, count in row_counts.items() if count > max_rows]
        small = [season for season, count in row_counts.items() if count <= max_rows]
        return [
            group
            for group in (*itertools.batched(large, max_partitions), small)
            if group
        ]

    def _save_groups(self, df: DataFrame, groups: list[Seasons], path: str) -> None:
        target = dataclasses.replace(self, path=path)

        def save_group(seasons: Seasons) -> None:
            if len(seasons) == 1:
                target.replace_season(df, *seasons)
            else:
                target.replace_seasons(df.filter(self._among(seasons)), seasons)

        map_concurrently(self.spark, save_group, groups)

    def _save(self, df: DataFrame, path: str) -> None:
        with unsorted_writes(df.sparkSession):
            df.write.save(path, self.format, partitionBy=self.spec.season_column)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.format(self.format).mode("overwrite")
        return writer.option("partitionOverwriteMode", overwrite_mode)
