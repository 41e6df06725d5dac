"""A streaming upsert sink backed by plain Parquet."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct
from pyspark.sql.streaming import DataStreamWriter

from scorebook.operators.frames import empty_dataframe
from scorebook.operators.joins import lookup_join
from scorebook.runtime import filesystem
from scorebook.schemas import TableSpec
from scorebook.sources.lake import LIVE, Lake

_BATCH_COLUMN = "_batch"
_COMMITTED_PREFIX = "_COMMITTED-"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch writes only its changed rows to its own directory, and :meth:`read` returns the
    latest row per key. The table is compacted every ``compact_every`` batches, so a read never
    merges more directories than that. Directories are reused in a ring buffer of twice that length,
    which bounds storage without overwriting data that the current snapshot needs.

    A batch is committed once its marker file exists. A replayed batch overwrites its own directory.
    With ``insert_only``, the caller guarantees that no key is written twice, so merging is skipped.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    compact_every: int = 16
    insert_only: bool = False

    @classmethod
    def of(cls, lake: Lake, spec: TableSpec, *, insert_only: bool = False) -> LiveTable:
        return cls(
            lake.spark, lake.path(LIVE, spec.name), spec, insert_only=insert_only
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID ``before``.

        ``among`` holds a subset of the key columns. It filters rows with a null-safe semi join
        before versions are merged.
        """
        batch_ids = self._batches_to_merge(before)
        versions = self._read_batches(batch_ids)
        if among is not None and batch_ids:
            join_key = struct(*among.columns).alias("_part")
            filter_keys = among.select(join_key).distinct()
            versions = lookup_join(
                versions.select("*", join_key), filter_keys, how="left_semi"
            ).drop("_part")
        return (self._latest(versions) if len(batch_ids) > 1 else versions).drop(
            _BATCH_COLUMN
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the batch that was just committed."""
        return (
            self._read_batches([batch_id])
            .filter(col(_BATCH_COLUMN) == batch_id)
            .drop(_BATCH_COLUMN)
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per key. Must be called for every batch."""
        if max(self._committed(), default=batch_id) > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}: was its progress lost?"
            )
        versions = batch_df.selectExpr(
            *self.spec.names, f"{batch_id}L AS {_BATCH_COLUMN}"
        )
        batches_to_compact = (
            self._batches_to_merge(batch_id)
            if batch_id % self.compact_every == 0
            else []
        )
        if batches_to_compact:
            versions = self._latest(
                versions.union(self._read_batches(batches_to_compact))
            )
        versions.write.mode("overwrite").parquet(self._folder(batch_id))
        filesystem.touch(
            self.spark, f"{self._folder(batch_id)}/{_COMMITTED_PREFIX}{batch_id}"
        )

    def writer(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None] | None = None,
        output_mode: str = "update",
    ) -> DataStreamWriter:
        """Build an unstarted writer that upserts each batch or delegates to ``batch_handler``.

        The checkpoint is stored in the table's directory, so a restarted query resumes from it.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            (batch_handler or self.upsert)(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        return writer.option("checkpointLocation", f"{self.path}/_progress")

    def _committed(self) -> list[int]:
        markers = filesystem.glob(
            self.spark, f"{self.path}/slot-*/{_COMMITTED_PREFIX}*"
        )
        return [int(marker.rpartition(_COMMITTED_PREFIX)[2]) for marker in markers]

    def _batches_to_merge(self, before: int | None) -> list[int]:
        """Return the IDs of the latest compacted batch and the batches committed after it."""
        batch_ids = [
            batch_id
            for batch_id in self._committed()
            if before is None or batch_id < before
        ]
        latest_id = max(batch_ids, default=0)
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id >= latest_id - latest_id % self.compact_every
        ]

    def _read_batches(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return empty_dataframe(self.spark, self.spec.columns)
        reader = self.spark.read.schema(f"{self.spec.ddl}, {_BATCH_COLUMN} bigint")
        return reader.parquet(*(self._folder(batch_id) for batch_id in batch_ids))

    def _latest(self, versions: DataFrame) -> DataFrame:
        if self.insert_only:
            return versions
        recency_window = Window.partitionBy(*self.spec.key).orderBy(desc(_BATCH_COLUMN))
        ranked = versions.withColumn("_age", row_number().over(recency_window))
        return ranked.filter("_age = 1").drop("_age")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * self.compact_every)}"
