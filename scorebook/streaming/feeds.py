"""File stream sources and helpers for running streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorebook.runtime import filesystem, scratch
from scorebook.runtime.session import (
    SHUFFLE_PARTITIONS,
    is_local,
    map_concurrently,
    partitions_for,
    unsorted_writes,
)

BATCH_BYTES = 16 * 2**30

# Late data is always accepted, so state cannot be evicted by a watermark. RocksDB keeps state
# off-heap, and with changelog checkpointing each batch uploads only its changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Hadoop spawns subprocesses for every file it creates or renames. These settings
# avoid most of them; the local file system already keeps its own checksums.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries, using the RocksDB state store unless the session configures another.

    The number of state ``partitions`` cannot be changed after a query's first run.
    """
    defaults = _STATE_DEFAULTS | (_LOCAL_DEFAULTS if is_local(spark) else {})
    with _QUERY_START_LOCK:
        saved_settings = {
            key: spark.conf.get(key, None) for key in (*defaults, SHUFFLE_PARTITIONS)
        }
        settings = {
            key: saved_settings[key] or default for key, default in defaults.items()
        }
        if partitions:
            settings[SHUFFLE_PARTITIONS] = str(partitions)
        try:
            _apply_settings(spark, settings)
            return [writer.start() for writer in writers]
        finally:
            # A query keeps the settings it started with, so the caller's session can be restored.
            _apply_settings(spark, saved_settings)


def run_available_now(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    partitions: int | None = None,
) -> None:
    """Resume the queries from their checkpoints, process all available data, and stop."""
    queries = start(
        spark, [writer.trigger(availableNow=True) for writer in writers], partitions
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    job: Callable[..., Sequence[DataStreamWriter]],
    *tables: DataFrame,
    instalments: int = 3,
    rows_per_key: int = 1,
) -> None:
    """Replay stored tables through a streaming job, with one input stream per table.

    All rows are distributed round-robin over ``instalments`` batches, so a match's rows arrive out
    of order and separately from related rows and duplicates. The job restarts between batches.
    ``rows_per_key`` estimates the rows per state key, and is used to size the state partitions.
    """
    spark = tables[0].sparkSession
    batch_column = (monotonically_increasing_id() % instalments).alias("instalment")
    with filesystem.owned_folder(
        spark, scratch.get_scratch_root(spark), "replay"
    ) as temp_dir:
        feeds = {f"{temp_dir}/{index}": table for index, table in enumerate(tables)}

        def stage_batches(feed: str) -> int:
            observation = Observation()
            df = (
                feeds[feed]
                .select("*", batch_column)
                .observe(observation, count("*").alias("rows"))
            )
            with unsorted_writes(spark):
                df.write.parquet(f"{feed}/due", partitionBy="instalment")
            filesystem.create_directory(spark, f"{feed}/arrived")
            return observation.get["rows"]

        row_count = sum(map_concurrently(spark, stage_batches, feeds))
        partitions = partitions_for(spark, row_count // rows_per_key)
        writers = job(
            *(
                read_parquet_stream(spark, f"{feed}/arrived", feeds[feed].schema)
                for feed in feeds
            )
        )
        for index in range(instalments):
            for feed in feeds:
                pending_path = f"{feed}/due/instalment={index}"
                if filesystem.exists(spark, pending_path):
                    filesystem.move(spark, pending_path, f"{feed}/arrived/{index}")
            run_available_now(spark, writers, partitions)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
