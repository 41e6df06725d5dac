"""Streaming ingestion of raw delivery lines and scorer corrections."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from scorebook.league.cleaning import curate
from scorebook.league.corrections import RECENCY_COLUMNS, filter_complete_keys
from scorebook.operators.csv_lines import with_typed_cells
from scorebook.operators.dedup import distinct_rows
from scorebook.plans.ledger import CuratedFileLog
from scorebook.runtime import scratch
from scorebook.schemas import BALL_BY_BALL, CSV_LINES, DELIVERY_KEY, TableSpec
from scorebook.sources.csv_files import FILE, stream_typed
from scorebook.sources.lake import PROCESSED, QUALITY, RUNS, Lake
from scorebook.streaming.feeds import BATCH_BYTES
from scorebook.streaming.live_table import LiveTable

LINES_WITHOUT_SEASON = TableSpec("lines_without_season", CSV_LINES.columns)
ROWS_WITHOUT_SEASON = TableSpec("rows_without_season", BALL_BY_BALL.columns)

CORRECTED_DELIVERIES = TableSpec(
    name="corrected_deliveries",
    key=DELIVERY_KEY,
    columns={
        "match_id": "bigint",
        "innings_no": "int",
        "over_id": "int",
        "ball_id": "int",
        "correction_id": "bigint",
        "voided": "boolean",
        "striker": "bigint",
        "bowler": "bigint",
        "runs_scored": "int",
        "extra_runs": "int",
        "revisions": "bigint",
    },
)

MESSAGE_COLUMNS = (
    *RECENCY_COLUMNS,
    "voided",
    "striker",
    "bowler",
    "runs_scored",
    "extra_runs",
)


def ingest_delivery_lines(lake: Lake, lines: DataFrame) -> list[DataStreamWriter]:
    """Append curated deliveries to the processed table and quarantine lines without a season.

    Appends are keyed by batch ID, so replaying a batch after a restart is idempotent.
    """
    table = lake.table(PROCESSED, BALL_BY_BALL).create()
    quarantine_table = lake.table(QUALITY, LINES_WITHOUT_SEASON).create()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"lines-{batch_id}"
        deliveries = with_typed_cells(batch_df, BALL_BY_BALL).filter(
            "season IS NOT NULL"
        )
        quarantined = with_typed_cells(batch_df, BALL_BY_BALL, ["season"]).filter(
            "season IS NULL"
        )
        table.append(curate(deliveries, BALL_BY_BALL), load_id)
        quarantine_table.append(quarantined, load_id)

    return [_for_each_batch(lines, append_batch, lake.path(RUNS, "ingested_lines"))]


def ingest_delivery_files(lake: Lake) -> list[DataStreamWriter]:
    """Ingest delivery CSV files as they land in the raw zone, quarantining rows without a season.

    Rows already loaded from a file by a season run or a batch load are skipped.
    """
    table = lake.table(PROCESSED, BALL_BY_BALL).create()
    quarantine_table = lake.table(QUALITY, ROWS_WITHOUT_SEASON).create()
    file_log = CuratedFileLog(lake, BALL_BY_BALL)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"files-{batch_id}"
        with scratch.cached(batch_df):
            file_log.record(
                load_id,
                (file for (file,) in batch_df.select(FILE).distinct().collect()),
            )
            new_rows = file_log.not_yet_stored(
                batch_df.filter("season IS NOT NULL"), load_id
            )
            table.append(curate(new_rows, BALL_BY_BALL), load_id)
            quarantine_table.append(batch_df.filter("season IS NULL"), load_id)

    stream = stream_typed(
        lake.spark, lake.raw_path(BALL_BY_BALL), BALL_BY_BALL, BATCH_BYTES
    )
    return [_for_each_batch(stream, append_batch, lake.path(RUNS, "ingested_files"))]


def apply_corrections(lake: Lake, corrections: DataFrame) -> list[DataStreamWriter]:
    """Upsert the latest correction for each delivery, tolerating late and duplicate messages.

    A voided delivery is retained as a tombstone so that an older message cannot restore it.
    """
    latest_corrections = (
        distinct_rows(
            filter_complete_keys(corrections).select(*DELIVERY_KEY, *MESSAGE_COLUMNS)
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max(struct(*MESSAGE_COLUMNS)).alias("latest"),
            count("*").alias("revisions"),
        )
        .select(*DELIVERY_KEY, "latest.*", "revisions")
        .fillna(False, ["voided"])
    )
    return [LiveTable.of(lake, CORRECTED_DELIVERIES).writer(latest_corrections)]


def _for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint_path
    )
