from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.operators.csv_lines import is_data_line, filter_by_file_kind
from scorebook.queries import streams_sql
from scorebook.schemas import BALL_BY_BALL, TableSpec
from scorebook.sources.dataset import read_corrections, read_league, read_lines
from scorebook.sources.lake import PROCESSED, QUALITY
from scorebook.streaming import feeds, ingest, live_reports
from scorebook.streaming.live_table import LiveTable
from tests.builders import frame, build_league, records
from tests.compare import assert_matches_sql, assert_rows
from tests.golden_season import REPORTS_OF_2008, TABLES


class StreamInputDir:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, path, template_df):
        path.mkdir()
        self.folder = str(path)
        self.stream = feeds.read_parquet_stream(
            template_df.sparkSession, self.folder, template_df.schema
        )

    def send(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)


@pytest.fixture(scope="module")
def league(spark):
    return build_league(spark, TABLES).seasons([2008])


def fail_before_checkpoint_commit(spark, writers, monkeypatch):
    """Run a micro-batch that writes all its output but fails before the checkpoint commit."""
    upsert = LiveTable.upsert

    def upsert_then_fail(table, df, batch_id):
        upsert(table, df, batch_id)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "upsert", upsert_then_fail)
        feeds.run_available_now(spark, writers)


def test_live_table_compacts_and_reuses_directories(spark, tmp_path):
    spec = TableSpec("latest", {"key": "int", "value": "int"}, key=("key",))
    table = LiveTable(spark, str(tmp_path), spec, compact_every=2)
    assert_rows(table.read(), [])
    expected = {}
    for batch_id, key in enumerate([9, None, 1, 1, None, 2, 3]):
        df = spark.sql(
            "SELECT int(:key) AS key, :batch AS value", {"key": key, "batch": batch_id}
        )
        table.upsert(df, batch_id)
        assert_rows(table.read(before=batch_id), expected.items())
        expected[key] = batch_id
        assert_rows(table.read(), expected.items())
    assert len(list(tmp_path.iterdir())) == 4
    with pytest.raises(RuntimeError, match="ahead of batch 0"):
        table.upsert(df, 0)


def test_top_scorers_update_each_batch_without_double_counting_retries(
    spark, lake, league, tmp_path, monkeypatch
):
    source = StreamInputDir(tmp_path / "deliveries", league.deliveries)
    writers = live_reports.top_scorers(lake, league, source.stream)
    report = LiveTable.of(lake, live_reports.TOP_SCORERS)
    source.send(league.deliveries.filter("match_id = 10"))
    feeds.run_available_now(spark, writers)
    assert_rows(report.read(), [("Ash", 2008, 4), ("Bo", 2008, 6), ("Cy", 2008, 1)])

    source.send(league.deliveries.filter("match_id != 10"))
    fail_before_checkpoint_commit(spark, writers, monkeypatch)
    feeds.run_available_now(spark, writers)
    assert_rows(report.read(), REPORTS_OF_2008["top_scorers"])


def test_scoreboard_deduplicates_rows_after_failure(
    spark, lake, league, tmp_path, monkeypatch
):
    ball = league.deliveries.filter("match_id = 10 AND over_id = 7")
    source = StreamInputDir(tmp_path / "deliveries", ball)
    writers = live_reports.scoreboard(lake, source.stream)
    source.send(ball.union(ball))
    feeds.run_available_now(spark, writers)

    # A row with the same values but a null in a different column is not a duplicate.
    swapped_df = ball.withColumns({"extra_runs": ball.wides, "wides": ball.extra_runs})
    source.send(ball.union(swapped_df))
    fail_before_checkpoint_commit(spark, writers, monkeypatch)
    feeds.run_available_now(spark, writers)
    assert_rows(
        LiveTable.of(lake, live_reports.SCOREBOARD).read(), [(10, 1, 12, 0, 2, 7, 1)]
    )


def test_scoreboard_drops_null_keys_and_duplicates_but_keeps_other_versions(
    spark, lake, tmp_path
):
    min_row = (-(2**63), 1, 1, 1, 4)
    max_row = (2**63 - 1, 1, 1, 1, None)
    null_keys = [
        (None, 1, 1, 1, 6),
        (5, None, 1, 1, 6),
        (5, 1, None, 1, 6),
        (5, 1, 1, None, 6),
    ]
    batches = [
        null_keys,
        [min_row, max_row, max_row, (5, 1, 1, 1, 1)],
        null_keys,
        [min_row, min_row, max_row, (5, 1, 1, 1, 2), (5, 1, 1, 1, 2), *null_keys],
    ]
    source = StreamInputDir(tmp_path / "deliveries", frame(spark, BALL_BY_BALL, []))
    writers = live_reports.scoreboard(lake, source.stream)
    for batch in batches:
        rows = records("match_id innings_no over_id ball_id runs_scored", *batch)
        source.send(frame(spark, BALL_BY_BALL, rows))
        feeds.run_available_now(spark, writers, partitions=2)
    assert_rows(
        LiveTable.of(lake, live_reports.SCOREBOARD).read(),
        [
            (min_row[0], 1, 4, 0, 1, 1, 1),
            (5, 1, 3, 0, 2, 1, 1),
            (max_row[0], 1, 0, 0, 1, 1, 1),
        ],
    )


def test_venue_scores_joins_streams_regardless_of_arrival_order(
    spark, lake, league, tmp_path
):
    deliveries = StreamInputDir(tmp_path / "deliveries", league.deliveries)
    matches = StreamInputDir(tmp_path / "matches", league.matches)
    writers = live_reports.venue_scores(lake, deliveries.stream, matches.stream)
    report = LiveTable.of(lake, live_reports.VENUE_SCORES)
    deliveries.send(league.deliveries.filter("match_id = 10"))
    matches.send(league.matches.filter("match_id != 10"))
    feeds.run_available_now(spark, writers)
    assert_rows(report.read(), [])

    deliveries.send(league.deliveries.filter("match_id != 10"))
    matches.send(league.matches.filter("match_id = 10"))
    feeds.run_available_now(spark, writers)
    assert_rows(report.read(), REPORTS_OF_2008["venue_scores"])


@pytest.mark.parametrize("instalments", [1, 5])
def test_corrected_deliveries_are_independent_of_batch_size(
    spark, lake, odd_data, instalments
):
    job = partial(ingest.apply_corrections, lake)
    feeds.replay(job, read_corrections(spark, odd_data), instalments=instalments)
    corrected_df = LiveTable.of(lake, ingest.CORRECTED_DELIVERIES).read()
    assert_matches_sql(corrected_df, streams_sql.STREAM_APPLY_CORRECTIONS_SQL, odd_data)


def test_every_delivery_line_is_ingested_or_quarantined(spark, lake, odd_data):
    lines = read_lines(spark, odd_data)
    feeds.replay(partial(ingest.ingest_delivery_lines, lake), lines, instalments=2)
    ingested_count = lake.table(PROCESSED, BALL_BY_BALL).read().count()
    quarantined_count = lake.table(QUALITY, ingest.LINES_WITHOUT_SEASON).read().count()
    input_count = (
        filter_by_file_kind(lines, BALL_BY_BALL).filter(is_data_line()).count()
    )
    assert ingested_count + quarantined_count == input_count
    assert ingested_count > quarantined_count > 0


def test_running_a_stream_leaves_session_unchanged(spark, lake, small_data):
    original_conf = spark.conf.getAll
    deliveries = read_league(spark, small_data).deliveries
    feeds.replay(partial(live_reports.quality_monitor, lake), deliveries, instalments=1)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_scoreboard_uses_no_stateful_operators(spark, lake, league, tmp_path):
    ball = league.deliveries.filter("match_id = 10 AND over_id = 7")
    source = StreamInputDir(tmp_path / "deliveries", ball)
    (writer,) = live_reports.scoreboard(lake, source.stream)
    late_df = ball.withColumn("over_id", ball.over_id - 1)
    for batch_df in (ball, ball.limit(0), ball.union(late_df)):
        source.send(batch_df)
        (query,) = feeds.start(spark, [writer.trigger(availableNow=True)], partitions=2)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    assert_rows(
        LiveTable.of(lake, live_reports.SCOREBOARD).read(), [(10, 1, 12, 0, 2, 7, 1)]
    )


def test_insert_only_table_preserves_batch_boundaries_after_compaction(spark, tmp_path):
    spec = TableSpec("seen", {"id": "bigint"}, key=("id",))
    table = LiveTable(spark, str(tmp_path), spec, compact_every=2, insert_only=True)
    for batch_id in range(5):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
        assert_rows(table.written_by(batch_id), [(batch_id,)])
        assert_rows(table.read(before=batch_id), spark.range(batch_id))
