"""Tests of how many rows the jobs read, shuffle and write, measured from Spark's event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from scorebook.league import dimensions, reports
from scorebook.plans import season as jobs
from scorebook.queries import derived_tables
from scorebook.runtime import filesystem, scratch
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH
from scorebook.sources import line_archive
from scorebook.sources.dataset import read_league, read_lines
from scorebook.sources.lake import PRESENTATION
from scorebook.streaming import feeds, live_reports
from scorebook.streaming.live_table import LiveTable
from tests.builders import frame, build_league, records
from tests.compare import assert_rows
from tests.golden_season import TABLES
from tests.test_streaming import StreamInputDir


@contextmanager
def metered(spark):
    """Yield a Counter of metrics for the block's tasks, populated from the event log on exit."""
    log_dir = Path(scratch.new_scratch_path(spark, "events"))
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if task := event.get("Task Metrics"):
            metrics["read"] += task["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["fetched"] += task["Shuffle Read Metrics"]["Total Records Read"]
            metrics["written"] += task["Output Metrics"]["Records Written"]
            metrics["shuffled_bytes"] += task["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["spilled_bytes"] += task["Disk Bytes Spilled"]
            # A file writer's implicit sort is only reflected in peak on-heap memory.
            peaks = task["Peak Execution Memory"], task["Peak On Heap Execution Memory"]
            metrics["task_memory"] = max(metrics["task_memory"], *peaks)


def test_archive_is_scanned_once_and_landing_zone_is_removed(spark, lake, small_data):
    lines_df = read_lines(spark, small_data)
    with line_archive.landing_zone(lake) as landing, metered(spark) as metrics:
        line_archive.unpack_to_raw_zone(lines_df, landing)
    assert 0 < metrics["read"] <= lines_df.count()
    assert not filesystem.exists(spark, landing.raw_root)


def test_venue_report_counts_all_runs_without_extra_scan(spark, lake):
    balls = [
        (1, 7, 4),
        (1, None, 2),
        (1, 8, None),
        (2, 7, None),
        (3, 7, 1),
        (None, 7, 6),
    ] * 500
    matches = [(1, "North"), (1, "North"), (2, "South"), (3, None), (None, "East")]
    tables = {
        **TABLES,
        MATCH_INFO: records(
            "season_year match_id venue_name", *((2008, *row) for row in matches)
        ),
        BALL_BY_BALL: records(
            "season over_id bowler match_id striker runs_scored",
            *((2008, 1, 9, *ball) for ball in balls),
        ),
    }
    jobs.curate_history(lake, build_league(spark, tables))
    with metered(spark) as metrics:
        jobs.publish_reports(lake, [2008])
    assert_rows(
        lake.table(PRESENTATION, reports.VENUE_SCORES.spec).read(),
        [
            ("North", 6000.0, 6000, 2008),
            ("South", None, None, 2008),
            (None, 500.0, 500, 2008),
        ],
    )
    assert metrics["read"] < 2.1 * len(balls)


def test_merge_writes_affected_seasons_once(spark, medium_data):
    with metered(spark) as metrics:
        merged_df = derived_tables.merge_corrections(spark, medium_data)
    assert 1.9 < metrics["written"] / merged_df.count() < 2.1


def test_delivery_fact_scans_deliveries_twice_without_broadcast(
    spark, small_data, as_if_huge
):
    league = read_league(spark, small_data)
    exprs = [
        f"CAST(id % 2 AS {dtype}) AS {name}"
        for name, dtype in BALL_BY_BALL.columns.items()
    ]
    league = league.with_table(BALL_BY_BALL, spark.range(20_000).selectExpr(*exprs))
    with metered(spark) as metrics:
        dimensions.delivery_fact(league).toArrow()
    assert 40_000 < metrics["read"] < 43_000


def test_single_match_batch_does_not_shuffle_entire_season(spark, lake, tmp_path):
    rows = [(2008, i, i, i, str(i)) for i in range(3000)]
    tables = {
        PLAYER: records("season player_sk player_id number player_name", *rows),
        MATCH_INFO: records(
            "season_year match_id match_sk win_margin venue_name", *rows
        ),
        PLAYER_MATCH: records(
            "season_year match_id player_id player_match_sk dob", *rows
        ),
        BALL_BY_BALL: records("season match_id striker runs_scored out_type", *rows),
    }
    league = build_league(spark, tables)
    delivery_input = StreamInputDir(tmp_path / "deliveries", league.deliveries)
    match_input = StreamInputDir(tmp_path / "matches", league.matches)
    writers = live_reports.top_scorers(lake, league, delivery_input.stream)
    writers += live_reports.venue_scores(
        lake, delivery_input.stream, match_input.stream
    )
    delivery_input.send(league.deliveries)
    match_input.send(league.matches)
    feeds.run_available_now(spark, writers, partitions=2)

    delivery_input.send(league.deliveries.filter("match_id = 7"))
    with metered(spark) as metrics:
        feeds.run_available_now(spark, writers)
    assert 0 < metrics["shuffled"] < 100


def test_scoreboard_batch_joins_once_and_computes_range_without_extra_scan(
    spark, lake, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [(i % 10, 1, over, i // 10) for over in (1, 2) for i in range(2000)]
    balls_df = frame(
        spark, BALL_BY_BALL, records("match_id innings_no over_id ball_id", *keys)
    )
    delivery_input = StreamInputDir(tmp_path / "deliveries", balls_df)
    writers = live_reports.scoreboard(lake, delivery_input.stream)
    delivery_input.send(balls_df.filter("over_id = 1"))
    feeds.run_available_now(spark, writers, partitions=2)

    delivery_input.send(
        balls_df.filter("over_id = 2").union(balls_df.filter("ball_id = 0"))
    )
    with metered(spark) as metrics:
        feeds.run_available_now(spark, writers)
    scores_df = LiveTable.of(lake, live_reports.SCOREBOARD).read()
    assert_rows(scores_df, [(match_id, 1, 0, 0, 400, 2, 199) for match_id in range(10)])
    # Six scans of the batch, plus one scan of the previously counted rows.
    assert metrics["read"] < 7.2 * 2000
    assert metrics["fetched"] < 1.1 * metrics["shuffled"]
