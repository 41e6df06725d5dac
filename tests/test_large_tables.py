"""Tests that jobs on large delivery tables limit shuffle volume and per-task memory."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from scorebook.league import audits, dimensions, repairs, result_checks
from scorebook.operators import cells, dedup, distributions, merge, quality
from scorebook.operators.sieve import split_by_bloom_filter
from scorebook.plans import season as jobs
from scorebook.queries import curation, derived_tables, season_runs
from scorebook.runtime import scratch, session
from scorebook.schemas import (
    BALL_BY_BALL,
    BALL_CORRECTIONS,
    DELIVERY_KEY,
    MATCH_INFO,
    PLAYER_MATCH,
)
from scorebook.sources.dataset import read_league
from scorebook.sources.lake import PROCESSED
from tests.builders import build_league, records, write_dataset
from tests.compare import assert_rows
from tests.test_work_done import metered

ROWS = 48_000
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
PLANNED_WRITES = "spark.sql.optimizer.plannedWrite.enabled"


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Generate 200 synthetic matches of 240 deliveries, filling unused columns with hashes."""
    overrides = {
        "match_id": "id div 240",
        "innings_no": "id div 120 % 2 + 1",
        "over_id": "id div 6 % 20 + 1",
        "ball_id": "id % 6 + 1",
        "season": "if(id = 9, 1999, 2008)",
        "striker": "if(id = 5, NULL, 1)",
        "bowler": "if(id = 7, 2, 1)",
        **dict.fromkeys(("non_striker", "runs_scored", "battingteam_sk"), "1"),
        **dict.fromkeys(("extra_runs", "wides", "noballs", "player_out"), "NULL"),
        **{
            f"{role}_match_sk": "id div 240"
            for role in ("striker", "nonstriker", "bowler")
        },
    }
    columns = [
        f"CAST({overrides.get(name, f'hash(id, {i})')} AS {sql_type}) AS {name}"
        for i, (name, sql_type) in enumerate(BALL_BY_BALL.columns.items())
    ]
    path = str(tmp_path_factory.mktemp("large") / "deliveries")
    spark.range(ROWS, numPartitions=2).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def league(spark, deliveries):
    appearances = spark.range(200).selectExpr(
        "id AS player_match_sk",
        "id AS match_id",
        "1L AS player_id",
        "'Owls' AS player_team",
    )
    empty_league = build_league(spark, {})
    return empty_league.with_table(BALL_BY_BALL, deliveries).with_table(
        PLAYER_MATCH, appearances
    )


@pytest.fixture
def small_broadcasts(configure):
    configure(
        {session.BROADCAST_BYTES: "4096", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def untuned_session(spark, configure):
    """Simulate a caller-provided session with Spark's default partitioned write settings."""
    configure({OPEN_FILES: "0"})
    spark.conf.unset(OPEN_FILES)


@pytest.fixture
def one_open_file(configure):
    """Simulate a session explicitly limited to one open output file per task."""
    configure({OPEN_FILES: "0"})


@pytest.fixture
def early_spills(spark):
    """Force sorts of more than 100 rows to spill, simulating a much larger dataset."""
    conf = spark.sparkContext._jsc.sc().env().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(threshold_key, "100")
    yield
    conf.remove(threshold_key)


@pytest.mark.parametrize(("limit", "most_kept"), [("-1", 5000), ("4096", 600)])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, configure, limit, most_kept
):
    configure({session.BROADCAST_BYTES: limit})
    df, key_hash = spark.range(5000), xxhash64("id")
    candidates, unmatched = split_by_bloom_filter(
        df, df.filter("id < 500").select(key_hash), key_hash
    )
    assert_rows(candidates.union(unmatched), df)
    assert_rows(unmatched.filter("id < 500"), [])
    assert candidates.count() <= most_kept


def test_unsorted_writes_is_reentrant_and_respects_caller_config(
    spark, untuned_session
):
    with session.unsorted_writes(spark):
        with session.unsorted_writes(spark):
            pass
        assert spark.conf.get(OPEN_FILES) == "16"
    assert spark.conf.get(OPEN_FILES, None) is None
    spark.conf.set(OPEN_FILES, "3")
    with session.unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES) == "3"
    assert spark.conf.get(OPEN_FILES) == "3"


def test_repairs_do_not_shuffle_valid_deliveries(spark, league, small_broadcasts):
    with metered(spark) as metrics:
        repaired = repairs.repair_deliveries(league).toArrow()
    grouped = repaired.group_by(["season", "striker", "bowler", "repaired_cells"])
    counts = grouped.aggregate([([], "count_all")]).to_pylist()
    assert_rows(
        [row.values() for row in counts],
        [(2008, 1, 1, 0, ROWS - 3), (2008, 1, 1, 1, 3)],
    )
    assert metrics["shuffled"] < ROWS / 10


def test_duplicate_check_shuffles_only_hashes_for_unique_rows(spark, deliveries):
    df = deliveries.union(deliveries.filter("match_id = 3"))
    with metered(spark) as metrics:
        actual = quality.duplicate_check({"balls": df}).collect()
    assert_rows(actual, [("balls", ROWS + 240, ROWS, quality.DUPLICATES_FOUND)])
    assert metrics["shuffled_bytes"] < 30 * ROWS


def test_quality_summary_checks_duplicate_rows_and_keys_in_two_scans(spark, deliveries):
    duplicates = deliveries.filter("match_id = 3")
    rescored = deliveries.filter("match_id = 4").withColumn("runs_scored", lit(6))
    tables = {
        "balls": scratch.written_table(
            deliveries.union(duplicates).union(rescored), "balls"
        )
    }
    counts = scratch.written_table(cells.cell_counts(tables), "counts")
    with metered(spark) as metrics:
        summary = quality.quality_summary(
            tables, {"balls": DELIVERY_KEY}, counts
        ).collect()
    row_counts = {
        (row.row_count, row.distinct_rows, row.distinct_keys) for row in summary
    }
    assert row_counts == {(ROWS + 480, ROWS + 240, ROWS)}
    assert metrics["read"] - counts.count() < 2.1 * ROWS
    assert metrics["shuffled"] < 1.1 * ROWS


def test_delivery_fact_join_bounds_partition_size(league, small_broadcasts, configure):
    configure({session.ROWS_PER_TASK: "5000", session.SHUFFLE_PARTITIONS: "2"})
    fact = (
        dimensions.delivery_fact(league)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert fact.num_rows == ROWS
    assert fact["bowler_team"].drop_null().to_pylist() == ["Owls"] * (ROWS - 1)
    assert max(fact["task"].value_counts().field("counts").to_pylist()) < 10_000


def test_season_curation_avoids_sort(spark, odd_data, untuned_session):
    with metered(spark) as metrics:
        curated = curation.curate_ball_by_ball(spark, odd_data)
    assert metrics["written"] >= curated.count() > 0
    assert metrics["task_memory"] == 0


def test_season_reload_avoids_sort(spark, odd_data, untuned_session):
    with metered(spark) as metrics:
        season_runs.reload_season(spark, odd_data)
    assert metrics["written"] > 0
    assert metrics["task_memory"] == 0


def test_season_run_curates_concurrently_without_sorting(
    spark, lake, odd_data, untuned_session
):
    def stop_at_reporting(stage, output):
        if stage == jobs.REPORTING:
            raise season_runs.RunStopped(output)

    with metered(spark) as metrics, pytest.raises(season_runs.RunStopped):
        jobs.run_season(
            lake, source=read_league(spark, odd_data), before_step=stop_at_reporting
        )
    assert metrics["written"] > 0
    assert metrics["task_memory"] == 0
    assert spark.conf.get(OPEN_FILES, None) is None


def test_season_curation_avoids_sort_with_single_writer(
    spark, lake, league, one_open_file
):
    with metered(spark) as metrics:
        table = jobs.store_curated(lake, league, BALL_BY_BALL, 2008)
    assert_rows(table.read().groupBy("season").count(), [(2008, ROWS - 1)])
    assert metrics["task_memory"] == 0


def test_season_reload_avoids_sort_with_single_writer(spark, odd_data, one_open_file):
    with metered(spark) as metrics:
        reloaded = season_runs.reload_season(spark, odd_data)
    source_df = read_league(spark, odd_data).seasons([2008, 2009]).deliveries
    assert_rows(reloaded.drop("runs"), source_df.groupBy("season", "match_id").count())
    assert metrics["task_memory"] == 0


@pytest.mark.parametrize(
    ("open_files", "planned"), [("1", "true"), ("1", "False"), ("0", "false")]
)
def test_season_reload_avoids_sort_under_configs_that_sort_single_partition_writes(
    spark, odd_data, configure, open_files, planned
):
    configure({OPEN_FILES: open_files, PLANNED_WRITES: planned})
    with metered(spark) as metrics:
        reloaded = season_runs.reload_season(spark, odd_data)
    source_df = read_league(spark, odd_data).seasons([2008, 2009]).deliveries
    assert_rows(reloaded.drop("runs"), source_df.groupBy("season", "match_id").count())
    assert metrics["task_memory"] == 0
    assert (spark.conf.get(OPEN_FILES), spark.conf.get(PLANNED_WRITES)) == (
        open_files,
        planned,
    )


def test_single_writer_limit_is_respected_and_restored_after_failed_write(
    spark, configure
):
    configure({OPEN_FILES: "1"})
    with pytest.raises(OSError), session.unsorted_writes(spark):
        assert session.max_unsorted_partitions(spark) == 1
        assert spark.conf.get(OPEN_FILES) == "0"
        raise OSError
    assert spark.conf.get(OPEN_FILES) == "1"


def test_season_run_curation_avoids_sort_with_single_writer(
    spark, lake, odd_data, one_open_file
):
    def stop_at_reporting(stage, output):
        if stage == jobs.REPORTING:
            raise season_runs.RunStopped(output)

    with metered(spark) as metrics, pytest.raises(season_runs.RunStopped):
        jobs.run_season(
            lake, source=read_league(spark, odd_data), before_step=stop_at_reporting
        )
    assert metrics["written"] > 0
    assert metrics["task_memory"] == 0


@pytest.mark.parametrize("open_files", ["0", "1"])
def test_resumed_run_does_not_spill_with_single_writer(
    spark, tmp_path, configure, early_spills, open_files
):
    matches = [(n, 2008 + n % 2, "bat") for n in range(600)]
    tables = {MATCH_INFO: records("match_id season_year toss_name", *matches)}
    configure({OPEN_FILES: open_files})
    with metered(spark) as metrics:
        summary = season_runs.resume_season_run(spark, write_dataset(tmp_path, tables))
    expected = [
        ("match_info", jobs.CURATION, 1, 300),
        ("toss_impact", jobs.REPORTING, 2, 300),
    ]
    assert_rows(summary.filter("row_count > 0"), expected)
    assert metrics["spilled_bytes"] == 0


def test_deduplication_shuffles_only_hashes_for_unique_rows(spark, deliveries):
    with metered(spark) as metrics:
        deduped = dedup.distinct_rows(
            deliveries.union(deliveries.filter("match_id = 3"))
        ).toArrow()
    assert deduped.num_rows == ROWS
    assert metrics["shuffled_bytes"] < 30 * ROWS


def test_deduplication_preserves_distinct_rows_on_hash_collision(spark):
    df = spark.sql("VALUES (1, NULL), (NULL, 1), (NULL, NULL), (NULL, NULL), (2, 2)")
    assert_rows(dedup.distinct_rows(df), [(1, None), (None, 1), (None, None), (2, 2)])
    assert_rows(dedup.distinct_rows(df, ["col1"]), df.distinct())


def first_ball_six_updates(deliveries):
    """Return change records that set runs_scored to 6 for the first ball of each match."""
    first_balls = deliveries.filter("innings_no = 1 AND over_id = 1 AND ball_id = 1")
    return first_balls.withColumns({"runs_scored": lit(6), merge.DELETED: lit(False)})


def test_result_audit_shuffles_few_full_rows(
    spark, league, deliveries, small_broadcasts
):
    matches = spark.sql(
        "SELECT 3L AS match_id, 'Owls' AS match_winner, 5 AS win_margin"
    )
    with metered(spark) as metrics:
        corrected = merge.apply_changes(
            deliveries, first_ball_six_updates(deliveries), DELIVERY_KEY
        )
        league = league.with_table(BALL_BY_BALL, corrected).with_table(
            MATCH_INFO, matches
        )
        audit = result_checks.result_audit(league).collect()
    assert_rows(audit, [(3, "Owls", 5, 125, 120, None, 5, "undecided")])
    assert metrics["shuffled_bytes"] < 40 * ROWS


def test_apply_changes_matches_join_keys_of_different_types(spark, small_broadcasts):
    changes = spark.range(500).selectExpr("int(id) AS id", f"true AS {merge.DELETED}")
    assert_rows(
        merge.apply_changes(spark.range(600), changes, ["id"]), spark.range(500, 600)
    )


def test_find_incomplete_overs_does_not_shuffle_every_delivery(spark, deliveries):
    irregular_balls = [(1, 0), (63, 0), (63, 1), (64, 0), (65, 0), (2**31 - 1, 0)]
    irregular_over = spark.createDataFrame(
        [(-1, 1, 1, ball, wides) for ball, wides in irregular_balls],
        "match_id bigint, innings_no int, over_id int, ball_id int, wides int",
    )
    df = deliveries.unionByName(irregular_over, allowMissingColumns=True)
    with metered(spark) as metrics:
        actual = audits.find_incomplete_overs(df).collect()
    assert_rows(actual, [(-1, 1, 1, 5, 2**31 - 6, 4, True)])
    assert metrics["shuffled"] < 0.6 * ROWS


def test_upsert_does_not_shuffle_unchanged_rows(
    spark, lake, deliveries, small_broadcasts
):
    table = lake.table(PROCESSED, BALL_BY_BALL)
    table.replace(deliveries)
    with metered(spark) as metrics:
        table.upsert(first_ball_six_updates(deliveries))
    assert_rows(
        table.read().groupBy("runs_scored").count(), [(1, ROWS - 200), (6, 200)]
    )
    assert metrics["shuffled"] < ROWS / 10


@pytest.mark.parametrize(("open_files", "season_count"), [("0", 3), ("16", 18)])
def test_merge_does_not_spill_when_partitions_exceed_writer_limit(
    spark, tmp_path, configure, early_spills, open_files, season_count
):
    columns = "match_id innings_no over_id ball_id season runs_scored"
    seasons = [None, *range(2009, 2008 + season_count)]
    balls = [
        (n, 1, 1, 1, seasons[n % season_count], 1) for n in range(300 * season_count)
    ]
    outliers = [(-n, 1, 1, 1, 1990 + n, 1) for n in (1, 2, 3)]
    updates = [(n, 1, 1, 1, seasons[n - 1], 6) for n in range(season_count)]
    corrections = [*((*ball, False) for ball in updates), (*outliers[0], True)]
    tables = {
        BALL_BY_BALL: records(columns, *balls, *outliers),
        BALL_CORRECTIONS: records(f"{columns} voided", *corrections),
    }
    configure({OPEN_FILES: open_files, session.ROWS_PER_TASK: "100"})
    with metered(spark) as metrics:
        merged = derived_tables.merge_corrections(
            spark, write_dataset(tmp_path, tables)
        )
    assert_rows(
        merged.select(*columns.split()),
        [*updates, *balls[season_count:], *outliers[1:]],
    )
    assert metrics["spilled_bytes"] == 0


def test_functional_dependencies_do_not_shuffle_every_cell(spark, configure):
    configure({session.ROWS_PER_TASK: "5000"})
    columns = [f"unique_{i}" for i in range(8)]
    df = spark.range(6000).selectExpr(
        "if(id < 1000, NULL, id div 10) AS `a.key`",
        "7 AS fixed",
        *(f"id AS {c}" for c in columns),
    )
    with metered(spark) as metrics:
        actual = distributions.functional_dependencies(df, ["a.key"]).collect()
    violations = [("a.key", column, 5499, 501, 501 / 6000) for column in columns]
    assert_rows(actual, [("a.key", "fixed", 0, 0, 1.0), *violations])
    assert metrics["shuffled"] < 3 * 6000
