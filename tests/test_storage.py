from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from scorebook.runtime import filesystem, scratch
from scorebook.schemas import TableSpec
from scorebook.sources.stored import StoredTable
from tests.builders import data_files, frame, records
from tests.compare import assert_rows

SCORES = TableSpec(
    "scores", {"id": "bigint", "season": "int", "runs": "int"}, ("id",), "season"
)
CHANGES = TableSpec("changes", {**SCORES.columns, "deleted": "boolean"})
UNCHANGED = [(2, 2009, 20), (3, 2010, 30), (None, 2011, 5)]
STORED = [(1, 2008, 10), (1, 2009, 11), (4, None, 40), *UNCHANGED]
AFTER_CHANGES = [(1, 2012, 0), (9, 2009, 9), *UNCHANGED]


def scores(spark, *rows):
    return frame(spark, SCORES, records("id season runs", *rows))


def failing_scores(spark):
    df = spark.range(4, numPartitions=2)
    return df.selectExpr("id", "2009 AS season", "int(1 div (id - 3)) AS runs")


@contextmanager
def stopping_after(renames, monkeypatch):
    allowed_renames = iter([True] * renames)

    def move_or_interrupt(spark, source, target, move=filesystem.move):
        if not next(allowed_renames, False):
            raise KeyboardInterrupt
        move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", move_or_interrupt)
        yield


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "scores"), SCORES)
    stored_table.replace(scores(spark, *STORED))
    return stored_table


@pytest.fixture
def changes(spark):
    """Move id 1 to a new season, delete id 4 and insert id 9, leaving 2010 and 2011 unchanged."""
    rows = [(1, 2012, 0, False), (4, 0, 0, True), (9, 2009, 9, False)]
    return frame(spark, CHANGES, records("id season runs deleted", *rows))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_read_round_trip(spark, tmp_path, file_format):
    stored_table = StoredTable(
        spark, f"file://{tmp_path}/with space", SCORES, file_format
    )
    stored_table.replace(scores(spark, *STORED))
    assert_rows(stored_table.read(), STORED)
    assert_rows(stored_table.read([2010, None]), [(3, 2010, 30), (4, None, 40)])
    assert_rows(stored_table.read([]), [])


def test_replace_drops_other_partitions_even_in_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(scores(spark, (7, 2008, 70)))
    assert_rows(table.read(), [(7, 2008, 70)])


def test_replace_seasons_preserves_files_in_other_partitions(spark, table):
    other_files = data_files(table.path) - data_files(f"{table.path}/season=2009")
    assert table.replace_seasons(scores(spark, (7, 2009, 70))) == {2009}
    assert other_files <= data_files(table.path)
    assert_rows(table.read([2009]), [(7, 2009, 70)])


@pytest.mark.parametrize("season", [2009, 2010, None])
def test_replace_season_ignores_rows_from_other_seasons(spark, table, season):
    input_rows = [(7, 2009, 70), (8, 2008, 80), (9, None, 90)]
    table.replace_season(scores(spark, *input_rows), season)
    unchanged_rows = [row for row in STORED if row[1] != season]
    assert_rows(
        table.read(), unchanged_rows + [row for row in input_rows if row[1] == season]
    )


def test_empty_load_clears_partitions_and_leaves_table_readable(spark, table):
    table.replace_seasons(scores(spark), table.seasons())
    assert_rows(table.read(), [])
    assert spark.read.parquet(table.path).columns == ["id", "runs", "season"]


def test_failed_load_preserves_existing_partition(spark, table):
    df = scores(spark, (7, 2009, 70)).repartition(2)
    with pytest.raises(PySparkException):
        table.replace_seasons(
            df.selectExpr("id", "season", "int(runs div 0) AS runs"), [2009]
        )
    assert_rows(table.read(), STORED)


def test_failed_overwrite_preserves_existing_table_or_partitions(spark, table, lake):
    lake.store_sections("zone", "scores", table.read(), "season")
    with pytest.raises(PySparkException):
        table.replace(failing_scores(spark))
    with pytest.raises(PySparkException):
        lake.store_sections("zone", "scores", failing_scores(spark), "season")
    assert_rows(table.read(), STORED)
    assert_rows(lake.read("zone", "scores").select(*SCORES.names), STORED)


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_next_read_completes_interrupted_swap(spark, table, monkeypatch, renames):
    with stopping_after(renames, monkeypatch):
        table.replace(scores(spark, (7, 2008, 70)))
    assert_rows(table.read(), [(7, 2008, 70)])
    (history_dir,) = Path(table.path).parent.glob("_history/scores/*/replaced")
    assert_rows(StoredTable(spark, str(history_dir), SCORES).read(), STORED)


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, table, monkeypatch, renames
):
    new_rows = [(7, 2009, 70), (8, 2013, 80)]
    with stopping_after(renames, monkeypatch):
        table.append(scores(spark, *new_rows), "monday")
    for _ in range(2):
        table.append(scores(spark, *new_rows), "monday")
    assert_rows(table.read(), STORED + new_rows)


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(table, changes):
    other_files = data_files(f"{table.path}/season=2010") | data_files(
        f"{table.path}/season=2011"
    )
    for _ in range(2):
        table.upsert(changes)
        assert_rows(table.read(), AFTER_CHANGES)
    assert other_files <= data_files(table.path)
    assert not data_files(Path(table.path).with_name("_staging"))


@pytest.mark.parametrize("renames", [0, 1, 3, 7])
def test_upsert_interrupted_during_swap_recovers_without_data_loss(
    spark, table, changes, monkeypatch, renames
):
    with stopping_after(renames, monkeypatch):
        table.upsert(changes)
    assert_rows(table.read(), AFTER_CHANGES)
    table.upsert(changes)
    assert_rows(table.read(), AFTER_CHANGES)

    # Recovery must not republish the recovered rows and overwrite a later load.
    table.replace_seasons(scores(spark, (7, 2009, 70)))
    table.recover()
    assert_rows(table.read([2009]), [(7, 2009, 70)])


def test_owned_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep").touch()
    with filesystem.owned_folder(spark, str(tmp_path), "work") as work_dir:
        filesystem.touch(spark, f"{work_dir}/file")
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR)
    files_before = data_files(checkpoint_dir)
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert data_files(checkpoint_dir) - files_before
    assert Path(scratch.new_scratch_path(spark, "work")).parent == Path(checkpoint_dir)


def test_cluster_without_checkpoint_directory_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
