"""Write league tables as-is and read them back, in full or by season partition."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.league.cleaning import curate, nullify_placeholders
from scorebook.operators.frames import union_all
from scorebook.runtime import scratch
from scorebook.schemas import MATCH_INFO, PLAYER, PLAYER_MATCH, TableSpec
from scorebook.sources.dataset import read_league, read_table
from scorebook.sources.lake import PROCESSED, Lake
from scorebook.sources.stored import StoredTable
from scorebook.tables import DEFAULT_SEASON


class WriteStopped(Exception):
    """Raised to simulate a failure during a write."""


def read_all_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all partitions of the stored appearances, including rows with a null season."""
    return _store_table(spark, data_dir, PLAYER_MATCH).read()


def read_season_of_matches(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Read one season of the stored matches; partition pruning skips the other seasons."""
    return _store_table(spark, data_dir, MATCH_INFO).read([season])


def replace_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored raw players with fully cleaned rows and return the table."""
    table = _store_table(spark, data_dir, PLAYER)
    table.replace(
        nullify_placeholders(curate(read_table(spark, data_dir, PLAYER), PLAYER))
    )
    return table.read()


def replace_table_safely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed overwrite between two successful ones; snapshot the players after each."""

    def fail_write(_: DataFrame) -> None:
        raise WriteStopped

    root = Lake.open(spark).root
    raw_df = read_table(spark, data_dir, PLAYER)
    attempts = [
        (raw_df, None),
        (curate(raw_df, PLAYER), fail_write),
        (curate(raw_df, PLAYER), None),
    ]
    snapshots = []
    for attempt, (df, check) in enumerate(attempts, start=1):
        table = Lake(spark, root).table(PROCESSED, PLAYER)
        with suppress(WriteStopped):
            table.replace(df, check)
        stored_df = table.read().select(lit(attempt).alias("attempt"), "*")
        snapshots.append(scratch.written_table(stored_df, "players"))
    return union_all(snapshots)


def replace_season_of_matches(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Overwrite only one season's partition with curated rows and return all stored matches."""
    table = _store_table(spark, data_dir, MATCH_INFO)
    matches = read_league(spark, data_dir).seasons([season]).matches
    table.replace_seasons(curate(matches, MATCH_INFO), [season])
    return table.read()


def _store_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> StoredTable:
    table = Lake.open(spark).table(PROCESSED, spec)
    table.replace(read_table(spark, data_dir, spec))
    return table
