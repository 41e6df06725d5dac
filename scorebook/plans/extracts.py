"""Extracts of the league tables for exploration, each stored in its own zone."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from scorebook.league.cleaning import UNUSED_COLUMNS, drop_unused_columns
from scorebook.league.sampling import sample_matches
from scorebook.operators.frames import Tables
from scorebook.operators.joins import lookup_join
from scorebook.runtime.session import map_concurrently
from scorebook.schemas import (
    BALL_BY_BALL,
    LEAGUE_TABLES,
    MATCH_INFO,
    PLAYER_MATCH,
    TableSpec,
)
from scorebook.sources.lake import NARROWED, SAMPLE, SNAPSHOT, Lake
from scorebook.tables import League


def snapshot_raw_zone(lake: Lake) -> Tables:
    """Store the raw CSV files as five typed tables: uncleaned, unpartitioned, with all seasons."""
    return _store_tables(lake, SNAPSHOT, LEAGUE_TABLES, lake.raw().table)


def store_pruned_tables(lake: Lake, league: League) -> Tables:
    """Store matches, appearances and deliveries without their unused columns."""
    return _store_tables(
        lake,
        NARROWED,
        list(UNUSED_COLUMNS),
        lambda spec: drop_unused_columns(league.table(spec), spec),
    )


def store_sample(
    lake: Lake, league: League, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Store all rows for a season-stratified match sample; return the matches with row counts."""
    sampled = lake.store(SAMPLE, "picks", sample_matches(league.matches, one_in, seed))

    def filter_to_sample(spec: TableSpec) -> DataFrame:
        df = lookup_join(
            league.table(spec), sampled.select("match_id"), how="left_semi"
        )
        return df.selectExpr(*spec.names)

    stored = _store_tables(
        lake, SAMPLE, [MATCH_INFO, PLAYER_MATCH, BALL_BY_BALL], filter_to_sample
    )
    tables = {
        "deliveries": stored[BALL_BY_BALL.name],
        "appearances": stored[PLAYER_MATCH.name],
    }
    summary = sampled
    for name, df in tables.items():
        counts = df.groupBy("match_id").agg(count("*").alias(name))
        summary = summary.join(counts, "match_id", "left")
    return summary.select(*sampled.columns, *tables).fillna(0, list(tables))


def _store_tables(
    lake: Lake,
    zone: str,
    specs: Sequence[TableSpec],
    get_table: Callable[[TableSpec], DataFrame],
) -> Tables:
    def store(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, lake.store(zone, spec.name, get_table(spec))

    return dict(map_concurrently(lake.spark, store, specs))
