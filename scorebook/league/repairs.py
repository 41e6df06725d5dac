"""Repair missing or incorrect ids and seasons in deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from scorebook.league.cleaning import filter_valid_appearances
from scorebook.operators.joins import lookup_join
from scorebook.operators.sieve import split_by_bloom_filter
from scorebook.runtime import scratch
from scorebook.tables import League

# Maps each player column of a delivery to the column holding that appearance's surrogate key.
_ROW_KEYS = {
    "striker": "striker_match_sk",
    "non_striker": "nonstriker_match_sk",
    "bowler": "bowler_match_sk",
}


def repair_deliveries(league: League) -> DataFrame:
    """Repair each delivery's match id, player ids and season where the correct value is unambiguous.

    A missing match id is filled from the striker's appearance. Player ids are then looked up from
    appearances in that match, and the season is set to the strict majority of the non-null seasons
    in the match's deliveries. ``repaired_cells`` counts the changed values. No rows are added or
    dropped, and a second run makes no further repairs.
    """
    deliveries = league.deliveries
    appearances = filter_valid_appearances(league.appearances)
    matches = _get_unambiguous_values(appearances, ["player_match_sk"], "match_id")
    players = _get_unambiguous_values(
        appearances, ["player_match_sk", "match_id"], "player_id"
    )
    without_match_id = deliveries.filter("match_id IS NULL").drop("match_id")
    with_match_id = deliveries.filter("match_id IS NOT NULL").withColumn(
        "repaired_cells", lit(0)
    )
    backfilled = lookup_join(
        without_match_id, matches.toDF(_ROW_KEYS["striker"], "match_id")
    ).withColumn("repaired_cells", expr("int(match_id IS NOT NULL)"))
    backfilled = scratch.written_table(backfilled, "recovered")
    seasons = _get_majority_seasons(with_match_id.unionByName(backfilled))
    repair_candidates, valid_deliveries = _split_repair_candidates(
        with_match_id, players, seasons
    )

    player_lookups = [
        players.toDF(key, "match_id", f"true_{role}") for role, key in _ROW_KEYS.items()
    ]
    repaired_columns = {
        name: coalesce(f"true_{name}", name) for name in (*_ROW_KEYS, "season")
    }
    change_flags = [
        (~value.eqNullSafe(col(name))).cast("int")
        for name, value in repaired_columns.items()
    ]
    return (
        lookup_join(repair_candidates.unionByName(backfilled), *player_lookups, seasons)
        .withColumns(
            {
                **repaired_columns,
                "repaired_cells": sum(change_flags, col("repaired_cells")),
            }
        )
        .selectExpr(*dict.fromkeys([*deliveries.columns, "repaired_cells"]))
        .unionByName(valid_deliveries)
    )


def _split_repair_candidates(
    deliveries: DataFrame, players: DataFrame, seasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those that may conflict with the lookups and those needing no repair.

    A match's deliveries repeat the same few players and seasons, so only distinct values are checked.
    """
    stack_args = ", ".join(f"{key}, {role}" for role, key in _ROW_KEYS.items())
    player_mismatches = (
        deliveries.selectExpr(
            "match_id", f"stack({len(_ROW_KEYS)}, {stack_args}) AS (row_key, player)"
        )
        .distinct()
        .join(
            players.toDF("row_key", "match_id", "true_player"), ["row_key", "match_id"]
        )
        .filter("player IS DISTINCT FROM true_player")
        .select(xxhash64("match_id", "row_key", "player").alias("hash"))
    )
    season_hash = xxhash64("match_id", "season")
    season_mismatches = (
        deliveries.select("match_id", "season")
        .distinct()
        .join(seasons.dropna(), "match_id")
        .filter("season IS DISTINCT FROM true_season")
        .select(season_hash)
    )
    mismatch_hashes = scratch.written_table(
        player_mismatches.union(season_mismatches), "wrong"
    )
    player_hashes = [xxhash64("match_id", key, role) for role, key in _ROW_KEYS.items()]
    return split_by_bloom_filter(
        deliveries, mismatch_hashes, *player_hashes, season_hash
    )


def _get_unambiguous_values(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return the keys with exactly one distinct non-null value of ``column``, and that value."""
    bounds = df.groupBy(*keys).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    return scratch.written_table(bounds.filter("low = high").drop("high"), "agreed")


def _get_majority_seasons(deliveries: DataFrame) -> DataFrame:
    return scratch.written_table(
        deliveries.select("match_id", "season")
        .dropna()
        .groupBy("match_id", "season")
        .count()
        .groupBy("match_id")
        .agg(
            expr(
                "if(2 * max(count) > sum(count), max_by(season, count), NULL) AS true_season"
            )
        ),
        "seasons",
    )
