"""Match, player and appearance dimensions, and the denormalised delivery fact table.

Each dimension has one row per key. Conflicting duplicates resolve to the minimum string value and
the earliest valid date.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import parse_date
from scorebook.functions.text import (
    normalise_text,
    nullify,
    strip_replacement_characters,
)
from scorebook.league.cleaning import STYLE_COLUMNS, filter_valid_appearances
from scorebook.operators.joins import lookup_join, aggregate_by_key
from scorebook.runtime import scratch
from scorebook.runtime.session import map_concurrently
from scorebook.schemas import DELIVERY_KEY
from scorebook.tables import League


def match_details(matches: DataFrame) -> DataFrame:
    return aggregate_by_key(
        matches,
        ["match_id"],
        F.min("season_year").alias("season_year"),
        F.min(parse_date("match_date")).alias("played_on"),
        F.min("venue_name").alias("venue_name"),
    )


def player_names(players: DataFrame) -> DataFrame:
    return aggregate_by_key(
        players, ["player_id"], F.min("player_name").alias("player_name")
    )


def player_styles(players: DataFrame) -> DataFrame:
    """Return lowercase batting and bowling styles, without replacement characters or placeholders."""
    return aggregate_by_key(
        players,
        ["player_id"],
        *(
            F.min(nullify(normalise_text(strip_replacement_characters(name)))).alias(
                name
            )
            for name in STYLE_COLUMNS
        ),
    )


def appearance_teams(appearances: DataFrame) -> DataFrame:
    return aggregate_by_key(
        filter_valid_appearances(appearances),
        ["match_id", "player_id"],
        F.min("player_team").alias("player_team"),
    )


def delivery_fact(league: League) -> DataFrame:
    """Enrich deliveries with available match and player details, without adding or dropping rows."""
    teams, names, matches = map_concurrently(
        league.deliveries.sparkSession,
        partial(scratch.written_table, label="dimension"),
        [
            appearance_teams(league.appearances),
            player_names(league.players),
            match_details(league.matches).select("match_id", "played_on", "venue_name"),
        ],
    )
    return lookup_join(
        league.deliveries,
        teams.toDF("match_id", "striker", "striker_team"),
        teams.toDF("match_id", "bowler", "bowler_team"),
        names.toDF("striker", "striker_name"),
        names.toDF("bowler", "bowler_name"),
        matches,
        by_row_count=True,
    ).select(
        *DELIVERY_KEY,
        "season",
        "played_on",
        "venue_name",
        "striker",
        "striker_name",
        "striker_team",
        "bowler",
        "bowler_name",
        "bowler_team",
        "runs_scored",
        "extra_runs",
        "bowler_wicket",
    )
