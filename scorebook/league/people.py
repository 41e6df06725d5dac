"""Player identity resolution and team history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from scorebook.functions.dates import parse_date
from scorebook.functions.text import all_not_null, normalise_text, nullify
from scorebook.league.cleaning import filter_valid_appearances
from scorebook.league.dimensions import match_details
from scorebook.operators.components import connected_components
from scorebook.operators.joins import lookup_join
from scorebook.operators.running import number_consecutive_runs, with_offset_values
from scorebook.runtime import scratch
from scorebook.tables import League


def build_team_history(league: League) -> DataFrame:
    """Build an SCD Type 2 history with one row for each of a player's spells with a team.

    A spell is valid from its first match until the next spell's first match. Returning to an
    earlier team starts a new spell. Matches without a valid date are excluded.
    """
    columns = ["player_id", "match_id", "player_team"]
    dated_matches = match_details(league.matches).filter("played_on IS NOT NULL")
    appearances = (
        filter_valid_appearances(league.appearances)
        .filter(all_not_null(*columns))
        .select(*columns)
        .distinct()
        .join(dated_matches.select("match_id", "played_on"), "match_id")
    )
    order_columns = ["played_on", "match_id", "player_team"]
    spells = (
        number_consecutive_runs(
            appearances, ["player_id"], order_columns, "player_team", "spell_no"
        )
        .groupBy("player_id", "spell_no", "player_team")
        .agg(F.min("played_on").alias("valid_from"), count("*").alias("appearances"))
    )
    return with_offset_values(
        spells, ["player_id"], "spell_no", 1, valid_to="valid_from"
    ).select(
        "player_id", "spell_no", "player_team", "valid_from", "valid_to", "appearances"
    )


def resolve_player_identities(league: League) -> DataFrame:
    """Group player ids linked, directly or transitively, by the same name and date of birth.

    ``person_id`` is the minimum id in the group. Ids that share a name and date of birth are each
    linked only to the minimum among them, so n ids produce n edges rather than n squared.
    """
    columns = ["player_id", "player_name", "dob"]
    identity_key = ["name", "born"]
    identities = scratch.written_table(
        league.players.select(*columns)
        .union(filter_valid_appearances(league.appearances).select(*columns))
        .filter("player_id IS NOT NULL")
        .distinct()
        .select("player_id", nullify(normalise_text("player_name")), parse_date("dob"))
        .toDF("player_id", *identity_key),
        "identities",
    )
    shared_identities = (
        identities.groupBy(*identity_key)
        .agg(F.min("player_id").alias("lowest"), F.max("player_id").alias("highest"))
        .filter("lowest < highest")
    )
    edges = lookup_join(identities, shared_identities, how="inner").select(
        "player_id", "lowest"
    )
    aliases = connected_components(edges).toDF("player_id", "person_id")
    resolved_players = (
        identities.select("player_id")
        .distinct()
        .join(aliases, "player_id", "left")
        .withColumn("person_id", coalesce("person_id", "player_id"))
    )
    id_counts = aliases.groupBy("person_id").agg(expr("count(*) + 1 AS id_count"))
    return lookup_join(resolved_players, id_counts).fillna(1, ["id_count"])
