"""Stratified sampling of whole matches to produce a small, consistent dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from scorebook.league.dimensions import match_details
from scorebook.operators.joins import with_group_totals
from scorebook.operators.running import with_row_number


def sample_matches(matches: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly one in every ``one_in`` matches per season, rounded up.

    Matches are ranked by a seeded hash of their id, so the sample is uniform and independent of
    row order. Matches with a null season are sampled as a separate group.
    """
    season_matches = match_details(matches.filter("match_id IS NOT NULL")).select(
        "season_year", "match_id"
    )
    sample_hash = xxhash64("match_id", lit(seed))
    ranked_matches = with_row_number(
        season_matches, ["season_year"], [sample_hash, "match_id"], "pick_no"
    )
    sample_size = expr(f"(count(*) + {one_in - 1}) div {one_in} AS quota")
    return (
        with_group_totals(ranked_matches, ["season_year"], sample_size)
        .filter("pick_no <= quota")
        .select("season_year", "pick_no", "match_id")
    )
