"""Fielding statistics and consistency checks for dismissals.

A delivery records a dismissal twice: as text in ``out_type``, and as one flag per dismissal type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from scorebook.functions.text import all_not_null, normalise_text, nullify
from scorebook.league.dimensions import player_names
from scorebook.tables import League

# For each flag, the values of out_type (in lower case) for which it should be true.
OUT_TYPES_BY_FLAG = {
    "caught": ("caught", "keeper catch"),
    "bowled": ("bowled",),
    "run_out": ("run out",),
    "lbw": ("lbw",),
    "retired_hurt": ("retired hurt",),
    "stumped": ("stumped",),
    "caught_and_bowled": ("caught and bowled",),
    "hit_wicket": ("hit wicket",),
    "obstructingfeild": ("obstructing the field",),
    "bowler_wicket": (
        "caught",
        "keeper catch",
        "bowled",
        "lbw",
        "stumped",
        "caught and bowled",
        "hit wicket",
    ),
    "keeper_catch": ("keeper catch",),
}


def audit_dismissal_flags(deliveries: DataFrame) -> DataFrame:
    """Compare each flag with ``out_type`` to show what dropping the flag column would lose.

    ``only_record_rows`` counts true flags with no ``out_type``. ``unsupported_rows`` counts true
    flags that contradict it, ``missed_rows`` counts false flags that contradict it, and
    ``unrecorded_rows`` counts null flags.
    """
    flags = array(
        *(
            struct(
                lit(flag).alias("flag"),
                col(flag).alias("set"),
                _out_type_matches_flag(flag).alias("due"),
            )
            for flag in OUT_TYPES_BY_FLAG
        )
    )
    conditions = {
        "true_rows": "set",
        "only_record_rows": "set AND due IS NULL",
        "unsupported_rows": "set AND NOT due",
        "missed_rows": "due AND NOT set",
        "unrecorded_rows": "set IS NULL",
    }
    return (
        # There are few distinct combinations, so pre-aggregating leaves few rows to unpivot.
        deliveries.groupBy("out_type", *OUT_TYPES_BY_FLAG)
        .count()
        .select("count", inline(flags))
        .groupBy("flag")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def fielding_records(league: League) -> DataFrame:
    """Count each fielder's catches, stumpings and run-outs per season, including duplicate rows.

    The dismissal type comes from its flag, falling back to ``out_type`` if the flag is null. A
    caught-and-bowled dismissal is credited to the bowler as a catch.
    """

    def is_dismissal_type(flag: str) -> Column:
        return coalesce(flag, _out_type_matches_flag(flag), lit(False))

    is_caught_and_bowled = is_dismissal_type("caught_and_bowled")
    records = (
        league.deliveries.filter("player_out IS NOT NULL")
        .withColumn(
            "player_id",
            when(is_caught_and_bowled, col("bowler")).otherwise(col("fielders")),
        )
        .filter(all_not_null("season", "player_id"))
        .groupBy("season", "player_id")
        .agg(
            count_if(is_dismissal_type("caught") | is_caught_and_bowled).alias(
                "catches"
            ),
            count_if(is_dismissal_type("stumped")).alias("stumpings"),
            count_if(is_dismissal_type("run_out")).alias("run_outs"),
        )
    )
    return records.join(player_names(league.players), "player_id", "left").select(
        "season", "player_id", "player_name", "catches", "stumpings", "run_outs"
    )


def _out_type_matches_flag(flag: str) -> Column:
    """Return whether ``out_type`` implies the flag, or null if it is missing or a placeholder."""
    return nullify(normalise_text("out_type")).isin(*OUT_TYPES_BY_FLAG[flag])
