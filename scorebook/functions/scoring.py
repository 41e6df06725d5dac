"""Per-delivery scoring expressions. Null runs and extras count as 0 throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, try_divide, when

from scorebook.functions.text import as_column

# Structure of a T20 innings.
BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
POWERPLAY_OVERS = 6
LAST_MIDDLE_OVER = 15

_INT_RANGE = 2**32


def bat_runs() -> Column:
    """Return the runs credited to the striker."""
    return expr("coalesce(bigint(runs_scored), 0)")


def team_runs() -> Column:
    """Return the runs added to the batting team's total."""
    return expr("coalesce(bigint(runs_scored), 0) + coalesce(extra_runs, 0)")


def conceded_runs() -> Column:
    """Return the runs charged to the bowler."""
    return expr("coalesce(bigint(runs_scored), 0) + coalesce(bowler_extras, 0)")


def is_legal_ball() -> Column:
    """Return whether the delivery counts towards the over (neither a wide nor a no-ball)."""
    return expr("coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0")


def is_dot_ball() -> Column:
    """Return whether the striker scored no runs off the bat, regardless of extras."""
    return expr("runs_scored = 0")


def is_scoreless() -> Column:
    """Return whether the delivery produced no runs, including extras."""
    return is_dot_ball() & (team_runs() == 0)


def is_boundary() -> Column:
    return expr("runs_scored IN (4, 6)")


def phase() -> Column:
    """Return the innings phase of the delivery's over: powerplay, middle or death."""
    over = col("over_id")
    return (
        when(over <= POWERPLAY_OVERS, "powerplay")
        .when(over <= LAST_MIDDLE_OVER, "middle")
        .when(over > LAST_MIDDLE_OVER, "death")
    )


def runs_per_over(runs: Column | str, legal_balls: Column | str) -> Column:
    """Compute a run rate or economy rate, or null if there are no legal balls."""
    return try_divide(as_column(runs) * BALLS_PER_OVER, legal_balls)


def ball_sort_key() -> Column:
    """Encode (over_id, ball_id) as a single bigint with the same sort order.

    Spark uses hash aggregation for the min or max of a number, but sort aggregation for a struct.
    """
    return expr(f"shiftleft(bigint(over_id), 32) | (ball_id + {_INT_RANGE // 2})")


def decode_ball_sort_key(sort_key: Column | str) -> tuple[Column, Column]:
    """Decode a :func:`ball_sort_key` value into its over_id and ball_id."""
    ball_id = pmod(sort_key, lit(_INT_RANGE)) - _INT_RANGE // 2
    return shiftright(sort_key, 32).cast("int"), ball_id.cast("int")
