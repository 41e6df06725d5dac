"""Audit the league tables for data that curation and reports would drop, duplicate or misstate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, explode, expr, when

from scorebook.functions.dates import is_well_formed_date, parse_date
from scorebook.functions.scoring import BALLS_PER_OVER, OVERS_PER_INNINGS, is_legal_ball
from scorebook.functions.text import (
    all_not_null,
    is_null_like,
    strip_replacement_characters,
)
from scorebook.league.cleaning import DATE_COLUMNS, filter_valid_appearances
from scorebook.league.reports import APPEARANCE_KEY, MATCH_KEY, SEASON, striker_totals
from scorebook.operators.frames import union_with_label, sum_columns
from scorebook.operators.joins import lookup_join, aggregate_by_key
from scorebook.operators.quality import ForeignKey, audit_foreign_keys
from scorebook.runtime import scratch
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY, PLAYER_MATCH
from scorebook.tables import League

# Player attributes that are duplicated on every appearance row.
DENORMALISED_PLAYER_COLUMNS = (
    "player_name",
    "dob",
    "batting_hand",
    "bowling_skill",
    "country_name",
)

_EXTRAS = ("wides", "legbyes", "byes", "noballs", "penalty")
_MAX_RUNS_PER_BALL = 7


def delivery_violations() -> dict[str, Column]:
    """Map each scoring rule's name to a predicate that is true when a delivery violates it."""
    itemised_extras = " + ".join(f"coalesce(bigint({name}), 0)" for name in _EXTRAS)
    return {
        "missing_key": ~all_not_null(*DELIVERY_KEY),
        "over_range": expr(f"over_id NOT BETWEEN 1 AND {OVERS_PER_INNINGS}"),
        "runs_range": expr(f"runs_scored NOT BETWEEN 0 AND {_MAX_RUNS_PER_BALL}"),
        "extras_sum": expr(f"coalesce(extra_runs, 0) != {itemised_extras}"),
        "same_batter": expr("striker = non_striker"),
        "wicket_without_batter": expr("bowler_wicket AND player_out IS NULL"),
    }


def count_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Count the quarantined rows per delivery key and violated rule."""
    return (
        quarantined.select(*DELIVERY_KEY, explode("broken_rules").alias("rule_name"))
        .groupBy(*DELIVERY_KEY, "rule_name")
        .agg(count("*").alias("bad_rows"))
    )


def audit_date_parsing(league: League) -> DataFrame:
    """Count the valid, impossible, missing and malformed values in each date column."""
    parse_status = (
        when(col("day").isNotNull(), "valid")
        .when(is_well_formed_date("text"), "impossible")
        .when(is_null_like("text"), "missing")
        .otherwise("malformed")
    )
    parsed_date = parse_date("text")

    def audit_column(df: DataFrame, column: str) -> DataFrame:
        # Date columns have low cardinality, so parse each distinct string only once.
        value_counts = df.groupBy(col(column).alias("text")).count()
        classified = value_counts.withColumn("day", parsed_date).withColumn(
            "verdict", parse_status
        )
        return classified.selectExpr(
            f"'{column}' AS column_name",
            *(
                f"coalesce(sum(if(verdict = '{status}', count, 0)), 0) AS {status}_rows"
                for status in ("valid", "impossible", "missing", "malformed")
            ),
            "min(day) AS earliest",
            "max(day) AS latest",
        )

    return union_with_label(
        {
            spec.name: audit_column(league.table(spec), column)
            for spec, column in DATE_COLUMNS.items()
        }
    )


def audit_referential_integrity(league: League) -> DataFrame:
    """Check each foreign key the reports rely on for orphan rows and rows with multiple parents."""
    deliveries = league.deliveries
    matches = league.matches.select("match_id")
    appearances = filter_valid_appearances(league.appearances).select(
        "match_id", "player_id"
    )
    players = league.players.select("player_id")
    return audit_foreign_keys(
        {
            "ball_to_match": ForeignKey(deliveries.select("match_id"), matches),
            "ball_to_striker": ForeignKey(
                deliveries.select("match_id", "striker"), appearances
            ),
            "ball_to_bowler": ForeignKey(
                deliveries.select("match_id", "bowler"), appearances
            ),
            "appearance_to_player": ForeignKey(
                appearances.select("player_id"), players
            ),
            "appearance_to_match": ForeignKey(appearances.select("match_id"), matches),
        }
    )


def reconcile_reported_runs(league: League) -> DataFrame:
    """Break down, per season, the runs dropped or duplicated by the top-scorers report's joins."""
    appearances = filter_valid_appearances(league.appearances).groupBy(*APPEARANCE_KEY)
    player_totals = (
        striker_totals(league.deliveries.filter("season IS NOT NULL"))
        .join(
            appearances.agg(expr("count(*) AS appearance_rows")), APPEARANCE_KEY, "left"
        )
        .join(
            aggregate_by_key(league.matches, MATCH_KEY, expr("count(*) AS match_rows")),
            MATCH_KEY,
            "left",
        )
        .fillna(0, ["runs", "appearance_rows", "match_rows"])
        .groupBy(SEASON, "player_id")
        .agg(
            expr("sum(runs) AS raw"),
            expr("sum(if(match_rows = 0, runs, 0)) AS no_match"),
            expr(
                "sum(if(match_rows > 0 AND appearance_rows = 0, runs, 0)) AS no_appearance"
            ),
            expr("sum(runs * match_rows * appearance_rows) AS paired"),
        )
    )
    player_counts = aggregate_by_key(
        league.players, ["player_id"], expr("count(*) AS player_rows")
    )
    loss_columns = ["lost_no_match", "lost_no_appearance", "lost_no_player"]
    return (
        player_totals.join(player_counts, "player_id", "left")
        .groupBy(SEASON)
        .agg(
            expr("sum(raw) AS raw_runs"),
            expr("sum(no_match) AS lost_no_match"),
            expr("sum(no_appearance) AS lost_no_appearance"),
            expr(
                "sum(nvl2(player_rows, 0, raw - no_match - no_appearance)) AS lost_no_player"
            ),
            expr("sum(paired * coalesce(player_rows, 0)) AS reported_runs"),
        )
        .selectExpr(
            f"{SEASON} AS season",
            "raw_runs",
            *loss_columns,
            f"reported_runs + {' + '.join(loss_columns)} - raw_runs AS added_by_repeats",
            "reported_runs",
        )
    )


def audit_season_labels(league: League) -> DataFrame:
    """Count deliveries and appearances whose season differs from every row of their match.

    Season is part of the reports' join key, so these rows are dropped even though the match exists.
    ``match_season`` is the earliest season recorded for the match, or null if it has none.
    """
    child_keys = union_with_label(
        {
            BALL_BY_BALL.name: league.deliveries.selectExpr(
                "match_id", f"season AS {SEASON}"
            ),
            PLAYER_MATCH.name: filter_valid_appearances(league.appearances).select(
                *MATCH_KEY
            ),
        }
    )
    matches = league.matches.filter(all_not_null("match_id"))
    return (
        child_keys.groupBy("table_name", *MATCH_KEY)
        .count()
        .join(matches.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti")
        .join(
            matches.groupBy("match_id").agg(F.min(SEASON).alias("match_season")),
            "match_id",
        )
        .groupBy("table_name", "match_season", col(SEASON).alias("labelled_season"))
        .agg(count("*").alias("match_count"), F.sum("count").alias("row_count"))
    )


def appearance_conflicts(league: League) -> DataFrame:
    """Find appearance attribute values that match none of the player's rows in the player table.

    Players missing from the player table are excluded.
    """
    player_columns = ["player_id", *DENORMALISED_PLAYER_COLUMNS]
    players = league.players.selectExpr(
        *player_columns, "0 AS appearances", "1 AS listings"
    )
    appearances = filter_valid_appearances(league.appearances).selectExpr(
        *player_columns, "1", "0"
    )
    cleaned_value = strip_replacement_characters("text").alias("appearance_value")
    unmatched_values = scratch.checkpoint(
        players.union(appearances)
        # A player's attributes rarely vary between appearances, so aggregate before unpivoting.
        .groupBy(*player_columns)
        .agg(*sum_columns("appearances", "listings"))
        .unpivot(
            ["player_id", "appearances", "listings"],
            DENORMALISED_PLAYER_COLUMNS,
            "attribute",
            "text",
        )
        .groupBy("player_id", "attribute", cleaned_value)
        .agg(*sum_columns("appearances", "listings"))
        .filter("listings = 0")
        .drop("listings")
    )
    return lookup_join(
        unmatched_values, league.players.select("player_id").distinct(), how="left_semi"
    )


def find_incomplete_overs(deliveries: DataFrame) -> DataFrame:
    """Find overs with gaps in their ball numbers, or with too many or too few legal balls.

    The last over of an innings is allowed to end early.
    """
    over_key = ["match_id", "innings_no", "over_id"]
    last_over = F.max("over_id").over(Window.partitionBy("match_id", "innings_no"))
    # Track ball numbers in 64-bit bitmasks, so tasks hold one row per over instead of per ball.
    ball_mask = expr("shiftleft(1L, ball_id % 64)")
    return (
        deliveries.filter(all_not_null(*over_key))
        .filter("ball_id >= 1")
        .groupBy(*over_key, expr("ball_id div 64 AS word"))
        .agg(
            bit_or(ball_mask).alias("seen"),
            bit_or(when(is_legal_ball(), 0).otherwise(ball_mask)).alias("illegal"),
            F.max("ball_id").alias("highest"),
        )
        .groupBy(*over_key)
        .agg(
            expr("sum(bit_count(seen)) AS balls"),
            expr("max(highest) - sum(bit_count(seen)) AS missing_balls"),
            expr("sum(bit_count(seen & ~illegal)) AS legal_balls"),
        )
        .withColumn("is_last", col("over_id") == last_over)
        .filter(f"""missing_balls > 0 OR legal_balls > {BALLS_PER_OVER}
                OR (legal_balls < {BALLS_PER_OVER} AND NOT is_last)""")
    )
