"""Reconcile recorded match results with the results derived from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    grouping,
    isnull,
    struct,
    when,
)

from scorebook.functions.scoring import WICKETS_PER_INNINGS, team_runs
from scorebook.functions.text import normalise_text
from scorebook.operators.dedup import distinct_rows
from scorebook.operators.joins import lookup_join, aggregate_by_key
from scorebook.schemas import DELIVERY_KEY
from scorebook.tables import League

_INNINGS_KEY = ["match_id", "innings_no"]


def result_audit(league: League) -> DataFrame:
    """Compare each distinct recorded result with the winner and margin derived from deliveries.

    Identical deliveries are deduplicated. The margin is in runs if the team batting first won, and
    in wickets remaining if the other team did. Ties are decided by the tie-break innings and have
    no margin.
    """
    innings = struct("runs", "wickets", "side")
    derived_results = aggregate_by_key(
        _summarise_innings(league),
        ["match_id"],
        *(
            F.max(when(col("innings_no") == n, innings)).alias(f"i{n}")
            for n in (1, 2, 3, 4)
        ),
    ).selectExpr(
        "match_id",
        "i1.runs AS first_runs",
        "i2.runs AS second_runs",
        f"if(i1.runs = i2.runs, {_leading_team_sql('i3', 'i4')}, {_leading_team_sql('i1', 'i2')}) AS derived_winner",
        f"""CASE WHEN i1.runs > i2.runs THEN i1.runs - i2.runs
                 WHEN i1.runs < i2.runs THEN {WICKETS_PER_INNINGS} - i2.wickets
            END AS derived_margin""",
    )
    audit_status = (
        when(expr("coalesce(match_winner, 'NULL') = 'NULL'"), "no_result")
        .when(isnull("derived_winner"), "undecided")
        .when(
            normalise_text("match_winner") != normalise_text("derived_winner"),
            "winner_differs",
        )
        .when(~equal_null("win_margin", "derived_margin"), "margin_differs")
        .otherwise("agrees")
    )
    recorded_results = league.matches.select(
        "match_id", "match_winner", "win_margin"
    ).distinct()
    return (
        recorded_results.filter("match_id IS NOT NULL")
        .join(derived_results, "match_id", "left")
        .withColumn("verdict", audit_status)
    )


def _summarise_innings(league: League) -> DataFrame:
    """Return each innings' runs, distinct batters dismissed and most frequent batting team."""
    deliveries = distinct_rows(
        league.deliveries.filter("innings_no BETWEEN 1 AND 4"), DELIVERY_KEY
    )
    is_team_grouping = grouping("battingteam_sk") == 0
    # Grouping sets aggregate each innings by batting team and by dismissed batter in one pass.
    totals = deliveries.groupingSets(
        [[*_INNINGS_KEY, "battingteam_sk"], [*_INNINGS_KEY, "player_out"]],
        *_INNINGS_KEY,
        "battingteam_sk",
        "player_out",
    ).agg(
        is_team_grouping.alias("by_side"),
        F.sum(team_runs()).alias("runs"),
        count("*").alias("balls"),
    )
    team_mode_sql = (
        "min(struct(-balls, battingteam_sk)) FILTER (WHERE battingteam_sk IS NOT NULL)"
    )
    innings = totals.groupBy(*_INNINGS_KEY).agg(
        expr("sum(runs) FILTER (WHERE by_side) AS runs"),
        count("player_out").alias("wickets"),
        expr(team_mode_sql)["battingteam_sk"].alias("team_sk"),
    )
    return lookup_join(
        innings, league.teams.groupBy("team_sk").agg(F.min("team_name").alias("side"))
    )


def _leading_team_sql(first_innings: str, second_innings: str) -> str:
    return (
        f"CASE WHEN {first_innings}.runs > {second_innings}.runs THEN {first_innings}.side"
        f" WHEN {first_innings}.runs < {second_innings}.runs THEN {second_innings}.side END"
    )
