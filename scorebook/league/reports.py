"""The five season reports.

Reports follow inner-join semantics: a delivery counts once for every combination of match,
appearance and player rows it joins to within its season. Deliveries are aggregated before any join
and the totals are multiplied by the number of matching rows, which avoids join skew even if one
batter faces a third of all balls. Every report groups by season, so one pass can compute a single
season or all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from scorebook.functions.scoring import POWERPLAY_OVERS
from scorebook.league.cleaning import filter_valid_appearances
from scorebook.operators.frames import sum_columns
from scorebook.operators.joins import weighted_join
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH, TableSpec
from scorebook.tables import League

REPORT_INPUTS = (PLAYER, MATCH_INFO, PLAYER_MATCH, BALL_BY_BALL)

SEASON = "season_year"
MATCH_KEY = [SEASON, "match_id"]
APPEARANCE_KEY = [*MATCH_KEY, "player_id"]

# A player's totals in a match: runs (null if all values are null), deliveries with non-null runs,
# and all deliveries.
MEASURE_COLUMNS = ["runs", "scored", "deliveries"]


def striker_totals(
    deliveries: DataFrame, *, with_innings_batted: bool = False
) -> DataFrame:
    extra_aggs = (
        [expr("count(DISTINCT innings_no) AS innings_batted")]
        if with_innings_batted
        else []
    )
    return _player_totals(deliveries, "striker", *extra_aggs)


def bowler_totals(deliveries: DataFrame) -> DataFrame:
    return _player_totals(
        deliveries,
        "bowler",
        expr("count(bowler_wicket) AS total_wickets"),
        expr("count_if(bowler_wicket) AS wickets_taken"),
    )


def match_totals(deliveries: DataFrame) -> DataFrame:
    per_match = deliveries.groupBy(col("season").alias(SEASON), "match_id")
    return per_match.agg(expr("sum(runs_scored) AS runs"))


def match_scores(league: League) -> DataFrame:
    """Return the total ``runs`` of each match, with one row per venue listed for it."""
    totals = match_totals(league.deliveries)
    return weighted_join(
        totals, league.matches, MATCH_KEY, ["runs"], carry=["venue_name"]
    )


def powerplay(deliveries: DataFrame, last_over: int = POWERPLAY_OVERS) -> DataFrame:
    return deliveries.filter(col("over_id") <= last_over)


def filter_matches_with_toss(matches: DataFrame) -> DataFrame:
    return matches.filter("toss_name IS NOT NULL")


def get_winning_teams(matches: DataFrame) -> DataFrame:
    """Return each match row's winner, renamed to ``player_team`` for joining to appearances."""
    return matches.select(*MATCH_KEY, "match_winner").withColumnRenamed(
        "match_winner", "player_team"
    )


def toss_outcome() -> Column:
    """Return Won if the toss winner is the match winner, or Lost if they differ or either is null."""
    return when(expr("toss_winner = match_winner"), "Won").otherwise("Lost")


def top_scorers(league: League, *, by_id: bool = False) -> DataFrame:
    """Sum runs off the bat per batter name. ``by_id`` separates players with the same name."""
    runs = striker_totals(league.deliveries).select(*APPEARANCE_KEY, "runs")
    runs = weighted_join(
        runs, filter_valid_appearances(league.appearances), APPEARANCE_KEY, ["runs"]
    )
    runs = weighted_join(runs, league.matches, MATCH_KEY, ["runs"])
    return _aggregate_by_player(runs, league.players, ["runs"], by_id).selectExpr(
        *_player_group_keys(by_id), SEASON, "runs AS total_runs"
    )


def compute_scorer_join_fanout(league: League) -> DataFrame:
    """Return how many times :func:`top_scorers` counts each run, per appearance and player name."""
    per_appearance = filter_valid_appearances(league.appearances).groupBy(
        *APPEARANCE_KEY
    )
    fanout = per_appearance.agg(count("*").alias("pairings"))
    fanout = weighted_join(fanout, league.matches, MATCH_KEY, ["pairings"])
    return weighted_join(
        fanout, league.players, ["player_id"], ["pairings"], ["player_name"]
    )


def powerplay_economy(
    league: League,
    *,
    last_over: int = POWERPLAY_OVERS,
    min_deliveries: int = 1,
    by_id: bool = False,
    with_wickets_taken: bool = False,
) -> DataFrame:
    """Compute mean runs off the bat per delivery up to ``last_over``, per bowler name.

    ``total_wickets`` counts the deliveries whose wicket flag is non-null, whether true or false.
    ``with_wickets_taken`` adds the count of those where it is true.
    """
    measures = [*MEASURE_COLUMNS, "total_wickets", "wickets_taken"]
    totals = bowler_totals(powerplay(league.deliveries, last_over))
    totals = weighted_join(
        totals, filter_valid_appearances(league.appearances), APPEARANCE_KEY, measures
    )
    return (
        _aggregate_by_player(totals, league.players, measures, by_id)
        .filter(col("deliveries") >= min_deliveries)
        .selectExpr(
            *_player_group_keys(by_id),
            "try_divide(runs, scored) AS avg_runs_per_ball",
            "total_wickets",
            SEASON,
            *(["wickets_taken"] if with_wickets_taken else []),
        )
    )


def toss_impact(league: League) -> DataFrame:
    """Report whether the toss winner won, for each match row with a recorded toss decision."""
    return filter_matches_with_toss(league.matches).select(
        "match_id",
        "toss_winner",
        "toss_name",
        "match_winner",
        toss_outcome().alias("match_outcome"),
        SEASON,
    )


def runs_in_wins(
    league: League, *, by_id: bool = False, with_innings_batted: bool = False
) -> DataFrame:
    """Compute mean runs per delivery in matches that the batter's team won, per batter name.

    ``innings_played`` counts deliveries. ``with_innings_batted`` adds the count of innings.
    """
    extra_columns = ["innings_batted"] if with_innings_batted else []
    measures = [*MEASURE_COLUMNS, *extra_columns]
    appearances = filter_valid_appearances(league.appearances)
    totals = striker_totals(league.deliveries, with_innings_batted=with_innings_batted)
    totals = weighted_join(
        totals, appearances, APPEARANCE_KEY, measures, carry=["player_team"]
    )
    totals = weighted_join(
        totals, get_winning_teams(league.matches), [*MATCH_KEY, "player_team"], measures
    )
    return _aggregate_by_player(totals, league.players, measures, by_id).selectExpr(
        *_player_group_keys(by_id),
        "try_divide(runs, scored) AS avg_runs_in_wins",
        "deliveries AS innings_played",
        SEASON,
        *extra_columns,
    )


def venue_scores(league: League) -> DataFrame:
    """Compute the mean and highest match score per venue, as runs off the bat across all innings."""
    return summarise_venues(match_scores(league))


def summarise_venues(scores: DataFrame) -> DataFrame:
    """Build the venue report from one row of ``runs`` per season, match and venue."""
    return (
        scores.groupBy(SEASON, "venue_name")
        .agg(expr("avg(runs) AS average_score"), expr("max(runs) AS highest_score"))
        .select("venue_name", "average_score", "highest_score", SEASON)
    )


def _player_totals(deliveries: DataFrame, role: str, *extra_aggs: Column) -> DataFrame:
    return deliveries.groupBy(
        col("season").alias(SEASON), "match_id", col(role).alias("player_id")
    ).agg(
        expr("sum(runs_scored) AS runs"),
        expr("count(runs_scored) AS scored"),
        expr("count(*) AS deliveries"),
        *extra_aggs,
    )


def _aggregate_by_player(
    totals: DataFrame, players: DataFrame, measures: list[str], by_id: bool
) -> DataFrame:
    """Sum measures per season and name, pre-aggregating by season and id to shrink the join."""
    totals_by_id = totals.groupBy(SEASON, "player_id").agg(*sum_columns(*measures))
    named_totals = weighted_join(
        totals_by_id, players, ["player_id"], measures, carry=["player_name"]
    )
    return named_totals.groupBy(SEASON, *_player_group_keys(by_id)).agg(
        *sum_columns(*measures)
    )


def _player_group_keys(by_id: bool) -> list[str]:
    return ["player_id", "player_name"] if by_id else ["player_name"]


@dataclass(frozen=True)
class Report:
    """A published report's build function, output schema and sort order."""

    build: Callable[[League], DataFrame]
    columns: dict[str, str]
    ascending: dict[str, bool]

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def spec(self) -> TableSpec:
        return TableSpec(self.name, self.columns, season_column=SEASON)

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(
            SEASON, *self.ascending, ascending=[True, *self.ascending.values()]
        )


TOP_SCORERS = Report(
    top_scorers,
    columns={"player_name": "string", SEASON: "int", "total_runs": "bigint"},
    ascending={"total_runs": False, "player_name": True},
)
POWERPLAY_ECONOMY = Report(
    powerplay_economy,
    columns={
        "player_name": "string",
        "avg_runs_per_ball": "double",
        "total_wickets": "bigint",
        SEASON: "int",
    },
    ascending={"avg_runs_per_ball": True, "total_wickets": False, "player_name": True},
)
TOSS_IMPACT = Report(
    toss_impact,
    columns={
        "match_id": "bigint",
        "toss_winner": "string",
        "toss_name": "string",
        "match_winner": "string",
        "match_outcome": "string",
        SEASON: "int",
    },
    ascending={"match_id": True},
)
RUNS_IN_WINS = Report(
    runs_in_wins,
    columns={
        "player_name": "string",
        "avg_runs_in_wins": "double",
        "innings_played": "bigint",
        SEASON: "int",
    },
    ascending={"avg_runs_in_wins": True, "player_name": True},
)
VENUE_SCORES = Report(
    venue_scores,
    columns={
        "venue_name": "string",
        "average_score": "double",
        "highest_score": "bigint",
        SEASON: "int",
    },
    ascending={"average_score": False, "venue_name": True},
)

REPORTS = (TOP_SCORERS, POWERPLAY_ECONOMY, TOSS_IMPACT, RUNS_IN_WINS, VENUE_SCORES)
