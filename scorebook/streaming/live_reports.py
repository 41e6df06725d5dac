"""Streaming reports, updated incrementally as deliveries arrive.

These jobs use no watermark because late rows must always be counted. The stored result is
independent of arrival order, batch sizes and restarts.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.dates import parse_date
from scorebook.functions.scoring import (
    ball_sort_key,
    is_legal_ball,
    decode_ball_sort_key,
    team_runs,
)
from scorebook.functions.text import all_not_null, is_null_like
from scorebook.league import reports
from scorebook.league.reports import APPEARANCE_KEY, MATCH_KEY, SEASON
from scorebook.operators.dedup import distinct_rows
from scorebook.operators.frames import sum_columns, union_all
from scorebook.operators.joins import lookup_join
from scorebook.operators.sieve import split_by_bloom_filter
from scorebook.runtime import scratch
from scorebook.schemas import DELIVERY_KEY, TableSpec
from scorebook.sources.lake import LIVE, Lake
from scorebook.streaming.live_table import LiveTable
from scorebook.tables import League

TOP_SCORERS = dataclasses.replace(reports.TOP_SCORERS.spec, key=(SEASON, "player_name"))
VENUE_SCORES = dataclasses.replace(
    reports.VENUE_SCORES.spec, key=(SEASON, "venue_name")
)

# Running aggregates per match: one row for its runs, and one per venue it is listed at.
MATCH_PARTS = TableSpec(
    name="match_parts",
    key=(*MATCH_KEY, "is_listing", "venue_name"),
    columns={
        SEASON: "int",
        "match_id": "bigint",
        "is_listing": "boolean",
        "venue_name": "string",
        "amount": "bigint",
    },
)

MATCH_SCORES = TableSpec(
    name="match_scores",
    key=(*MATCH_KEY, "venue_name"),
    columns={
        SEASON: "int",
        "match_id": "bigint",
        "venue_name": "string",
        "runs": "bigint",
    },
)

SCOREBOARD = TableSpec(
    name="scoreboard",
    key=("match_id", "innings_no"),
    columns={
        "match_id": "bigint",
        "innings_no": "int",
        "runs": "bigint",
        "wickets": "bigint",
        "legal_balls": "bigint",
        "last_over": "int",
        "last_ball": "int",
    },
)

# Scoreboard deduplication state: each distinct delivery counted and its contribution to the score.
COUNTED_BALLS = TableSpec(
    name="counted_balls",
    key=("fingerprint_1", "fingerprint_2", "match_id"),
    columns={
        "match_id": "bigint",
        "innings_no": "int",
        "ball": "bigint",
        "runs": "bigint",
        "is_wicket": "boolean",
        "is_legal": "boolean",
        "fingerprint_1": "bigint",
        "fingerprint_2": "bigint",
    },
)

QUALITY_WINDOWS = TableSpec(
    name="quality_windows",
    key=("window_start",),
    columns={
        "window_start": "date",
        "deliveries": "bigint",
        "missing_key_rows": "bigint",
        "missing_runs_rows": "bigint",
        "missing_flag_rows": "bigint",
        "missing_team_rows": "bigint",
    },
)


def top_scorers(
    lake: Lake, league: League, deliveries: DataFrame
) -> list[DataStreamWriter]:
    """Maintain each season's top scorers, treating the other ``league`` tables as static.

    The join fan-out per match, striker and player name is computed once and stored sorted by
    match. Each batch is aggregated, weighted by the fan-out for its matches, and added to the
    per-name totals from before that batch, so replaying a batch is idempotent.
    """
    table = LiveTable.of(lake, TOP_SCORERS)
    fanout = lake.store(
        LIVE, "pairings", reports.compute_scorer_join_fanout(league).orderBy("match_id")
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.workspace(lake.spark, "batch") as workspace:
            runs = workspace.table(
                reports.striker_totals(batch_df).select(*APPEARANCE_KEY, "runs"), "runs"
            )
            min_id, max_id = runs.selectExpr("min(match_id)", "max(match_id)").first()
            batch_totals = workspace.table(
                lookup_join(
                    fanout.filter(col("match_id").between(min_id, max_id)),
                    runs,
                    how="inner",
                )
                .groupBy(*TOP_SCORERS.key)
                .agg(expr("sum(runs * pairings) AS total_runs")),
                "gained",
            )
            previous_totals = table.read(
                before=batch_id, among=batch_totals.select(*TOP_SCORERS.key)
            )
            grouped = union_all([batch_totals, previous_totals]).groupBy(
                *TOP_SCORERS.key
            )
            table.upsert(grouped.agg(*sum_columns("total_runs")), batch_id)

    return [table.writer(deliveries, update_totals)]


def venue_scores(
    lake: Lake, deliveries: DataFrame, matches: DataFrame
) -> list[DataStreamWriter]:
    """Maintain the venue report from delivery and match streams that may arrive in any order.

    A stream-stream join would keep every delivery in state indefinitely, so both streams are
    aggregated per match instead. Each batch recomputes only the affected matches and their venues.
    """
    parts_table = LiveTable.of(lake, MATCH_PARTS)
    scores_table = LiveTable.of(lake, MATCH_SCORES)
    report_table = LiveTable.of(lake, VENUE_SCORES)
    runs = deliveries.selectExpr(
        "season", "match_id", "false", "string(NULL)", "runs_scored"
    )
    listings = matches.selectExpr(*MATCH_KEY, "true", "venue_name", "1")
    parts = (
        runs.union(listings)
        .toDF(*MATCH_PARTS.names)
        .filter(all_not_null(*MATCH_KEY))
        .groupBy(*MATCH_PARTS.key)
        .agg(*sum_columns("amount"))
    )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.workspace(lake.spark, "batch") as workspace:
            updates = workspace.table(batch_df, "parts")
            parts_table.upsert(updates, batch_id)
            match_state = parts_table.read(among=updates.select(*MATCH_KEY))
            totals = match_state.filter("NOT is_listing").selectExpr(
                *MATCH_KEY, "amount AS runs"
            )
            scores = match_state.filter("is_listing").join(totals, MATCH_KEY)
            scores = workspace.table(
                scores.withColumn("runs", expr("runs * amount")), "scores"
            )
            scores_table.upsert(scores, batch_id)
            affected_venue_scores = scores_table.read(
                among=scores.select(*VENUE_SCORES.key)
            )
            report_table.upsert(
                reports.summarise_venues(affected_venue_scores), batch_id
            )

    return [report_table.writer(parts, update_scores)]


def scoreboard(lake: Lake, deliveries: DataFrame) -> list[DataStreamWriter]:
    """Maintain each innings' score, deduplicating identical rows across all batches.

    Each batch's distinct rows are checked against those already counted for its matches in a single
    join, which is much cheaper than a state lookup per row. New rows are added to the scores from
    before that batch, so replaying a batch is idempotent.
    """
    table = LiveTable.of(lake, SCOREBOARD)
    dedup_table = LiveTable.of(lake, COUNTED_BALLS, insert_only=True)
    balls = deliveries.filter(all_not_null(*DELIVERY_KEY)).select(
        *SCOREBOARD.key,
        ball_sort_key().alias("ball"),
        team_runs().alias("runs"),
        isnotnull("player_out").alias("is_wicket"),
        is_legal_ball().alias("is_legal"),
        *_fingerprint(deliveries.columns),
    )
    last_over, last_ball = decode_ball_sort_key("latest")

    def deduplicate_batch(
        batch_df: DataFrame, batch_id: int, workspace: scratch.Workspace
    ) -> DataFrame:
        observation = Observation()
        id_bounds = F.min("match_id").alias("first"), F.max("match_id").alias("last")
        incoming = workspace.table(batch_df.observe(observation, *id_bounds), "balls")
        min_id = observation.get["first"]
        max_id = observation.get["last"]
        existing = dedup_table.read(before=batch_id).filter(
            col("match_id").between(min_id, max_id)
        )
        match_hash = xxhash64("match_id")
        candidates, _ = split_by_bloom_filter(
            existing, incoming.select(match_hash), match_hash
        )
        deduplicated = distinct_rows(incoming, COUNTED_BALLS.key)
        known_keys = candidates.select(*COUNTED_BALLS.key).alias("known")
        # Avoid an anti join: the left side is a union, so Spark would repeat the join per branch.
        return deduplicated.join(known_keys, list(COUNTED_BALLS.key), "left").filter(
            "known.match_id IS NULL"
        )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.workspace(lake.spark, "batch") as workspace:
            dedup_table.upsert(
                deduplicate_batch(batch_df, batch_id, workspace), batch_id
            )
            batch_totals = workspace.table(
                dedup_table.written_by(batch_id)
                .groupBy(*SCOREBOARD.key)
                .agg(
                    F.sum("runs").alias("runs"),
                    count_if("is_wicket").alias("wickets"),
                    count_if("is_legal").alias("legal_balls"),
                    F.max("ball").alias("latest"),
                ),
                "gained",
            )
            previous_totals = (
                table.read(before=batch_id, among=batch_totals.select(*SCOREBOARD.key))
                .withColumnsRenamed({"last_over": "over_id", "last_ball": "ball_id"})
                .withColumn("latest", ball_sort_key())
            )
            scores = (
                union_all([batch_totals, previous_totals])
                .groupBy(*SCOREBOARD.key)
                .agg(
                    *sum_columns("runs", "wickets", "legal_balls"),
                    F.max("latest").alias("latest"),
                )
                .withColumns({"last_over": last_over, "last_ball": last_ball})
            )
            table.upsert(scores, batch_id)

    return [table.writer(balls, update_scores)]


def quality_monitor(
    lake: Lake, deliveries: DataFrame, days: int = 7
) -> list[DataStreamWriter]:
    """Maintain missing-value counts over sliding match-date windows with a one-day slide.

    State holds one row per calendar day. These daily aggregates, rather than the deliveries, are
    exploded into windows. Rows without a valid date are counted once, under a null ``window_start``.
    """
    metrics = {
        "deliveries": count("*"),
        "missing_key_rows": count_if(~all_not_null(*DELIVERY_KEY)),
        "missing_runs_rows": count_if(isnull("runs_scored")),
        "missing_flag_rows": count_if(isnull("bowler_wicket")),
        "missing_team_rows": count_if(is_null_like("team_batting")),
    }
    daily_counts = deliveries.groupBy(parse_date("match_date").alias("day")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )

    table = LiveTable.of(lake, QUALITY_WINDOWS)

    def upsert_windows(batch_df: DataFrame, batch_id: int) -> None:
        start_expr = (
            f"explode_outer(sequence(date_sub(day, {days - 1}), day)) AS window_start"
        )
        windows = (
            batch_df.selectExpr("*", start_expr)
            .groupBy("window_start")
            .agg(*sum_columns(*metrics))
        )
        table.upsert(windows, batch_id)

    return [table.writer(daily_counts, upsert_windows, output_mode="complete")]


def _fingerprint(columns: list[str]) -> list[Column]:
    """Return two 64-bit hash columns that form a compact row fingerprint.

    Spark's hash functions skip nulls, so a null indicator is hashed along with each value.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return [
        expr(f"xxhash64({seed}, {hash_args}) AS fingerprint_{seed}") for seed in (1, 2)
    ]
