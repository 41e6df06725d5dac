"""DuckDB SQL batch queries for the expected final output of the streaming jobs."""

from scorebook.queries.common_sql import (
    DELIVERY_KEY,
    HAS_DELIVERY_KEY,
    IS_LEGAL,
    TEAM_RUNS,
    count_where,
    curated_date,
    day,
    is_null_like,
    parse_csv_lines,
)
from scorebook.queries.reports_sql import ALL_SEASONS_SQL
from scorebook.schemas import BALL_BY_BALL

STREAM_CSV_INGEST_SQL = f"""
    SELECT * REPLACE ({curated_date("match_date")} AS match_date)
    FROM ({parse_csv_lines(BALL_BY_BALL)}) WHERE season IS NOT NULL"""

STREAM_APPLY_CORRECTIONS_SQL = f"""
    SELECT {DELIVERY_KEY}, correction_id, voided IS TRUE AS voided, striker, bowler, runs_scored,
           extra_runs, count(DISTINCT correction_id) OVER delivery AS revisions
    FROM ball_corrections WHERE {HAS_DELIVERY_KEY}
    WINDOW delivery AS (PARTITION BY {DELIVERY_KEY})
    QUALIFY row_number() OVER (delivery ORDER BY issued_at DESC, correction_id DESC) = 1"""

STREAM_TOP_SCORERS_SQL = f"""
    SELECT season_year, player_name, total_runs FROM ({ALL_SEASONS_SQL["top_scorers"]})"""

STREAM_VENUE_SCORES_SQL = f"""
    SELECT season_year, venue_name, average_score, highest_score
    FROM ({ALL_SEASONS_SQL["venue_scores"]})"""

STREAM_SCOREBOARD_SQL = f"""
    SELECT match_id, innings_no, sum({TEAM_RUNS})::BIGINT AS runs, count(player_out) AS wickets,
           {count_where(IS_LEGAL)} AS legal_balls, max(over_id) AS last_over,
           max([over_id, ball_id])[2] AS last_ball
    FROM (SELECT DISTINCT * FROM ball_by_ball WHERE {HAS_DELIVERY_KEY})
    GROUP BY ALL"""

STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT played_on - days_back::INT AS window_start, count(*) AS deliveries,
           {count_where(f"NOT ({HAS_DELIVERY_KEY})")} AS missing_key_rows,
           {count_where("runs_scored IS NULL")} AS missing_runs_rows,
           {count_where("bowler_wicket IS NULL")} AS missing_flag_rows,
           {count_where(is_null_like("team_batting"))} AS missing_team_rows
    FROM (SELECT *, unnest(range(if(played_on IS NULL, 1, 7))) AS days_back
          FROM (SELECT *, {day("match_date")} AS played_on FROM ball_by_ball))
    GROUP BY ALL"""
