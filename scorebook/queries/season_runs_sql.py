"""DuckDB SQL for the expected results of the end-to-end season pipelines."""

from scorebook.league.cleaning import UNUSED_COLUMNS
from scorebook.league.reports import REPORTS
from scorebook.queries.common_sql import (
    BAT_RUNS,
    curated_table_sql,
    parse_csv_lines,
    union_all,
    parse_integer,
)
from scorebook.queries.reports_sql import ALL_SEASONS_SQL
from scorebook.schemas import LEAGUE_TABLES

_CURATED_SEASON_CTES = ", ".join(
    f"{spec.name} AS MATERIALIZED ({curated_table_sql(spec, f'({parse_csv_lines(spec)})')})"
    for spec in LEAGUE_TABLES
)
_ALL_REPORTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({statement})"
    for name, statement in ALL_SEASONS_SQL.items()
)

BACKFILL_SEASONS_SQL = f"""
    SELECT report, season_year, player_name, venue_name, match_id, toss_winner, toss_name,
           match_winner, match_outcome, total_runs, avg_runs_per_ball, total_wickets,
           avg_runs_in_wins, innings_played, average_score, highest_score
    FROM ({_ALL_REPORTS})"""

PUBLISH_SEASON_REPORTS_SQL = f"{BACKFILL_SEASONS_SQL} WHERE season_year = 2008"

RUN_SEASON_SQL = f"WITH {_CURATED_SEASON_CTES} {PUBLISH_SEASON_REPORTS_SQL}"

CURATE_SEASON_SQL = f"WITH {_CURATED_SEASON_CTES} " + union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count({name}) AS filled_count, count(DISTINCT {name}) AS distinct_count,
               max({name}::VARCHAR) AS max_value
        FROM {spec.name}"""
    for spec in LEAGUE_TABLES
    for name in spec.names
)

RESUME_SEASON_RUN_SQL = union_all(
    [f"""SELECT '{spec.name}' AS output_name, 'curation' AS stage, 1 AS attempt,
                   count(*) AS row_count
            FROM ({curated_table_sql(spec)})""" for spec in LEAGUE_TABLES]
    + [
        f"SELECT '{name}', 'reporting', 2, count(*) FROM ({statement}) WHERE season_year = 2008"
        for name, statement in ALL_SEASONS_SQL.items()
    ]
)

RELOAD_SEASON_SQL = f"""
    SELECT season, match_id, count(*) AS deliveries, sum({BAT_RUNS})::BIGINT AS runs
    FROM ball_by_ball WHERE season IN (2008, 2009) GROUP BY ALL"""

_CLEANED_VALUES = {
    (
        "player",
        "bowling_skill",
    ): "if(lower(bowling_skill) = 'n/a', NULL, bowling_skill)",
    **{
        (spec.name, name): f"strptime({name}, '%d-%m-%Y')::DATE"
        for spec in LEAGUE_TABLES
        for name in ("dob", "match_date")
    },
    **{
        (
            "ball_by_ball",
            team_col,
        ): f"""coalesce(
            (SELECT min(team_id) FROM team WHERE team_name = {team_col}), {parse_integer(team_col)})"""
        for team_col in ("team_batting", "team_bowling")
    },
}
_STORED_REPORT_CTES = ", ".join(
    f"{name} AS MATERIALIZED ({statement})"
    for name, statement in ALL_SEASONS_SQL.items()
)

RUN_SEASON_WITH_CLEANING_SQL = f"WITH {_CURATED_SEASON_CTES}, {_STORED_REPORT_CTES} " + union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name,
               typeof(max(cell)).lower().replace('varchar', 'string').replace('integer', 'int')
                   AS data_type,
               count(*) AS row_count, count(cell) AS filled_count,
               if(data_type = 'double', NULL, count(DISTINCT cell)) AS distinct_count,
               if(data_type = 'double', NULL, max(cell::VARCHAR)) AS max_value
        FROM (SELECT {_CLEANED_VALUES.get((spec.name, name), name)} AS cell FROM {spec.name})"""
    for spec in (*LEAGUE_TABLES, *(report.spec for report in REPORTS))
    for name in spec.names
    if name == "bowler_wicket" or name not in UNUSED_COLUMNS.get(spec, ())
)

_CURATED_HISTORY_CTES = ", ".join(
    f"{spec.name} AS MATERIALIZED ({curated_table_sql(spec, f'({parse_csv_lines(spec)})', season=None)})"
    for spec in LEAGUE_TABLES
)

LOAD_LANDED_FILES_SQL = "WITH archive AS (FROM csv_lines) " + union_all(
    f"""WITH csv_lines AS (
            SELECT * FROM archive QUALIFY max(landed_at) OVER (PARTITION BY file_id) < '{run_date}'),
        {_CURATED_HISTORY_CTES}
        SELECT {run_no} AS run_no, * FROM ({BACKFILL_SEASONS_SQL})"""
    for run_no, run_date in enumerate(["2008-07-01", "2011-01-01", "infinity"], start=1)
)
