"""DuckDB SQL for the only closed-form model. Tests check the other models numerically."""

from scorebook.queries.common_sql import TEAM_RUNS

_OVERS = f"""
    SELECT *, lead(over_id) OVER innings AS next_over, lead(wickets_lost) OVER innings AS next_lost
    FROM (SELECT match_id, over_id, runs,
                 least(sum(wickets) OVER (PARTITION BY match_id ORDER BY over_id) - wickets, 9)::INT
                     AS wickets_lost
          FROM (SELECT match_id, over_id, sum({TEAM_RUNS}) AS runs, count(player_out) AS wickets
                FROM ball_by_ball
                WHERE match_id IS NOT NULL AND innings_no = 1 AND over_id BETWEEN 1 AND 20
                GROUP BY ALL))
    WINDOW innings AS (PARTITION BY match_id ORDER BY over_id)"""

_PER_OVER_CTES = ", ".join(f"""from_{over} AS MATERIALIZED (
            SELECT o.over_id, o.wickets_lost, count(*) AS overs_seen,
                   avg(runs + coalesce(n.expected_runs, 0)) AS expected_runs
            FROM overs o
            LEFT JOIN from_{over + 1} n ON n.over_id = next_over AND n.wickets_lost = next_lost
            WHERE o.over_id = {over} GROUP BY ALL
            UNION ALL SELECT * FROM from_{over + 1})""" for over in range(19, 0, -1))

EXPECTED_REMAINING_RUNS_SQL = f"""
    WITH overs AS MATERIALIZED ({_OVERS}),
    from_20 AS MATERIALIZED (
        SELECT over_id, wickets_lost, count(*) AS overs_seen, avg(runs) AS expected_runs
        FROM overs WHERE over_id = 20 GROUP BY ALL),
    {_PER_OVER_CTES}
    SELECT * FROM from_1"""
