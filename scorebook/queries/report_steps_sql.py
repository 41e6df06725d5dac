"""DuckDB SQL for the intermediate report steps."""

from scorebook.queries.common_sql import DELIVERY_KEY, count_where
from scorebook.queries.reports_sql import ALL_SEASONS_SQL

SEASON_APPEARANCES_SQL = "SELECT * FROM player_match WHERE season_year = 2008"

USABLE_APPEARANCES_SQL = "SELECT * FROM player_match WHERE player_match_sk <> -1"

POWERPLAY_DELIVERIES_SQL = f"""
    SELECT season, {DELIVERY_KEY}, bowler, runs_scored, bowler_wicket
    FROM ball_by_ball WHERE over_id <= 6"""

MATCHES_WITH_TOSS_SQL = "SELECT * FROM match_info WHERE toss_name IS NOT NULL"

TOSS_OUTCOMES_SQL = """
    SELECT season_year, match_id, if(toss_winner = match_winner, 'Won', 'Lost') AS match_outcome
    FROM match_info"""

WINNING_SIDES_SQL = (
    "SELECT season_year, match_id, match_winner AS player_team FROM match_info"
)

RUNS_PER_MATCH_SQL = """
    SELECT season AS season_year, match_id, sum(runs_scored)::BIGINT AS runs
    FROM ball_by_ball GROUP BY ALL"""

DELIVERIES_PER_STRIKER_SQL = """
    SELECT season AS season_year, match_id, striker AS player_id, count(*) AS deliveries
    FROM ball_by_ball GROUP BY ALL"""

WICKET_FLAGS_PER_BOWLER_SQL = f"""
    SELECT season AS season_year, match_id, bowler AS player_id,
           count(bowler_wicket) AS total_wickets, {count_where("bowler_wicket")} AS wickets_taken
    FROM ball_by_ball GROUP BY ALL"""

SCORES_AT_VENUES_SQL = """
    SELECT season_year, m.match_id, sum(runs_scored)::BIGINT AS runs, venue_name
    FROM ball_by_ball b JOIN match_info m ON m.match_id = b.match_id AND season_year = season
    GROUP BY ALL"""

SEASON_MATCH_SCORES_SQL = f"""
    SELECT season_year, avg(runs) AS average_score, max(runs) AS highest_score
    FROM ({SCORES_AT_VENUES_SQL}) GROUP BY ALL"""


def _appearance_join_sql(role: str) -> str:
    return f"""
        ball_by_ball b JOIN ({USABLE_APPEARANCES_SQL}) a
        ON a.match_id = b.match_id AND a.player_id = b.{role} AND a.season_year = b.season"""


def _totals_with_teams_sql(role: str) -> str:
    return f"""
        SELECT season_year, a.match_id, player_id, sum(runs_scored)::BIGINT AS runs,
               count(runs_scored) AS scored, count(*) AS deliveries, player_team
        FROM {_appearance_join_sql(role)} GROUP BY ALL"""


STRIKERS_WITH_TEAMS_SQL = _totals_with_teams_sql("striker")
BOWLERS_WITH_TEAMS_SQL = _totals_with_teams_sql("bowler")

APPEARANCES_WITH_RESULTS_SQL = f"""
    SELECT season_year, match_id, player_id, player_team, count(*) AS pairings, match_winner
    FROM ({USABLE_APPEARANCES_SQL}) JOIN match_info USING (season_year, match_id)
    GROUP BY ALL"""

WINNING_APPEARANCES_SQL = (
    f"{APPEARANCES_WITH_RESULTS_SQL} HAVING player_team = match_winner"
)

TOP_SCORERS_BY_ID_SQL = f"""
    SELECT p.player_id, p.player_name, a.season_year, sum(runs_scored)::BIGINT AS total_runs
    FROM {_appearance_join_sql("striker")}
    JOIN match_info m ON m.match_id = b.match_id AND m.season_year = b.season
    JOIN player p ON p.player_id = a.player_id
    GROUP BY ALL"""

REGULAR_POWERPLAY_BOWLERS_SQL = f"""
    SELECT p.player_name, avg(runs_scored) AS avg_runs_per_ball,
           count(bowler_wicket) AS total_wickets, season_year,
           {count_where("bowler_wicket")} AS wickets_taken
    FROM {_appearance_join_sql("bowler")} JOIN player p ON p.player_id = a.player_id
    WHERE over_id <= 6 GROUP BY ALL HAVING count(*) >= 12"""

TOP_SCORERS_OF_EVERY_SEASON_SQL = ALL_SEASONS_SQL["top_scorers"]

HIGHEST_SCORING_VENUES_SQL = ALL_SEASONS_SQL["venue_scores"]
