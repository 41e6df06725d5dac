"""DuckDB SQL for the season reports, using row-level joins rather than weighted joins."""

ALL_SEASONS_SQL = {
    "top_scorers": """
        SELECT p.player_name, b.season AS season_year, sum(runs_scored)::BIGINT AS total_runs
        FROM ball_by_ball b
        JOIN match_info m ON m.match_id = b.match_id AND m.season_year = b.season
        JOIN player_match a
          ON a.match_id = b.match_id AND a.player_id = b.striker AND a.season_year = b.season
        JOIN player p ON p.player_id = a.player_id
        WHERE a.player_match_sk <> -1
        GROUP BY ALL""",
    "powerplay_economy": """
        SELECT p.player_name, avg(runs_scored) AS avg_runs_per_ball,
               count(bowler_wicket) AS total_wickets, b.season AS season_year
        FROM ball_by_ball b
        JOIN player_match a
          ON a.match_id = b.match_id AND a.player_id = b.bowler AND a.season_year = b.season
        JOIN player p ON p.player_id = a.player_id
        WHERE a.player_match_sk <> -1 AND over_id <= 6
        GROUP BY ALL""",
    "toss_impact": """
        SELECT match_id, toss_winner, toss_name, match_winner,
               CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome,
               season_year
        FROM match_info
        WHERE toss_name IS NOT NULL AND season_year IS NOT NULL""",
    "runs_in_wins": """
        SELECT p.player_name, avg(runs_scored) AS avg_runs_in_wins, count(*) AS innings_played,
               b.season AS season_year
        FROM ball_by_ball b
        JOIN player_match a
          ON a.match_id = b.match_id AND a.player_id = b.striker AND a.season_year = b.season
        JOIN match_info m
          ON m.match_id = b.match_id AND m.season_year = b.season AND match_winner = player_team
        JOIN player p ON p.player_id = a.player_id
        WHERE a.player_match_sk <> -1
        GROUP BY ALL""",
    "venue_scores": """
        SELECT venue_name, avg(score) AS average_score, max(score) AS highest_score, season_year
        FROM (SELECT season_year, m.match_id, venue_name, sum(runs_scored)::BIGINT AS score
              FROM ball_by_ball b
              JOIN match_info m ON m.match_id = b.match_id AND m.season_year = b.season
              GROUP BY ALL)
        GROUP BY ALL""",
}


def _default_season_sql(report_name: str) -> str:
    return f"SELECT * FROM ({ALL_SEASONS_SQL[report_name]}) WHERE season_year = 2008"


TOP_SCORERS_SQL = _default_season_sql("top_scorers")
POWERPLAY_ECONOMY_SQL = _default_season_sql("powerplay_economy")
TOSS_IMPACT_SQL = _default_season_sql("toss_impact")
RUNS_IN_WINS_SQL = _default_season_sql("runs_in_wins")
VENUE_SCORES_SQL = _default_season_sql("venue_scores")
