"""DuckDB reference SQL for scorecards, career statistics, match-ups and league standings."""

from scorebook.queries.common_sql import (
    BAT_RUNS,
    HAS_DELIVERY_KEY,
    IS_LEGAL,
    TEAM_RUNS,
    count_where,
    day,
    normalize_text,
    is_null_like,
    stripped,
)

_BOWLING_FIGURES = f"""
    {count_where(IS_LEGAL)} AS legal_balls,
    sum({BAT_RUNS} + coalesce(bowler_extras, 0))::BIGINT AS runs_conceded,
    {count_where("bowler_wicket")} AS wickets_taken"""

BATTING_SCORECARDS_SQL = f"""
    SELECT match_id, innings_no, player_id,
           sum(if(striker = player_id, {BAT_RUNS}, 0))::BIGINT AS runs,
           {count_where("striker = player_id AND coalesce(wides, 0) <= 0")} AS balls_faced,
           {count_where("striker = player_id AND runs_scored = 4")} AS fours,
           {count_where("striker = player_id AND runs_scored = 6")} AS sixes,
           {count_where("player_out = player_id")} > 0 AS dismissed,
           100 * runs / nullif(balls_faced, 0) AS strike_rate
    FROM (SELECT *, unnest(list_distinct([striker, non_striker, player_out])) AS player_id
          FROM ball_by_ball WHERE match_id IS NOT NULL AND innings_no IS NOT NULL)
    GROUP BY match_id, innings_no, player_id"""

BOWLING_SCORECARDS_SQL = f"""
    SELECT match_id, innings_no, bowler, sum(o.legal_balls)::BIGINT AS legal_balls,
           sum(o.runs_conceded)::BIGINT AS runs_conceded,
           sum(o.wickets_taken)::BIGINT AS wickets_taken,
           count(over_id) FILTER (WHERE o.legal_balls >= 6 AND o.runs_conceded = 0) AS maidens,
           6 * sum(o.runs_conceded) / nullif(sum(o.legal_balls), 0) AS economy
    FROM (SELECT match_id, innings_no, bowler, over_id, {_BOWLING_FIGURES}
          FROM ball_by_ball GROUP BY ALL) o
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND bowler IS NOT NULL
    GROUP BY ALL"""

PARTNERSHIPS_SQL = f"""
    SELECT match_id, innings_no,
           (row_number() OVER (PARTITION BY match_id, innings_no
                               ORDER BY min([over_id, ball_id]), batter_a, batter_b))::INT
               AS partnership_no,
           batter_a, batter_b, count(*) AS deliveries, sum({TEAM_RUNS})::BIGINT AS runs,
           sum(if(striker = batter_a, {BAT_RUNS}, 0))::BIGINT AS runs_a,
           sum(if(striker = batter_b, {BAT_RUNS}, 0))::BIGINT AS runs_b
    FROM (SELECT *, least(striker, non_striker) AS batter_a,
                 greatest(striker, non_striker) AS batter_b
          FROM ball_by_ball WHERE {HAS_DELIVERY_KEY} AND striker <> non_striker)
    GROUP BY match_id, innings_no, batter_a, batter_b"""

RUN_PROGRESSION_SQL = f"""
    WITH overs AS (
        SELECT match_id, innings_no, over_id, sum({TEAM_RUNS})::BIGINT AS over_runs,
               count(player_out) AS over_wickets
        FROM ball_by_ball
        WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
        GROUP BY ALL),
    targets AS (
        SELECT match_id, 2 AS innings_no, sum(over_runs) + 1 AS target
        FROM overs WHERE overs.innings_no = 1 GROUP BY match_id)
    SELECT overs.*, (sum(over_runs) OVER so_far)::BIGINT AS total_runs,
           (sum(over_wickets) OVER so_far)::BIGINT AS total_wickets,
           (target - sum(over_runs) OVER so_far)::BIGINT AS runs_needed
    FROM overs LEFT JOIN targets USING (match_id, innings_no)
    WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_id)"""

BATTING_FORM_SQL = f"""
    SELECT striker, match_id, played_on, row_number() OVER career AS match_no, runs,
           (sum(runs) OVER career)::BIGINT AS career_runs,
           avg(runs) OVER (career ROWS 4 PRECEDING) AS last_five_avg
    FROM (SELECT striker, match_id, sum({BAT_RUNS})::BIGINT AS runs FROM ball_by_ball GROUP BY ALL)
    JOIN (SELECT match_id, min({day("match_date")}) AS played_on FROM ball_by_ball GROUP BY ALL)
        USING (match_id)
    WHERE striker IS NOT NULL AND played_on IS NOT NULL
    WINDOW career AS (PARTITION BY striker ORDER BY played_on, match_id)"""

SEASON_BATTING_LEADERS_SQL = f"""
    WITH used AS (
        SELECT * FROM ball_by_ball
        WHERE season IS NOT NULL AND match_id IS NOT NULL AND innings_no IS NOT NULL),
    totals AS (
        SELECT season, striker AS player_id, sum(score)::BIGINT AS total_runs,
               count(*) AS innings_batted, max(score)::BIGINT AS highest_score
        FROM (SELECT season, striker, match_id, innings_no, sum({BAT_RUNS}) AS score
              FROM used WHERE striker IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT *, total_runs / nullif(dismissals, 0) AS batting_average
    FROM (SELECT season,
                 (rank() OVER (PARTITION BY season ORDER BY total_runs DESC))::INT AS season_rank,
                 player_id,
                 (SELECT min(player_name) FROM player WHERE player_id = t.player_id) AS player_name,
                 total_runs, innings_batted, highest_score,
                 (SELECT count(DISTINCT (match_id, innings_no)) FROM used
                  WHERE season = t.season AND player_out = t.player_id) AS dismissals
          FROM totals t)
    WHERE season_rank <= 10"""

BOWLING_BY_PHASE_SQL = f"""
    SELECT *, 6 * runs_conceded / nullif(legal_balls, 0) AS economy,
           6 * sum(runs_conceded) OVER everyone / nullif(sum(legal_balls) OVER everyone, 0)
               AS phase_economy
    FROM (SELECT season,
                 CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle'
                      ELSE 'death' END AS phase,
                 bowler, {_BOWLING_FIGURES}
          FROM ball_by_ball WHERE season IS NOT NULL AND bowler IS NOT NULL AND over_id IS NOT NULL
          GROUP BY ALL)
    WINDOW everyone AS (PARTITION BY season, phase)"""

BATTING_BY_RESULT_SQL = f"""
    WITH innings AS (
        SELECT season, match_id, innings_no, striker, sum({BAT_RUNS}) AS score FROM ball_by_ball
        WHERE season IS NOT NULL AND match_id IS NOT NULL AND innings_no IS NOT NULL
          AND striker IS NOT NULL
        GROUP BY ALL)
    SELECT season, striker AS player_id,
           {count_where("won")} AS innings_in_wins, avg(score) FILTER (WHERE won) AS avg_in_wins,
           {count_where("NOT won")} AS other_innings, avg(score) FILTER (WHERE NOT won) AS other_avg
    FROM (SELECT *, EXISTS (
                     SELECT 1 FROM player_match a JOIN match_info m USING (match_id)
                     WHERE a.match_id = i.match_id AND a.player_id = i.striker
                       AND player_match_sk <> -1 AND player_team = match_winner) AS won
          FROM innings i)
    GROUP BY ALL"""

BATTER_BOWLER_MATCHUPS_SQL = f"""
    SELECT striker,
           (row_number() OVER (PARTITION BY striker
                               ORDER BY dismissals DESC, deliveries DESC, runs, bowler))::INT
               AS matchup_rank,
           bowler, deliveries, runs, dismissals, matches_met
    FROM (SELECT striker, bowler, count(*) AS deliveries, sum({BAT_RUNS})::BIGINT AS runs,
                 {count_where("bowler_wicket AND player_out = striker")} AS dismissals,
                 count(DISTINCT match_id) AS matches_met
          FROM ball_by_ball WHERE striker IS NOT NULL AND bowler IS NOT NULL GROUP BY ALL)
    QUALIFY matchup_rank <= 3"""


def _player_style_sql(column: str, role: str) -> str:
    value = normalize_text(stripped(column))
    return f"""(SELECT min({value}) FROM player
                WHERE player_id = b.{role} AND NOT {is_null_like(value)}) AS {column}"""


STYLE_MATCHUPS_SQL = f"""
    SELECT batting_hand, bowling_skill, count(*) AS deliveries, sum({BAT_RUNS})::BIGINT AS runs,
           {count_where("bowler_wicket")} AS wickets_taken, avg({BAT_RUNS}) AS runs_per_ball
    FROM (SELECT *, {_player_style_sql("batting_hand", "striker")}, {_player_style_sql("bowling_skill", "bowler")}
          FROM ball_by_ball b)
    GROUP BY ALL"""

FIELDING_RECORDS_SQL = f"""
    WITH wickets AS (
        SELECT *, {normalize_text("out_type")} AS kind,
               coalesce(caught_and_bowled, kind = 'caught and bowled') AS own_catch,
               if(own_catch, bowler, fielders) AS player_id
        FROM ball_by_ball WHERE player_out IS NOT NULL AND season IS NOT NULL)
    SELECT season, player_id,
           (SELECT min(player_name) FROM player WHERE player_id = w.player_id) AS player_name,
           {count_where("own_catch OR coalesce(caught, kind IN ('caught', 'keeper catch'))")}
               AS catches,
           {count_where("coalesce(stumped, kind = 'stumped')")} AS stumpings,
           {count_where("coalesce(run_out, kind = 'run out')")} AS run_outs
    FROM wickets w WHERE player_id IS NOT NULL GROUP BY season, player_id"""

_FIXTURES = """
    SELECT DISTINCT match_id, season_year, team1, team2, match_winner FROM match_info
    WHERE match_id IS NOT NULL AND season_year IS NOT NULL AND team1 <> team2"""

HEAD_TO_HEAD_SQL = f"""
    SELECT season_year, team_name, opponent, count(*) AS played,
           {count_where("match_winner = team_name")} AS won,
           {count_where("match_winner = opponent")} AS lost
    FROM (SELECT *, unnest([team1, team2]) AS team_name, unnest([team2, team1]) AS opponent
          FROM ({_FIXTURES}))
    GROUP BY ALL"""

TOSS_WIN_RATES_SQL = f"""
    SELECT season_year, venue_name, decision, grouping(season_year) = 1 AS all_seasons,
           grouping(venue_name) = 1 AS all_venues, grouping(decision) = 1 AS all_decisions,
           count(*) AS match_count, {count_where("toss_winner = match_winner")} AS toss_winner_wins,
           toss_winner_wins / match_count AS win_rate
    FROM (SELECT *, {normalize_text("toss_name")} AS decision FROM match_info)
    WHERE toss_winner IN (team1, team2) AND match_winner IN (team1, team2)
      AND decision IN ('bat', 'field')
    GROUP BY CUBE (season_year, venue_name, decision)
    HAVING count(*) > 0"""

VENUE_PAR_SCORES_SQL = f"""
    WITH totals AS (
        SELECT match_id, innings_no, sum({TEAM_RUNS})::BIGINT AS total
        FROM ball_by_ball GROUP BY ALL)
    SELECT venue_name, count(*) AS match_count,
           quantile_cont(setting.total, 0.25) AS lower_quartile,
           quantile_cont(setting.total, 0.5) AS median_total,
           quantile_cont(setting.total, 0.75) AS upper_quartile,
           {count_where("chasing.total > setting.total")} AS chased_down
    FROM (SELECT match_id, min(venue_name) AS venue_name FROM match_info GROUP BY ALL) m
    JOIN totals setting ON setting.match_id = m.match_id AND setting.innings_no = 1
    LEFT JOIN totals chasing ON chasing.match_id = m.match_id AND chasing.innings_no = 2
    WHERE venue_name IS NOT NULL
    GROUP BY venue_name"""


def _run_rate_sql(team_key_column: str) -> str:
    return f"""(
        SELECT 6 * sum({TEAM_RUNS}) / nullif({count_where(IS_LEGAL)}, 0)
        FROM ball_by_ball JOIN (SELECT DISTINCT team_sk, team_name FROM team) t ON team_sk = {team_key_column}
        WHERE season = r.season_year AND t.team_name = r.team_name AND innings_no IN (1, 2))"""


SEASON_STANDINGS_SQL = f"""
    WITH fixtures AS ({_FIXTURES}),
    records AS (
        SELECT season_year, team_name, count(*) AS played,
               {count_where("match_winner = team_name")} AS won,
               {count_where("match_winner = opponent")} AS lost,
               played - won - lost AS no_result, 2 * won + no_result AS points
        FROM (SELECT *, team1 AS team_name, team2 AS opponent FROM fixtures
              UNION ALL SELECT *, team2, team1 FROM fixtures)
        GROUP BY season_year, team_name)
    SELECT season_year, team_name,
           (row_number() OVER (PARTITION BY season_year
                               ORDER BY points DESC, net_run_rate DESC NULLS LAST, team_name))::INT
               AS place,
           played, won, lost, no_result, points, net_run_rate
    FROM (SELECT *, {_run_rate_sql("battingteam_sk")} - {_run_rate_sql("bowlingteam_sk")} AS net_run_rate
          FROM records r)"""

PLAYER_TEAM_HISTORY_SQL = f"""
    WITH dated AS (
        SELECT * FROM (SELECT DISTINCT player_id, match_id, player_team FROM player_match
                       WHERE player_match_sk <> -1)
        JOIN (SELECT match_id, min({day("match_date")}) AS played_on FROM match_info GROUP BY ALL)
            USING (match_id)
        WHERE player_id IS NOT NULL AND player_team IS NOT NULL AND played_on IS NOT NULL),
    moves AS (
        SELECT *, row_number() OVER career AS appearance_no,
               player_team IS DISTINCT FROM lag(player_team) OVER career AS moved
        FROM dated
        WINDOW career AS (PARTITION BY player_id ORDER BY played_on, match_id, player_team))
    SELECT player_id, spell_no::BIGINT AS spell_no, player_team, min(played_on) AS valid_from,
           lead(min(played_on)) OVER (PARTITION BY player_id ORDER BY s.spell_no) AS valid_to,
           count(*) AS appearances
    FROM (SELECT *, sum(moved::INT) OVER (PARTITION BY player_id ORDER BY appearance_no) AS spell_no
          FROM moves) s
    GROUP BY player_id, s.spell_no, player_team"""

PLAYER_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE claims AS (
        SELECT DISTINCT player_id, {normalize_text("player_name")} AS name, {day("dob")} AS born
        FROM (SELECT player_id, player_name, dob FROM player
              UNION ALL
              SELECT player_id, player_name, dob FROM player_match WHERE player_match_sk <> -1)
        WHERE player_id IS NOT NULL),
    links AS (
        SELECT a.player_id AS one, b.player_id AS other
        FROM claims a JOIN claims b USING (name, born) WHERE NOT {is_null_like("name")}),
    reached AS (
        SELECT player_id, player_id AS relative FROM claims
        UNION
        SELECT player_id, other FROM reached JOIN links ON one = relative)
    SELECT player_id, min(relative) AS person_id, count(DISTINCT relative) AS id_count
    FROM reached GROUP BY player_id"""
