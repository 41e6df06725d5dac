"""Exploratory queries in DuckDB SQL."""

from scorebook.queries.common_sql import (
    BAT_RUNS,
    DELIVERY_KEY,
    IS_LEGAL,
    unpivot_as_text,
    count_where,
    curated_date,
    day,
    normalize_text,
    is_null_like,
    numeric_text_or_null,
    stripped,
    rounded_ratio,
    union_all,
    parse_integer,
)
from scorebook.queries.profiles_sql import column_profile
from scorebook.queries.raw_files_sql import CSV_STRING_SCAN_SQL
from scorebook.schemas import LEAGUE_TABLES, MATCH_INFO, PLAYER

TABLE_ROW_COUNTS_SQL = union_all(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in LEAGUE_TABLES
)

FIRST_DELIVERIES_SQL = f"""
    SELECT {DELIVERY_KEY}, striker, bowler, runs_scored, extra_runs, out_type
    FROM ball_by_ball ORDER BY ALL NULLS LAST LIMIT 100"""

FIXTURE_LIST_SQL = (
    "SELECT match_id, match_date, team1, team2, venue_name FROM match_info"
)

SIDES_FIELDED_SQL = (
    "SELECT match_id, unnest([team1, team2]) AS team_name FROM match_info"
)

NAMES_BY_SOURCE_SQL = union_all(
    f"SELECT DISTINCT '{table}' AS table_name, player_id, player_name FROM {table}"
    for table in ("player", "player_match")
)

NAME_LENGTHS_SQL = """
    SELECT length(player_name)::INT AS name_length, count(*) AS players FROM player GROUP BY ALL"""

BATTING_HANDS_SQL = "SELECT DISTINCT batting_hand FROM player"

WIN_TYPE_COUNTS_SQL = (
    "SELECT win_type, count(*) AS match_count FROM match_info GROUP BY ALL"
)

TOSS_CHOICE_SPELLINGS_SQL = f"""
    SELECT DISTINCT toss_name, {normalize_text("toss_name")} AS decision FROM match_info"""

COMMONEST_BOWLING_STYLE_SQL = """
    SELECT bowling_skill, count(*) AS players FROM player GROUP BY ALL
    ORDER BY players DESC, bowling_skill NULLS FIRST LIMIT 1"""

VENUE_NAME_RANGES_SQL = """
    SELECT city_name, min(venue_name) AS first_venue, max(venue_name) AS last_venue
    FROM match_info GROUP BY ALL"""

DELIVERIES_WITHOUT_SEASON_SQL = "SELECT * FROM ball_by_ball WHERE season IS NULL"

PLAYERS_WITHOUT_STYLE_SQL = (
    f"SELECT * FROM player WHERE {is_null_like('bowling_skill')}"
)

PLAYERS_WITH_DAMAGED_STYLE_SQL = (
    "SELECT * FROM player WHERE unicode(bowling_skill) = 65533"
)

REPAIRED_STYLES_SQL = f"""
    SELECT column_name, cell_value, count(*) AS frequency, {stripped("cell_value")} AS repaired
    FROM ({unpivot_as_text(PLAYER)}) WHERE column_name IN ('batting_hand', 'bowling_skill')
    GROUP BY ALL"""

PARSED_MATCH_DATES_SQL = f"""
    SELECT match_id, match_date, {day("match_date")} AS played_on FROM match_info"""

REFORMATTED_BIRTH_DATES_SQL = f"""
    SELECT player_id, dob, {curated_date("dob")} AS curated_dob FROM player"""

PLAYERS_WITH_REAL_DATES_SQL = f"""
    SELECT * REPLACE ({day("dob")} AS dob, {stripped("batting_hand")} AS batting_hand,
                      {stripped("bowling_skill")} AS bowling_skill)
    FROM player"""

TEAM_LABELS_SQL = f"""
    SELECT DISTINCT season, team_batting, {parse_integer("team_batting")} AS team_id
    FROM ball_by_ball"""

SEASON_PARTICIPANTS_SQL = """
    SELECT season, count(DISTINCT match_id) AS match_count, count(DISTINCT striker) AS strikers,
           count(DISTINCT bowler) AS bowlers
    FROM ball_by_ball GROUP BY ALL"""

SEASON_BALL_COUNTS_SQL = f"""
    SELECT season, count(*) AS deliveries, {count_where(IS_LEGAL)} AS legal_balls,
           {count_where("runs_scored = 0 AND coalesce(extra_runs, 0) = 0")} AS dot_balls,
           {count_where("runs_scored IN (4, 6)")} AS boundaries
    FROM ball_by_ball GROUP BY ALL"""

DOT_BALL_SHARES_SQL = f"""
    SELECT season, 100 * dot_balls / deliveries AS dot_pct FROM ({SEASON_BALL_COUNTS_SQL})"""

BOUNDARY_SHARE_LABELS_SQL = f"""
    SELECT season, ({rounded_ratio("100 * boundaries", "deliveries")}) || '%' AS boundary_pct
    FROM ({SEASON_BALL_COUNTS_SQL})"""

SCORING_BY_OVER_SQL = """
    SELECT over_id, avg(runs_scored) AS avg_runs_per_ball FROM ball_by_ball GROUP BY ALL"""

_SCORES = f"""(
    SELECT season, match_id, innings_no, striker, sum({BAT_RUNS})::BIGINT AS score FROM ball_by_ball
    WHERE season IS NOT NULL AND match_id IS NOT NULL AND innings_no IS NOT NULL
      AND striker IS NOT NULL
    GROUP BY ALL)"""

RECORD_SCORES_SQL = (
    f"SELECT season, max(score) AS highest_score FROM {_SCORES} GROUP BY ALL"
)

RUNS_PER_INNINGS_SQL = f"""
    SELECT striker AS player_id, {rounded_ratio("sum(score)", "count(*)")} AS mean_score
    FROM {_SCORES} GROUP BY striker"""

RAW_WIN_MARGINS_SQL = f"""
    SELECT win_type, sum(margin) AS total_margin, avg(margin) AS mean_margin
    FROM (SELECT win_type, {numeric_text_or_null("win_margin")}::DOUBLE AS margin FROM ({CSV_STRING_SCAN_SQL}))
    GROUP BY ALL"""

RAW_MATCH_PROFILE_SQL = column_profile(
    f"WITH match_info AS ({CSV_STRING_SCAN_SQL}) {unpivot_as_text(MATCH_INFO)}"
)

DOMINANT_PLAYER_VALUES_SQL = f"""
    SELECT attribute, row_count, top_value, top_frequency, top_pct
    FROM ({column_profile(unpivot_as_text(PLAYER))})"""
