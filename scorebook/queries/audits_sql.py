"""DuckDB reference SQL for the cricket data audits."""

from scorebook.league.dismissals import OUT_TYPES_BY_FLAG
from scorebook.queries.common_sql import (
    BAT_RUNS,
    DELIVERY_KEY,
    HAS_DELIVERY_KEY,
    IS_LEGAL,
    count_where,
    day,
    normalize_text,
    is_null_like,
    stripped,
    union_all,
    is_well_formed_date,
)
from scorebook.queries.derived_tables_sql import MERGE_CORRECTIONS_SQL

MATCHES_WITHOUT_WIN_TYPE_SQL = "SELECT * FROM match_info WHERE win_type IS NULL"

DATE_PARSE_AUDIT_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(parsed) AS valid_rows,
               {count_where("well_formed AND parsed IS NULL")} AS impossible_rows,
               {count_where("missing")} AS missing_rows,
               {count_where("NOT missing AND NOT well_formed")} AS malformed_rows,
               min(parsed) AS earliest, max(parsed) AS latest
        FROM (SELECT {day(column)} AS parsed, {is_well_formed_date(column)} AS well_formed,
                     {is_null_like(column)} AS missing
              FROM {table})"""
    for table, column in (
        ("player", "dob"),
        ("player_match", "dob"),
        ("match_info", "match_date"),
        ("ball_by_ball", "match_date"),
    )
)


def _foreign_key_audit_sql(name: str, child: str, parent: str, **join_keys: str) -> str:
    join_condition = " AND ".join(
        f"c.{child_key} = p.{parent_key}" for child_key, parent_key in join_keys.items()
    )
    has_null_key = " OR ".join(f"c.{child_key} IS NULL" for child_key in join_keys)
    return f"""
        SELECT '{name}' AS link, count(*) AS child_rows,
               {count_where("lacks_key")} AS null_key_rows,
               {count_where("NOT lacks_key AND parents = 0")} AS orphan_rows,
               {count_where("parents > 1")} AS ambiguous_rows,
               coalesce(sum(parents), 0)::BIGINT AS pairings
        FROM (SELECT {has_null_key} AS lacks_key,
                     (SELECT count(*) FROM {parent} p WHERE {join_condition}) AS parents
              FROM {child} c)"""


_VALID_APPEARANCES = "(SELECT * FROM player_match WHERE player_match_sk <> -1)"

ORPHAN_AUDIT_SQL = union_all(
    [
        _foreign_key_audit_sql(
            "ball_to_match", "ball_by_ball", "match_info", match_id="match_id"
        ),
        _foreign_key_audit_sql(
            "ball_to_striker",
            "ball_by_ball",
            _VALID_APPEARANCES,
            match_id="match_id",
            striker="player_id",
        ),
        _foreign_key_audit_sql(
            "ball_to_bowler",
            "ball_by_ball",
            _VALID_APPEARANCES,
            match_id="match_id",
            bowler="player_id",
        ),
        _foreign_key_audit_sql(
            "appearance_to_player", _VALID_APPEARANCES, "player", player_id="player_id"
        ),
        _foreign_key_audit_sql(
            "appearance_to_match", _VALID_APPEARANCES, "match_info", match_id="match_id"
        ),
    ]
)

REPORT_RUN_RECONCILIATION_SQL = f"""
    SELECT season, sum(runs)::BIGINT AS raw_runs,
           sum(if(m = 0, runs, 0))::BIGINT AS lost_no_match,
           sum(if(m > 0 AND a = 0, runs, 0))::BIGINT AS lost_no_appearance,
           sum(if(m > 0 AND a > 0 AND p = 0, runs, 0))::BIGINT AS lost_no_player,
           sum(runs * greatest(m * a * p - 1, 0))::BIGINT AS added_by_repeats,
           sum(runs * m * a * p)::BIGINT AS reported_runs
    FROM (SELECT season, {BAT_RUNS} AS runs,
                 (SELECT count(*) FROM match_info
                  WHERE match_id = b.match_id AND season_year = b.season) AS m,
                 (SELECT count(*) FROM {_VALID_APPEARANCES}
                  WHERE match_id = b.match_id AND season_year = b.season
                    AND player_id = b.striker) AS a,
                 (SELECT count(*) FROM player WHERE player_id = b.striker) AS p
          FROM ball_by_ball b WHERE season IS NOT NULL)
    GROUP BY season"""

APPEARANCE_CONFLICTS_SQL = union_all(
    f"""SELECT player_id, '{name}' AS attribute, {stripped(name)} AS appearance_value,
               count(*) AS appearances
        FROM {_VALID_APPEARANCES} a
        WHERE player_id IN (SELECT player_id FROM player)
          AND NOT EXISTS (
              SELECT 1 FROM player p
              WHERE p.player_id = a.player_id
                AND {stripped(f"p.{name}")} IS NOT DISTINCT FROM {stripped(f"a.{name}")})
        GROUP BY ALL"""
    for name in ("player_name", "dob", "batting_hand", "bowling_skill", "country_name")
)

_VIOLATIONS = {
    "missing_key": f"NOT ({HAS_DELIVERY_KEY})",
    "over_range": "over_id < 1 OR over_id > 20",
    "runs_range": "runs_scored < 0 OR runs_scored > 7",
    "extras_sum": "ifnull(extra_runs, 0) <> list_sum([0, wides, legbyes, byes, noballs, penalty])",
    "same_batter": "striker = non_striker",
    "wicket_without_batter": "bowler_wicket AND player_out IS NULL",
}

DELIVERY_RULE_CHECK_SQL = union_all(
    f"""SELECT {DELIVERY_KEY}, '{rule}' AS rule_name, count(*) AS bad_rows
        FROM ball_by_ball WHERE {condition} GROUP BY ALL"""
    for rule, condition in _VIOLATIONS.items()
)

INCOMPLETE_OVERS_SQL = f"""
    SELECT * FROM (
        SELECT match_id, innings_no, over_id, count(DISTINCT ball_id) AS balls,
               max(ball_id) - balls AS missing_balls,
               balls - count(DISTINCT ball_id) FILTER (WHERE NOT {IS_LEGAL}) AS legal_balls,
               over_id = max(over_id) OVER (PARTITION BY match_id, innings_no) AS is_last
        FROM ball_by_ball WHERE {HAS_DELIVERY_KEY} AND ball_id >= 1
        GROUP BY match_id, innings_no, over_id)
    WHERE missing_balls > 0 OR legal_balls > 6 OR (legal_balls < 6 AND NOT is_last)"""

SEASON_LABEL_AUDIT_SQL = union_all(
    f"""SELECT '{table}' AS table_name, match_season, labelled_season,
               count(DISTINCT match_id) AS match_count, count(*) AS row_count
        FROM (SELECT match_id, {season_column} AS labelled_season FROM {source})
        JOIN (SELECT match_id, min(season_year) AS match_season, list(season_year) AS seasons
              FROM match_info GROUP BY ALL) USING (match_id)
        WHERE labelled_season IS NULL OR list_contains(seasons, labelled_season) IS NOT TRUE
        GROUP BY ALL"""
    for table, source, season_column in (
        ("ball_by_ball", "ball_by_ball", "season"),
        ("player_match", _VALID_APPEARANCES, "season_year"),
    )
)

DISMISSAL_FLAG_AUDIT_SQL = union_all(
    f"""SELECT '{flag}' AS flag, {count_where(flag)} AS true_rows,
               {count_where(f"{flag} AND is_unknown")} AS only_record_rows,
               {count_where(f"{flag} AND NOT is_unknown AND NOT is_due")} AS unsupported_rows,
               {count_where(f"NOT {flag} AND is_due")} AS missed_rows,
               {count_where(f"{flag} IS NULL")} AS unrecorded_rows
        FROM (SELECT {flag}, {is_null_like(normalize_text("out_type"))} AS is_unknown,
                     list_contains({list(out_types)}, {normalize_text("out_type")}) AS is_due
              FROM ball_by_ball)
        HAVING count(*) > 0""" for flag, out_types in OUT_TYPES_BY_FLAG.items()
)

RESULT_AUDIT_SQL = f"""
    WITH balls AS (SELECT DISTINCT * FROM ({MERGE_CORRECTIONS_SQL})),
    sides AS (
        SELECT match_id, innings_no,
               (SELECT min(team_name) FROM team WHERE team_sk = battingteam_sk) AS side
        FROM balls WHERE battingteam_sk IS NOT NULL GROUP BY match_id, innings_no, battingteam_sk
        QUALIFY row_number() OVER (
            PARTITION BY match_id, innings_no ORDER BY count(*) DESC, battingteam_sk) = 1),
    innings AS (
        SELECT match_id, innings_no, side, count(DISTINCT player_out) AS wickets,
               sum({BAT_RUNS} + coalesce(extra_runs, 0))::BIGINT AS runs
        FROM balls LEFT JOIN sides USING (match_id, innings_no) GROUP BY ALL)
    SELECT *, CASE WHEN match_winner IS NULL OR match_winner = 'NULL' THEN 'no_result'
                   WHEN derived_winner IS NULL THEN 'undecided'
                   WHEN {normalize_text("match_winner")} <> {normalize_text("derived_winner")} THEN 'winner_differs'
                   WHEN win_margin IS DISTINCT FROM derived_margin THEN 'margin_differs'
                   ELSE 'agrees' END AS verdict
    FROM (SELECT DISTINCT m.match_id, match_winner, win_margin,
                 a.runs AS first_runs, b.runs AS second_runs,
                 CASE WHEN a.runs > b.runs THEN a.side WHEN a.runs < b.runs THEN b.side
                      WHEN a.runs = b.runs AND c.runs > d.runs THEN c.side
                      WHEN a.runs = b.runs AND c.runs < d.runs THEN d.side END AS derived_winner,
                 CASE WHEN a.runs > b.runs THEN a.runs - b.runs
                      WHEN a.runs < b.runs THEN 10 - b.wickets END AS derived_margin
          FROM match_info m
          LEFT JOIN innings a ON a.match_id = m.match_id AND a.innings_no = 1
          LEFT JOIN innings b ON b.match_id = m.match_id AND b.innings_no = 2
          LEFT JOIN innings c ON c.match_id = m.match_id AND c.innings_no = 3
          LEFT JOIN innings d ON d.match_id = m.match_id AND d.innings_no = 4
          WHERE m.match_id IS NOT NULL)"""
