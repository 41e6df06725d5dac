"""Curation and the optional cleaning steps in DuckDB SQL."""

from scorebook.league.cleaning import UNUSED_COLUMNS
from scorebook.queries.common_sql import (
    DELIVERY_KEY,
    curated_table_sql,
    stripped,
    union_all,
    parse_integer,
)
from scorebook.schemas import BALL_BY_BALL, MATCH_INFO, PLAYER, PLAYER_MATCH, TEAM

CURATE_TEAM_SQL = curated_table_sql(TEAM)
CURATE_PLAYER_SQL = curated_table_sql(PLAYER)
CURATE_MATCH_SQL = curated_table_sql(MATCH_INFO)
CURATE_PLAYER_MATCH_SQL = curated_table_sql(PLAYER_MATCH)
CURATE_BALL_BY_BALL_SQL = curated_table_sql(BALL_BY_BALL)

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM ball_by_ball"

DEDUP_ON_KEY_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY match_id, player_id) AS copies
    FROM player_match
    QUALIFY row_number() OVER (
        PARTITION BY match_id, player_id
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in PLAYER_MATCH.names)}) = 1"""

NULLIFY_PLACEHOLDERS_SQL = f"""
    SELECT * REPLACE (if(lower(bowling_skill) = 'n/a', NULL, bowling_skill) AS bowling_skill)
    FROM (SELECT * REPLACE ({stripped("bowling_skill")} AS bowling_skill) FROM player)"""

DROP_UNUSED_COLUMNS_SQL = union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {position} AS column_no,
               count(*) AS row_count, count({name}) AS filled_count
        FROM {spec.name}"""
    for spec, unused in UNUSED_COLUMNS.items()
    for position, name in enumerate(
        (name for name in spec.names if name not in unused), start=1
    )
)


def _team_id_sql(team_column: str) -> str:
    id_lookup = f"(SELECT min(team_id) FROM team WHERE team_name = b.{team_column})"
    return (
        f"coalesce({id_lookup}, {parse_integer(f'b.{team_column}')}) AS {team_column}"
    )


RESOLVE_TEAM_IDS_SQL = f"""
    SELECT {DELIVERY_KEY}, {_team_id_sql("team_batting")}, {_team_id_sql("team_bowling")}
    FROM ball_by_ball b"""
