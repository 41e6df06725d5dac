"""DuckDB SQL for the expected contents of the stored tables."""

from scorebook.queries.common_sql import curated_table_sql
from scorebook.schemas import MATCH_INFO, PLAYER

READ_ALL_APPEARANCES_SQL = "SELECT * FROM player_match"

READ_SEASON_OF_MATCHES_SQL = "SELECT * FROM match_info WHERE season_year = 2008"

REPLACE_ALL_PLAYERS_SQL = f"""
    SELECT * REPLACE (if(lower(bowling_skill) = 'n/a', NULL, bowling_skill) AS bowling_skill)
    FROM ({curated_table_sql(PLAYER)})"""

REPLACE_SEASON_OF_MATCHES_SQL = f"""
    {curated_table_sql(MATCH_INFO)}
    UNION ALL SELECT * FROM match_info WHERE season_year IS DISTINCT FROM 2008"""

REPLACE_TABLE_SAFELY_SQL = f"""
    SELECT unnest([1, 2]) AS attempt, * FROM player
    UNION ALL SELECT 3, * FROM ({curated_table_sql(PLAYER)})"""
