"""The derived tables in DuckDB SQL."""

from scorebook.queries.common_sql import (
    BAT_RUNS,
    DELIVERY_KEY,
    HAS_DELIVERY_KEY,
    count_where,
    day,
)

MERGE_CORRECTIONS_SQL = f"""
    WITH latest AS (
        SELECT * FROM ball_corrections WHERE {HAS_DELIVERY_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY {DELIVERY_KEY} ORDER BY issued_at DESC, correction_id DESC) = 1)
    SELECT b.* FROM ball_by_ball b ANTI JOIN latest USING ({DELIVERY_KEY})
    UNION ALL
    SELECT * EXCLUDE (correction_id, issued_at, voided) FROM latest WHERE voided IS NOT TRUE"""

REFRESH_AFTER_CORRECTIONS_SQL = f"""
    SELECT season, striker,
           {count_where("NOT corrected")} AS old_deliveries,
           {count_where("corrected")} AS new_deliveries,
           sum(if(corrected, 0, {BAT_RUNS}))::BIGINT AS old_runs,
           sum(if(corrected, {BAT_RUNS}, 0))::BIGINT AS new_runs
    FROM (SELECT *, false AS corrected FROM ball_by_ball
          UNION ALL SELECT *, true FROM ({MERGE_CORRECTIONS_SQL}))
    WHERE season IS NOT NULL AND striker IS NOT NULL
    GROUP BY season, striker
    HAVING old_deliveries <> new_deliveries OR old_runs <> new_runs"""


def _player_details_sql(role: str) -> str:
    return f"""
        {role}, (SELECT min(player_name) FROM player WHERE player_id = b.{role}) AS {role}_name,
        (SELECT min(player_team) FROM player_match
         WHERE match_id = b.match_id AND player_id = b.{role} AND player_match_sk <> -1
        ) AS {role}_team"""


DELIVERY_FACT_SQL = f"""
    SELECT {DELIVERY_KEY}, season,
           (SELECT min({day("m.match_date")}) FROM match_info m
            WHERE m.match_id = b.match_id) AS played_on,
           (SELECT min(venue_name) FROM match_info m WHERE m.match_id = b.match_id) AS venue_name,
           {_player_details_sql("striker")}, {_player_details_sql("bowler")},
           runs_scored, extra_runs, bowler_wicket
    FROM ball_by_ball b"""


def _unambiguous_value_sql(column: str, condition: str) -> str:
    return f"""(SELECT if(count(DISTINCT a.{column}) = 1, min(a.{column}), NULL)
                FROM player_match a WHERE a.player_match_sk <> -1 AND {condition})"""


def _resolved_player_sql(role: str, surrogate_key: str) -> str:
    id_lookup = _unambiguous_value_sql(
        "player_id",
        f"a.player_match_sk = b.{surrogate_key} AND a.match_id = b.true_match",
    )
    return f"coalesce({id_lookup}, {role}) AS true_{role}"


REPAIR_DELIVERIES_SQL = f"""
    WITH placed AS (
        SELECT *,
               coalesce(b.match_id, {_unambiguous_value_sql("match_id", "a.player_match_sk = striker_match_sk")})
               AS true_match
        FROM ball_by_ball b),
    majority AS (
        SELECT true_match, season AS majority
        FROM placed WHERE season IS NOT NULL GROUP BY true_match, season
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY true_match)),
    mended AS (
        SELECT b.*, coalesce(majority, season) AS true_season,
               {_resolved_player_sql("striker", "striker_match_sk")},
               {_resolved_player_sql("non_striker", "nonstriker_match_sk")},
               {_resolved_player_sql("bowler", "bowler_match_sk")}
        FROM placed b LEFT JOIN majority USING (true_match))
    SELECT true_match AS match_id, innings_no, over_id, ball_id, true_season AS season,
           true_striker AS striker, true_non_striker AS non_striker, true_bowler AS bowler,
           runs_scored,
           (true_match IS DISTINCT FROM m.match_id)::INT
           + (true_season IS DISTINCT FROM m.season)::INT
           + (true_striker IS DISTINCT FROM m.striker)::INT
           + (true_non_striker IS DISTINCT FROM m.non_striker)::INT
           + (true_bowler IS DISTINCT FROM m.bowler)::INT AS repaired_cells
    FROM mended m"""
