"""Profiling and generic data quality checks in DuckDB SQL."""

from scorebook.queries.common_sql import (
    unpivot_as_text,
    count_where,
    curated_table_sql,
    is_null_like,
    numeric_text_or_null,
    rounded_ratio,
    union_all,
)
from scorebook.queries.profiles import DETERMINANTS, DRIFT_COLUMNS
from scorebook.schemas import BALL_BY_BALL, LEAGUE_TABLES, PLAYER, PLAYER_MATCH


def column_profile(unpivot_sql: str) -> str:
    return f"""
        WITH cells AS (
            SELECT *, {numeric_text_or_null("cell_value")} AS numeral,
                   count(*) OVER (PARTITION BY table_name, column_name, cell_value) AS frequency
            FROM ({unpivot_sql})),
        totals AS (
            SELECT table_name, column_name AS attribute, count(*) AS row_count,
                   count(DISTINCT cell_value) AS unique_count,
                   count(*) - count(cell_value) AS missing_count,
                   min(cell_value) AS min_value, max(cell_value) AS max_value,
                   sum((numeral::DECIMAL(30, 4) * 10000)::HUGEINT) AS ten_thousandths,
                   count(numeral) AS numerals, sum(length(cell_value)) AS characters,
                   first(cell_value ORDER BY frequency DESC, cell_value NULLS FIRST) AS top_value,
                   max(frequency) AS top_frequency
            FROM cells GROUP BY ALL)
        SELECT table_name, attribute, row_count, unique_count,
               {rounded_ratio("100 * unique_count", "row_count")} AS unique_pct, missing_count,
               {rounded_ratio("100 * missing_count", "row_count")} AS missing_pct,
               min_value, max_value,
               {rounded_ratio("ten_thousandths", "10000 * numerals")} AS avg_value,
               ten_thousandths / 10000 AS sum_value,
               {rounded_ratio("characters", "row_count")} AS avg_len, top_value, top_frequency,
               {rounded_ratio("100 * top_frequency", "row_count")} AS top_pct
        FROM totals"""


PROFILE_TABLES_SQL = f"""
    SELECT * REPLACE (unique_pct || '%' AS unique_pct, missing_pct || '%' AS missing_pct)
    FROM ({column_profile(unpivot_as_text())})"""

TABLE_OVERVIEW_SQL = union_all(
    f"""SELECT '{spec.name}' AS table_name, row_count, {len(spec.names)} AS column_count,
               missing_cells,
               100 * missing_cells / nullif(row_count * column_count, 0) AS missing_pct,
               duplicate_rows, 100 * duplicate_rows / nullif(row_count, 0) AS duplicate_pct
        FROM (SELECT count(*) AS row_count,
                     {" + ".join(count_where(f"{name} IS NULL") for name in spec.names)}
                         AS missing_cells,
                     count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.name}))
                         AS duplicate_rows
              FROM {spec.name})"""
    for spec in LEAGUE_TABLES
)

FREQUENT_VALUES_SQL = f"""
    SELECT table_name, column_name,
           (row_number() OVER (same_column ORDER BY frequency DESC, cell_value NULLS FIRST))::INT
               AS value_rank,
           cell_value, frequency, 100 * frequency / sum(frequency) OVER same_column AS share_pct
    FROM (SELECT *, count(*) AS frequency FROM ({unpivot_as_text()}) GROUP BY ALL)
    WINDOW same_column AS (PARTITION BY table_name, column_name)
    QUALIFY value_rank <= 10"""

COLUMN_ALERTS_SQL = f"""
    SELECT * FROM (
        SELECT table_name, column_name,
               unnest([if(missing_count = row_count, 'empty', NULL),
                       if(2 * missing_count > row_count AND missing_count < row_count,
                          'mostly_missing', NULL),
                       if(distinct_count = 1, 'constant', NULL),
                       if(distinct_count = row_count, 'all_unique', NULL)]) AS alert,
               row_count, missing_count, distinct_count
        FROM (SELECT table_name, column_name, count(*) AS row_count,
                     count(*) - count(cell_value) AS missing_count,
                     count(DISTINCT cell_value) AS distinct_count
              FROM ({unpivot_as_text()}) GROUP BY ALL))
    WHERE alert IS NOT NULL"""

COLUMN_DOMAINS_SQL = f"""
    SELECT *, count(*) OVER same_column AS domain_size
    FROM (SELECT DISTINCT * FROM ({unpivot_as_text(PLAYER, PLAYER_MATCH, BALL_BY_BALL)}))
    WINDOW same_column AS (PARTITION BY table_name, column_name)
    QUALIFY row_number() OVER (same_column ORDER BY cell_value NULLS FIRST) <= 1000"""

NULL_AUDIT_SQL = union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS null_like_count
        FROM {spec.name} WHERE {is_null_like(name)}"""
    for spec in (PLAYER, PLAYER_MATCH, BALL_BY_BALL)
    for name in spec.names
)


def _duplicate_check_sql(table: str, columns: str, label: str) -> str:
    return f"""
        SELECT *, if(row_count = {label}, 'No Duplicates Found', 'Duplicates Found') AS verdict
        FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
                     (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})) AS {label})"""


DUPLICATE_CHECK_SQL = union_all(
    _duplicate_check_sql(spec.name, "*", "distinct_rows") for spec in LEAGUE_TABLES
)

DUPLICATE_KEY_CHECK_SQL = union_all(
    _duplicate_check_sql(spec.name, ", ".join(spec.key), "distinct_keys")
    for spec in LEAGUE_TABLES
)

CORRUPT_TEXT_SCAN_SQL = f"""
    SELECT *, count(*) AS row_count FROM ({unpivot_as_text(PLAYER, PLAYER_MATCH)})
    WHERE unicode(cell_value) = 65533 GROUP BY ALL"""

SCHEMA_SUMMARY_SQL = f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          ELSE lower(data_type) END AS data_type,
           is_nullable = 'YES' AS is_nullable
    FROM information_schema.columns
    WHERE table_name IN {tuple(spec.name for spec in LEAGUE_TABLES)}"""

DELIVERY_VALUE_COUNTS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS cell_value, count(*) AS deliveries
        FROM ball_by_ball GROUP BY ALL"""
    for name in ("team_batting", "team_bowling", "season")
)

SEASON_DRIFT_SQL = union_all(f"""WITH shares AS (
            SELECT season, {name} AS cell,
                   count(*) / sum(count(*)) OVER (PARTITION BY season) AS part
            FROM ball_by_ball WHERE season IS NOT NULL GROUP BY season, cell),
        steps AS (
            SELECT season AS later, lag(season) OVER (ORDER BY season) AS earlier
            FROM (SELECT DISTINCT season FROM shares) QUALIFY earlier IS NOT NULL)
        SELECT '{name}' AS column_name, later AS season, earlier AS previous_season,
               sum(abs(coalesce(now, 0) - coalesce(was, 0))) / 2 AS distance,
               count(*) - count(was) AS new_values, count(*) - count(now) AS vanished_values
        FROM (SELECT later, earlier, cell, sum(part) FILTER (WHERE season = later) AS now,
                     sum(part) FILTER (WHERE season = earlier) AS was
              FROM steps JOIN shares ON season IN (later, earlier) GROUP BY ALL)
        GROUP BY ALL""" for name in DRIFT_COLUMNS)

COLUMN_DEPENDENCIES_SQL = union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
               sum(violating)::BIGINT AS violating_rows,
               {count_where("variants > 1")} AS violating_values,
               1 - sum(violating) / (SELECT count(*) FROM player_match) AS strength
        FROM (SELECT sum(n) - max(n) AS violating, count(*) AS variants
              FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM player_match GROUP BY ALL)
              GROUP BY {determinant})
        HAVING count(*) > 0"""
    for determinant in DETERMINANTS
    for dependent in PLAYER_MATCH.names
    if dependent != determinant
)

_STORED_TABLE_CTES = ", ".join(
    f"""stored_{spec.name} AS MATERIALIZED ({curated_table_sql(spec, season=None)}),
        sizes_{spec.name} AS MATERIALIZED (
            SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
                   count(DISTINCT row({", ".join(spec.key)})) AS distinct_keys
            FROM stored_{spec.name} t)""" for spec in LEAGUE_TABLES
)
_STORED_COLUMN_STATS = union_all(
    f"""FROM (SELECT '{spec.name}' AS table_name, '{name}' AS column_name,
                     {count_where(is_null_like(name))} AS null_like_count,
                     count(DISTINCT row({name})) AS domain_size
              FROM stored_{spec.name}) POSITIONAL JOIN sizes_{spec.name}"""
    for spec in LEAGUE_TABLES
    for name in spec.names
)

CHECK_LAKE_QUALITY_SQL = f"""
    WITH {_STORED_TABLE_CTES}
    SELECT *, if(distinct_rows = row_count, 'No ', '') || 'Duplicates Found' AS row_verdict,
           if(distinct_keys = row_count, 'No ', '') || 'Duplicates Found' AS key_verdict
    FROM ({_STORED_COLUMN_STATS})"""
