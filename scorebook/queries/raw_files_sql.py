"""DuckDB SQL for the CSV scans and audits, reading directly from the csv_lines table."""

from scorebook.queries.common_sql import (
    IS_DATA_LINE,
    count_where,
    split_csv_line,
    data_lines,
    normalize_text,
    cast_cell,
    parse_csv_lines,
    union_all,
)
from scorebook.schemas import LEAGUE_TABLES, MATCH_INFO, PLAYER_MATCH, TableSpec

_LINE_WITHOUT_BOM = (
    "if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text)"
)

CSV_TYPED_SCAN_SQL = parse_csv_lines(PLAYER_MATCH)

_CELLS_BY_NAME = ", ".join(
    f"nullif(cells[list_position(header, '{name}')], '') AS {name}"
    for name in MATCH_INFO.names
)
CSV_STRING_SCAN_SQL = f"""
    SELECT {_CELLS_BY_NAME}
    FROM {data_lines(MATCH_INFO)}
    LEFT JOIN (SELECT file_id, {split_csv_line(f"lower({_LINE_WITHOUT_BOM})")} AS header
               FROM csv_lines WHERE line_no = 1) USING (file_id)"""

CSV_HEADERLESS_SCAN_SQL = f"""
    SELECT {", ".join(f"nullif(cells[{index + 1}], '') AS _c{index}" for index in range(7))}
    FROM (SELECT {split_csv_line(_LINE_WITHOUT_BOM)} AS cells FROM csv_lines
          WHERE file_kind = 'Player' AND trim({_LINE_WITHOUT_BOM}, ' ') <> '')"""

RAW_SNAPSHOT_SQL = union_all(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count,
               {len(spec.names)} AS column_count,
               {" + ".join(count_where(f"{name} IS NULL") for name in spec.names)} AS null_cells
        FROM ({parse_csv_lines(spec)})""" for spec in LEAGUE_TABLES
)


def _cast_fails_sql(position: int, sql_type: str) -> str:
    cell = f"cells[{position}]"
    return f"{cell} NOT IN ('', 'NULL') AND {cast_cell(cell, sql_type)} IS NULL"


def _rejected_lines_sql(spec: TableSpec) -> str:
    cast_failure_cases = " ".join(
        f"WHEN {_cast_fails_sql(position, sql_type)} THEN '{name}'"
        for position, (name, sql_type) in enumerate(spec.columns.items(), start=1)
    )
    return f"""
        SELECT file_id, line_no, file_kind,
               CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                    THEN 'bad_quoting'
                    WHEN len(cells) < {len(spec.names)} THEN 'too_few_cells'
                    WHEN len(cells) > {len(spec.names)} THEN 'too_many_cells'
                    WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
               if(reason = 'bad_value', bad_column, NULL) AS column_name, line_text
        FROM (SELECT *, CASE {cast_failure_cases} END AS bad_column FROM {data_lines(spec)})
        WHERE reason IS NOT NULL"""


_UNKNOWN_KIND_LINES = f"""
    SELECT file_id, line_no, file_kind, 'unknown_kind', NULL, line_text FROM csv_lines
    WHERE {IS_DATA_LINE} AND file_kind NOT IN {tuple(spec.file_kind for spec in LEAGUE_TABLES)}"""

CSV_QUARANTINE_SQL = union_all(
    [*map(_rejected_lines_sql, LEAGUE_TABLES), _UNKNOWN_KIND_LINES]
)

CSV_HEADER_CHECK_SQL = union_all(
    f"""SELECT file_id, file_kind,
               CASE WHEN found = expected THEN 'ok'
                    WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
                    ELSE 'different' END AS status,
               len(expected)::INT AS expected_columns, len(found)::INT AS found_columns,
               list_min(list_filter(
                   range(1, len(found) + len(expected)),
                   lambda place: found[place] IS DISTINCT FROM expected[place]
               ))::INT AS first_mismatch,
               (SELECT count(*) FROM csv_lines
                WHERE file_id = header.file_id AND {IS_DATA_LINE}) AS data_lines
        FROM (SELECT file_id, file_kind, {spec.names} AS expected,
                     list_transform({split_csv_line(_LINE_WITHOUT_BOM)}, lambda name: {normalize_text("name")}) AS found
              FROM csv_lines WHERE line_no = 1 AND file_kind = '{spec.file_kind}') header"""
    for spec in LEAGUE_TABLES
)


def _narrow_cast_fails_sql(position: int, sql_type: str) -> str:
    if sql_type == "boolean":
        return f"lower(cells[{position}]) NOT IN ('true', 'false')"
    return _cast_fails_sql(
        position, "decimal(10,0)" if sql_type.startswith("decimal") else "int"
    )


_SPLIT_LINE_CTES = ", ".join(
    f"{spec.name}_lines AS MATERIALIZED {data_lines(spec)}" for spec in LEAGUE_TABLES
)
CSV_CAST_LOSS_AUDIT_SQL = f"WITH {_SPLIT_LINE_CTES} " + union_all(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS given_cells,
               {count_where(_narrow_cast_fails_sql(position, sql_type))} AS lost_narrow,
               {count_where(_cast_fails_sql(position, sql_type))} AS lost_wide
        FROM {spec.name}_lines WHERE cells[{position}] NOT IN ('', 'NULL')"""
    for spec in LEAGUE_TABLES
    for position, (name, sql_type) in enumerate(spec.columns.items(), start=1)
    if sql_type != "string"
)
