"""DuckDB SQL fragments shared by the reference statements."""

from __future__ import annotations

from collections.abc import Iterable

from scorebook.schemas import LEAGUE_TABLES, TableSpec

DELIVERY_KEY = "match_id, innings_no, over_id, ball_id"
HAS_DELIVERY_KEY = (
    "match_id IS NOT NULL AND innings_no IS NOT NULL "
    "AND over_id IS NOT NULL AND ball_id IS NOT NULL"
)
BAT_RUNS = "coalesce(runs_scored, 0)::BIGINT"
TEAM_RUNS = f"({BAT_RUNS} + coalesce(extra_runs, 0))"
IS_LEGAL = "(coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0)"
IS_DATA_LINE = "line_no > 1 AND trim(line_text, ' ') <> ''"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def is_well_formed_date(text: str) -> str:
    return f"regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"


def day(text: str) -> str:
    return (
        f"CASE WHEN {is_well_formed_date(text)} AND {text} NOT LIKE '%/0000' "
        f"THEN try_strptime({text}, '%m/%d/%Y')::DATE END"
    )


def curated_date(text: str) -> str:
    return f"strftime({day(text)}, '%d-%m-%Y')"


def stripped(text: str) -> str:
    return f"replace({text}, chr(65533), '')"


def normalize_text(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def is_null_like(value: str) -> str:
    return f"({value} IS NULL OR lower({value}::VARCHAR) IN ('', 'null', 'n/a'))"


def numeric_text_or_null(text: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), {text}, NULL)"


def parse_integer(text: str) -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS BIGINT), NULL)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two integers, rounded half up to two decimal places."""
    return f"(sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // (2 * {denominator})))::DOUBLE / 100"


def curated_table_sql(
    spec: TableSpec, source: str | None = None, season: int | None = 2008
) -> str:
    """Build SQL that curates ``source`` (default ``spec.name``) for one season, or all if None."""
    transforms = {
        "dob": curated_date,
        "match_date": curated_date,
        "batting_hand": stripped,
        "bowling_skill": stripped,
    }
    columns = [
        f"{transforms[name](name)} AS {name}" if name in transforms else name
        for name in spec.names
    ]
    season_filter = "IS NOT NULL" if season is None else f"= {season}"
    conditions = [
        f"{spec.season_column} {season_filter}" if spec.season_column else "true"
    ]
    if "player_match_sk" in spec.columns:
        conditions.append("player_match_sk <> -1")
    where_clause = " AND ".join(conditions)
    return (
        f"SELECT {', '.join(columns)} FROM {source or spec.name} WHERE {where_clause}"
    )


def unpivot_as_text(*specs: TableSpec) -> str:
    """Build SQL that unpivots the given tables (default: all five) to one text row per cell."""
    return union_all(
        f"SELECT '{spec.name}' AS table_name, '{name}' AS column_name, "
        f"{name}::VARCHAR AS cell_value FROM {spec.name}"
        for spec in specs or LEAGUE_TABLES
        for name in spec.names
    )


def split_csv_line(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))"""


def cast_cell(cell: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({cell}, '')"
    if sql_type == "boolean":
        return (
            f"CASE WHEN lower({cell}) IN ('1', 'true') THEN true "
            f"WHEN lower({cell}) IN ('0', 'false') THEN false END"
        )
    return f"if(regexp_full_match({cell}, '[+-]?[0-9]+'), try_cast({cell} AS {sql_type}), NULL)"


def data_lines(spec: TableSpec) -> str:
    return f"""(SELECT *, {split_csv_line("line_text")} AS cells FROM csv_lines
                WHERE file_kind = '{spec.file_kind}' AND {IS_DATA_LINE})"""


def parse_csv_lines(spec: TableSpec) -> str:
    """Build SQL that parses the CSV lines of one file kind into a typed table."""
    columns = (
        f"{cast_cell(f'cells[{position}]', sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(spec.columns.items(), start=1)
    )
    return f"SELECT {', '.join(columns)} FROM {data_lines(spec)}"
