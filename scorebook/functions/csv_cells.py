"""Split CSV lines (RFC 4180) into cells and cast them using strict type rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    substring_index,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_CELL_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def strip_byte_order_mark(line: Column | str) -> Column:
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def is_blank(line: Column | str) -> Column:
    """Return whether the line has only spaces and control characters.

    Spark's CSV reader skips such lines.
    """
    return ~rlike(line, lit(r"[^\x00-\x20]"))


def is_well_quoted(line: Column | str) -> Column:
    return ~_has_quotes(line) | rlike(line, lit(_WELL_QUOTED_LINE))


def split_cells(line: Column | str, max_cells: int | None = None) -> Column:
    """Split a line into an array of unquoted, untrimmed cells; empty cells are empty strings.

    If ``max_cells`` is set, the line is truncated to that many cells before splitting. Unlike
    ``from_csv``, this exposes the cell count and accepts any number of cells.
    """
    terminated_line = concat(line, lit(","))
    plain_line = line
    if max_cells is not None:
        terminated_line = regexp_extract(
            terminated_line, rf"\A(?:{_CELL_AND_COMMA}){{0,{max_cells}}}+", 0
        )
        plain_line = substring_index(line, ",", max_cells)
    raw_cells = regexp_extract_all(terminated_line, lit(_CELL_AND_COMMA))
    return when(_has_quotes(line), transform(raw_cells, _unquote)).otherwise(
        split(plain_line, ",")
    )


def header_names(line: Column | str) -> Column:
    return split_cells(strip_byte_order_mark(line))


def cast_cell_sql(cell: str, sql_type: str) -> str:
    """Build SQL that casts the string expression ``cell`` to ``sql_type``, or null if invalid.

    Numbers must be optionally signed ASCII digits within the type's range, and booleans must be 1,
    0, true or false (case-insensitive). This returns a SQL string because wide tables need it for
    every column, and one ``selectExpr`` is much faster to build than hundreds of Column objects.
    """
    if sql_type == "string":
        return f"nullif({cell}, '')"
    if sql_type == "boolean":
        is_valid = f"lower({cell}) IN ('1', '0', 'true', 'false')"
    else:
        is_valid = rf"{cell} RLIKE r'\A[+-]?[0-9]+\z'"
    return f"CASE WHEN {is_valid} THEN try_cast({cell} AS {sql_type}) END"


def has_value_sql(cell: str) -> str:
    """Build a SQL predicate for a populated cell. Files encode missing values as '' or 'NULL'."""
    return f"{cell} NOT IN ('', 'NULL')"


def _has_quotes(line: Column | str) -> Column:
    return contains(line, lit('"'))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(cell)
