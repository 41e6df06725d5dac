"""A full exploratory profile of any flat tables, as one long table of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    nullifzero,
    row_number,
    struct,
    to_json,
)

from scorebook.functions.numbers import rounded_percent
from scorebook.operators import profiling
from scorebook.operators.cells import COLUMN, cell_counts, schema_summary
from scorebook.operators.frames import (
    Tables,
    by_position,
    session_of,
    stack_named,
    union_all,
)
from scorebook.runtime import scratch
from scorebook.runtime.session import map_concurrently

_PLACE = [*COLUMN, "item_no"]


def profile_report(tables: Tables, top: int = 10) -> DataFrame:
    """Rows of (table_name, section, column_name, item_no, metric, value), all values as text.

    The sections are ``overview`` (per table); ``schema``, ``column``, ``frequent_value`` and
    ``warning`` (per column); and ``sample_row`` and ``duplicate_row`` (whole rows as JSON). Lists
    hold ``top`` items, numbered by ``item_no``. All figures are exact.
    """
    counts, repeated, samples = map_concurrently(
        session_of(tables),
        scratch.checkpoint,
        [
            cell_counts(tables),
            stack_named({name: _repeated_rows(rows) for name, rows in tables.items()}),
            stack_named(
                {name: _sample_rows(rows, top) for name, rows in tables.items()}
            ),
        ],
    )
    schema = schema_summary(tables)
    sizes = profiling.column_sizes(counts)
    sections = {
        "overview": _overview(schema, sizes, repeated),
        "schema": schema,
        "column": profiling.column_profile(counts).withColumnRenamed(
            "attribute", "column_name"
        ),
        "frequent_value": profiling.frequent_values(counts, top).withColumnRenamed(
            "value_rank", "item_no"
        ),
        "warning": _numbered(profiling.column_alerts(sizes), COLUMN, "alert").select(
            *_PLACE, "alert"
        ),
        "sample_row": _numbered(samples, ["table_name"], "row"),
        "duplicate_row": _numbered(repeated, ["table_name"], "-copies", "row").filter(
            col("item_no") <= top
        ),
    }
    findings = stack_named(
        {name: _as_findings(rows) for name, rows in sections.items()}, "section"
    )
    return findings.select(
        "table_name", "section", "column_name", "item_no", "metric", "value"
    )


def _overview(schema: DataFrame, sizes: DataFrame, repeated: DataFrame) -> DataFrame:
    totals = (
        union_all([schema, sizes, repeated])
        .groupBy("table_name")
        .agg(
            expr("coalesce(max(row_count), 0) AS row_count"),
            expr("count(column_no) AS column_count"),
            expr("coalesce(sum(missing_count), 0) AS missing_cells"),
            expr("coalesce(sum(copies - 1), 0) AS duplicate_rows"),
        )
    )
    rows = nullifzero("row_count")
    return totals.withColumns(
        {
            "missing_pct": rounded_percent("missing_cells", rows * col("column_count")),
            "duplicate_pct": rounded_percent("duplicate_rows", rows),
        }
    )


def _repeated_rows(rows: DataFrame) -> DataFrame:
    cells = by_position(rows)
    whole_row = struct(*cells.columns).cast(rows.schema.toNullable())
    return (
        cells.groupBy(*cells.columns)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .select(to_json(whole_row).alias("row"), "copies")
    )


def _sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """The rows with the lowest hashes: an even sample that does not depend on row order."""
    drawn = (
        rows.selectExpr("xxhash64(*) AS lot", "struct(*) AS cells")
        .orderBy("lot")
        .limit(size)
    )
    return drawn.selectExpr("to_json(cells) AS row")


def _numbered(rows: DataFrame, group: list[str], *order: str) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*map(expr, order))
    return rows.withColumn("item_no", row_number().over(window))


def _as_findings(section: DataFrame) -> DataFrame:
    place = [name for name in _PLACE if name in section.columns]
    pairs = [
        f"'{name}', string({name})" for name in section.columns if name not in place
    ]
    return section.selectExpr(
        *place, f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric, value)"
    )
