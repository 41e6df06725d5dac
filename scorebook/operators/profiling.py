"""Column profiling for arbitrary flat tables.

Most functions take ``counts``, the output of :func:`cells.cell_counts`. It has one row per distinct
value in each column, so high-frequency values cannot skew downstream steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    row_number,
    struct,
    when,
)

from scorebook.functions.numbers import (
    parse_double,
    percent,
    format_percent,
    rounded_percent,
    rounded_ratio,
)
from scorebook.operators.cells import COLUMN_KEY, cell_counts, schema_summary
from scorebook.operators.frames import (
    Tables,
    rename_by_position,
    union_with_label,
    union_all,
)

# Above this a double cannot represent two decimal places, so an exact mean adds no precision.
_MAX_EXACT_MEAN = 1e15

# Exact values are split into trillions and a remainder so that sums never overflow.
_TRILLION = f"{10**12}BD"


def column_profile(counts: DataFrame, *, labels: bool = False) -> DataFrame:
    """Compute counts, missing values, string min/max, sum, mean, length and mode per column.

    The sum and mean cover values that parse as decimal numbers. Values up to 1e25 with at most six
    decimal places are always summed exactly; others are summed separately as doubles and added
    last. The mode may be null; ties prefer null, then the smallest value. With ``labels``, the
    unique and missing percentages are formatted as strings such as 12.5%.
    """
    is_not_null = col("cell_value").isNotNull()
    by_frequency = struct((-col("frequency")).alias("rarity"), "cell_value")
    totals = (
        _with_numeric_values(counts)
        .groupBy(*COLUMN_KEY)
        .agg(
            *_sizes(),
            F.min("cell_value").alias("min_value"),
            F.max("cell_value").alias("max_value"),
            expr("sum(frequency) FILTER (WHERE number IS NOT NULL) AS numerals"),
            expr("coalesce(sum(trillions * weight), 0) AS trillions"),
            expr("coalesce(sum(rest * weight), 0) AS rest"),
            expr("sum(if(rest IS NULL, number, 0) * frequency) AS extremes"),
            F.sum(when(is_not_null, length("cell_value") * col("frequency"))).alias(
                "length"
            ),
            F.min(by_frequency)["cell_value"].alias("top_value"),
            F.max("frequency").alias("top_frequency"),
        )
    )
    exact_sum = expr(f"try_cast(trillions AS decimal(18, 0)) * {_TRILLION} + rest")
    subtotal = coalesce(exact_sum.cast("double"), expr("trillions * 1e12 + rest"))
    total = subtotal + col("extremes")
    approx_mean = F.round(total / col("numerals"), 2)
    exact_mean = when(
        (col("extremes") == 0) & (F.abs(approx_mean) < _MAX_EXACT_MEAN),
        rounded_ratio(exact_sum, "numerals"),
    )

    def percent_of_rows(count_col: str) -> Column:
        percentage = rounded_percent(count_col, "row_count")
        return format_percent(percentage) if labels else percentage

    return totals.select(
        "table_name",
        col("column_name").alias("attribute"),
        "row_count",
        col("distinct_count").alias("unique_count"),
        percent_of_rows("distinct_count").alias("unique_pct"),
        "missing_count",
        percent_of_rows("missing_count").alias("missing_pct"),
        "min_value",
        "max_value",
        coalesce(exact_mean, approx_mean).alias("avg_value"),
        total.alias("sum_value"),
        rounded_ratio("length", "row_count").alias("avg_len"),
        "top_value",
        "top_frequency",
        rounded_percent("top_frequency", "row_count").alias("top_pct"),
    )


def column_sizes(counts: DataFrame) -> DataFrame:
    """Return ``row_count``, ``missing_count`` and non-null ``distinct_count`` per column."""
    return counts.groupBy(*COLUMN_KEY).agg(*_sizes())


def frequent_values(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's ``limit`` most frequent values; ties sort ascending, nulls first."""
    ranked = _top_values_per_column(
        counts, [desc("frequency"), asc("cell_value")], limit
    )
    return ranked.select(
        *COLUMN_KEY,
        "value_rank",
        "cell_value",
        "frequency",
        percent("frequency", "row_count").alias("share_pct"),
    )


def column_domains(counts: DataFrame, limit: int = 1000) -> DataFrame:
    """Return each column's first ``limit`` distinct values in string order, and its cardinality."""
    return _top_values_per_column(counts, [asc("cell_value")], limit).selectExpr(
        *COLUMN_KEY,
        "cell_value",
        "distinct_count + int(missing_count > 0) AS domain_size",
    )


def column_alerts(sizes: DataFrame, missing_threshold: float = 0.5) -> DataFrame:
    """Return one row per column and triggered alert, given the output of :func:`column_sizes`."""
    conditions = {
        "empty": "missing_count = row_count",
        "mostly_missing": f"missing_count > {missing_threshold} * row_count AND distinct_count > 0",
        "constant": "distinct_count = 1",
        "all_unique": "distinct_count = row_count",
    }
    alerts = array(*(when(expr(sql), alert) for alert, sql in conditions.items()))
    return sizes.select(
        *COLUMN_KEY,
        explode(array_compact(alerts)).alias("alert"),
        "row_count",
        "missing_count",
        "distinct_count",
    )


def column_summary(tables: Tables) -> DataFrame:
    """Return row, non-null and distinct counts and the string maximum, for reconciling loads.

    Every column gets a row, even if its table is empty.
    """
    all_columns = schema_summary(tables).selectExpr(*COLUMN_KEY, "0L AS frequency")
    return (
        union_all([cell_counts(tables), all_columns])
        .groupBy(*COLUMN_KEY)
        .agg(*_sizes(), F.max("cell_value").alias("max_value"))
        .selectExpr(
            *COLUMN_KEY,
            "row_count",
            "row_count - missing_count AS filled_count",
            "distinct_count",
            "max_value",
        )
    )


def table_overview(tables: Tables) -> DataFrame:
    """Count each table's rows, columns, null cells and duplicate rows in a single pass."""

    def summarize(df: DataFrame) -> DataFrame:
        df = rename_by_position(df)
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in df.columns)
        distinct = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return distinct.selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"coalesce(sum(copies * ({null_count_sql})), 0) AS missing_cells",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        )

    return union_with_label(
        {name: summarize(df) for name, df in tables.items()}
    ).select(
        "table_name",
        "row_count",
        "column_count",
        "missing_cells",
        percent("missing_cells", expr("row_count * column_count")).alias("missing_pct"),
        "duplicate_rows",
        percent("duplicate_rows", "row_count").alias("duplicate_pct"),
    )


def _sizes() -> list[Column]:
    return [
        expr("sum(frequency) AS row_count"),
        expr("sum(if(cell_value IS NULL, frequency, 0)) AS missing_count"),
        expr("count(cell_value) AS distinct_count"),
    ]


def _with_numeric_values(counts: DataFrame) -> DataFrame:
    """Add each value's parsed ``number`` and, if it fits a decimal, its trillions and remainder."""
    # Outside this range the cast would be inexact, or very slow for a value like 1e-999999999.
    decimal = """CASE WHEN number = 0 THEN 0
                      WHEN abs(number) BETWEEN 1e-6 AND 1e25
                      THEN try_cast(cell_value AS decimal(32, 6)) END"""
    return (
        counts.withColumn("number", parse_double("cell_value"))
        .withColumn("exact", expr(decimal))
        .withColumn("exact", expr("if(double(exact) = number, exact, NULL)"))
        .selectExpr(
            "*",
            f"CAST(exact div {_TRILLION} AS decimal(14, 0)) AS trillions",
            f"CAST(exact % {_TRILLION} AS decimal(18, 6)) AS rest",
            "CAST(frequency AS decimal(19, 0)) AS weight",
        )
    )


def _top_values_per_column(
    counts: DataFrame, order: list[Column], limit: int
) -> DataFrame:
    """Return each column's first ``limit`` values in ``order``, joined to :func:`column_sizes`.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies
    the limit before the shuffle. The sizes have one row per column, so they can be broadcast.
    """
    rank = row_number().over(Window.partitionBy(*COLUMN_KEY).orderBy(*order))
    # Referencing frequency on both sides of the join lets Spark reuse the scan and shuffle.
    ranked = counts.filter("frequency > 0").withColumn("value_rank", rank)
    top_values = ranked.filter(col("value_rank") <= limit)
    return top_values.join(broadcast(column_sizes(counts)), COLUMN_KEY)
