"""Distribution drift between periods and functional dependencies between columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from scorebook.operators.cells import value_counts
from scorebook.operators.frames import rename_by_position, union_with_label, union_all
from scorebook.operators.joins import HotKeys


def compute_drift(df: DataFrame, period_col: str) -> DataFrame:
    """Compare each column's value distribution in each period with the nearest earlier period.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = value_counts(df.filter(col(period_col).isNotNull()), by=[period_col])
    counts = counts.withColumnRenamed(period_col, "period")
    window = Window.partitionBy("column_name").orderBy("period")
    periods = (
        counts.groupBy("column_name", "period")
        .agg(F.sum("frequency").alias("period_rows"))
        .withColumns(
            {"before": lag("period").over(window), "after": lead("period").over(window)}
        )
    )
    # Emit each share twice: to compare with the previous period and as the baseline for the next.
    stack_sql = """stack(2, period, before, frequency / period_rows, 0D,
                        after, period, 0D, frequency / period_rows)
               AS (later, earlier, new_share, old_share)"""
    return (
        counts.join(periods, ["column_name", "period"])
        .selectExpr("column_name", "cell_value", stack_sql)
        .filter("later IS NOT NULL AND earlier IS NOT NULL")
        .groupBy("column_name", "later", "earlier", "cell_value")
        .agg(
            F.sum("new_share").alias("new_share"), F.sum("old_share").alias("old_share")
        )
        .groupBy("column_name", "later", "earlier")
        .agg(
            expr("sum(abs(new_share - old_share)) / 2 AS distance"),
            expr("count_if(old_share = 0) AS new_values"),
            expr("count_if(new_share = 0) AS vanished_values"),
        )
        .withColumnsRenamed({"later": period_col, "earlier": f"previous_{period_col}"})
    )


def functional_dependencies(df: DataFrame, determinants: Sequence[str]) -> DataFrame:
    """Measure the approximate functional dependency of every other column on each determinant.

    A row is a violation if its dependent value is not the mode for its determinant value.
    ``strength`` is the fraction of non-violating rows. Null counts as a value on both sides.
    """

    def compute_group_counts(determinant: str) -> DataFrame:
        # Each task counts every cell of its rows, so size tasks by cell count, not input bytes.
        renamed_df = rename_by_position(df)
        key = renamed_df.columns[df.columns.index(determinant)]
        return union_all(
            value_counts(subset_df.toDF(*df.columns), by=[determinant])
            .toDF("deciding_value", "dependent", "cell_value", "frequency")
            .groupBy("deciding_value", "dependent")
            .agg(F.sum("frequency").alias("held"), F.max("frequency").alias("agreeing"))
            .drop("deciding_value")
            for subset_df in HotKeys.find(
                renamed_df, [key], weight=len(renamed_df.columns)
            ).split(renamed_df)
        )

    return (
        union_with_label(
            {name: compute_group_counts(name) for name in determinants}, "determinant"
        )
        .groupBy("determinant", "dependent")
        .agg(
            expr("sum(held - agreeing) AS violating_rows"),
            expr("count_if(held > agreeing) AS violating_values"),
            expr("1 - sum(held - agreeing) / sum(held) AS strength"),
        )
    )
