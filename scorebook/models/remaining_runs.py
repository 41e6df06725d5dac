"""Expected remaining runs in a first innings, modelled as state values in a Markov chain."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lead, least, lit

from scorebook.functions.scoring import OVERS_PER_INNINGS, WICKETS_PER_INNINGS
from scorebook.league.innings import over_totals

_STATE_COLUMNS = ["over_id", "wickets_lost"]
_NEXT_STATE_COLUMNS = ["next_over", "next_wickets"]


def expected_remaining_runs(deliveries: DataFrame) -> DataFrame:
    """Return the expected remaining runs for each over and number of wickets lost before it.

    A state's value is the mean, across its observed overs, of the over's runs plus the value of the
    next state. Spark aggregates the state transitions. With only 200 states, the transition table
    stays under 20,000 rows for any input, so backward induction can run in a single task.
    """
    first_innings_filter = (
        f"innings_no = 1 AND over_id BETWEEN 1 AND {OVERS_PER_INNINGS}"
    )
    match_window = Window.partitionBy("match_id").orderBy("over_id")
    prior_wickets = F.sum("over_wickets").over(match_window) - F.col("over_wickets")
    transitions = (
        over_totals(deliveries.where(first_innings_filter))
        .withColumn(
            "wickets_lost",
            least(prior_wickets, lit(WICKETS_PER_INNINGS - 1)).cast("int"),
        )
        .withColumns(
            {
                next_col: lead(col).over(match_window)
                for col, next_col in zip(_STATE_COLUMNS, _NEXT_STATE_COLUMNS)
            }
        )
        .groupBy(*_STATE_COLUMNS, *_NEXT_STATE_COLUMNS)
        .agg(count("*").alias("overs_seen"), F.sum("over_runs").alias("runs"))
    )
    schema = "over_id int, wickets_lost int, overs_seen bigint, expected_runs double"
    return transitions.groupBy().applyInPandas(_run_backward_induction, schema)


def _run_backward_induction(moves: pd.DataFrame) -> pd.DataFrame:
    state_values: dict[tuple[int, int], float] = {}
    rows = []
    for state, transitions in reversed(list(moves.groupby(_STATE_COLUMNS))):
        next_values = [
            state_values.get(key, 0.0)
            for key in zip(transitions.next_over, transitions.next_wickets)
        ]
        num_overs = transitions.overs_seen.sum()
        state_values[state] = (
            transitions.runs.sum() + transitions.overs_seen @ next_values
        ) / num_overs
        rows.append((*state, num_overs, state_values[state]))
    return pd.DataFrame(rows, columns=[*_STATE_COLUMNS, "overs_seen", "expected_runs"])
