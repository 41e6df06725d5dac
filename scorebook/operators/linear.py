"""Distributed solver for sparse linear systems, with the matrix and unknowns stored as DataFrames.

Only a few aggregates per iteration are collected to the driver, so the number of unknowns can scale
with the data. A vector is a DataFrame of ``node`` and ``value``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scorebook.operators.joins import SALT, HotKeys
from scorebook.runtime import scratch
from scorebook.runtime.session import partitions_for, rows_per_task

_MAX_ITERATIONS = 1000


class SparseMatrix:
    """A matrix of ``size`` (row, column, weight) entries, shuffled once and cached for reuse.

    Use it as a context manager so that the entries are unpersisted on exit.
    """

    def __init__(self, entries: DataFrame, size: int) -> None:
        spark = entries.sparkSession
        entries = entries.toDF("row", "node", "weight")
        hot_keys = (
            HotKeys.find(entries, ["node"]) if size > rows_per_task(spark) else None
        )
        self._hot = hot_keys if hot_keys and hot_keys.hashes else None
        self._keys = ["node", SALT] if self._hot else ["node"]
        self._entries = (
            (self._hot.spread(entries) if self._hot else entries)
            .repartition(partitions_for(spark, size), *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def __enter__(self) -> SparseMatrix:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._entries.unpersist()

    def products(self, vector: DataFrame) -> DataFrame:
        """Return the terms of the matrix-vector product, before they are summed per node."""
        salted_vector = self._hot.replicate(vector) if self._hot else vector
        return self._entries.join(salted_vector.hint("merge"), self._keys).selectExpr(
            "row AS node", "weight * value AS value"
        )

    def times(self, vector: DataFrame) -> DataFrame:
        return self.products(vector).groupBy("node").agg(expr("sum(value) AS value"))


def solve(
    equations: DataFrame, coupling: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = target``, a symmetric positive definite system.

    ``equations`` has one (node, diagonal, target) row per unknown. ``coupling`` maps a vector to
    terms that this function sums per node. The solution vector is returned once the maximum
    absolute residual is within ``tolerance``.

    Uses the Chronopoulos and Gear (1989) variant of the conjugate gradient method with a diagonal
    preconditioner, which needs only one global reduction per iteration.
    """
    state = equations.toDF("node", "diagonal", "residual").selectExpr(
        "*", "0D AS solution", "0D AS direction", "0D AS direction_image"
    )
    alpha, previous_norm = 1.0, math.inf
    for _ in range(_MAX_ITERATIONS):
        state = scratch.checkpoint(_with_matrix_vector_product(state, coupling))
        norm, curvature, max_residual = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(image * residual / diagonal)",
            "coalesce(max(abs(residual)), 0)",
        ).first()
        if max_residual > 0:
            beta = norm / previous_norm
            alpha = norm / (curvature - beta * norm / alpha)
            previous_norm = norm
            state = _update_solver_state(state, beta, alpha)
        if max_residual <= tolerance:
            return state.selectExpr("node", "solution AS value")
    raise ArithmeticError(f"no solution within {_MAX_ITERATIONS} iterations")


def _with_matrix_vector_product(
    state: DataFrame, coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the preconditioned residual."""
    terms = coupling(state.selectExpr("node", "residual / diagonal AS value"))
    state_aggs = [
        expr(f"max({name}) AS {name}") for name in state.columns if name != "node"
    ]
    return (
        state.unionByName(terms, allowMissingColumns=True)
        .groupBy("node")
        .agg(*state_aggs, expr("max(residual) - coalesce(sum(value), 0) AS image"))
    )


def _update_solver_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    direction_image = f"(image + {beta!r}D * direction_image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"residual - {alpha!r}D * {direction_image} AS residual",
        f"solution + {alpha!r}D * {direction} AS solution",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
