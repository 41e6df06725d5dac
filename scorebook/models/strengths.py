"""Bradley-Terry model: a team of strength s beats one of strength t with probability s / (s + t).

As regularisation, every team gets one win and one loss against a dummy opponent of strength 1. This
keeps an unbeaten team's strength finite and makes the solution unique.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scorebook.league import results
from scorebook.models.newton import minimise, sigmoid

_STRENGTHS_SCHEMA = (
    "season_year int, team_name string, played bigint, won bigint, strength double"
)


def team_strengths(matches: DataFrame) -> DataFrame:
    """Return each team's results and fitted strength per season.

    Matches are first aggregated to one row per pair of teams that met. Seasons are then fitted in
    parallel, with time and memory that scale with the number of pairs.
    """
    head_to_head = results.head_to_head(matches.where("match_winner IN (team1, team2)"))
    return head_to_head.groupBy("season_year").applyInPandas(
        _fit_season, _STRENGTHS_SCHEMA
    )


@dataclass(frozen=True)
class _SparseHessian:
    """A sparse Hessian stored as its diagonal and a ``-variance`` entry per (team, opponent)."""

    diagonal: np.ndarray
    teams: np.ndarray
    opponents: np.ndarray
    variance: np.ndarray

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``H @ x = rhs`` by conjugate gradients with a diagonal preconditioner."""
        solution, residual = np.zeros_like(rhs), rhs
        direction = residual / self.diagonal
        error = initial_error = residual @ direction
        while error > 1e-20 * initial_error:
            off_diagonal = np.bincount(
                self.teams, self.variance * direction[self.opponents]
            )
            product = self.diagonal * direction - off_diagonal
            step_size = error / (direction @ product)
            solution = solution + step_size * direction
            residual = residual - step_size * product
            previous_error = error
            error = residual @ (residual / self.diagonal)
            direction = residual / self.diagonal + error / previous_error * direction
        return solution


def _fit_season(head_to_head: pd.DataFrame) -> pd.DataFrame:
    team_idx, team_names = pd.factorize(head_to_head["team_name"])
    opponent_idx = team_names.get_indexer(head_to_head["opponent"])
    played = head_to_head["played"].to_numpy()
    won = head_to_head["won"].to_numpy()

    def compute_derivatives(
        ratings: np.ndarray,
    ) -> tuple[float, np.ndarray, _SparseHessian]:
        rating_diffs = ratings[team_idx] - ratings[opponent_idx]
        win_prob = sigmoid(rating_diffs)
        prob_vs_dummy = sigmoid(ratings)
        loss = won @ np.logaddexp(0, -rating_diffs)
        loss += (np.logaddexp(0, ratings) + np.logaddexp(0, -ratings)).sum()
        gradient = (
            np.bincount(team_idx, played * win_prob - won) + 2 * prob_vs_dummy - 1
        )
        variance = played * win_prob * (1 - win_prob)
        diagonal = np.bincount(team_idx, variance) + 2 * prob_vs_dummy * (
            1 - prob_vs_dummy
        )
        return (
            loss,
            gradient,
            _SparseHessian(diagonal, team_idx, opponent_idx, variance),
        )

    return pd.DataFrame(
        {
            "season_year": head_to_head["season_year"].iloc[0],
            "team_name": team_names,
            "played": np.bincount(team_idx, played).astype("int64"),
            "won": np.bincount(team_idx, won).astype("int64"),
            "strength": np.exp(
                minimise(compute_derivatives, len(team_names), _SparseHessian.solve)
            ),
        }
    )
