"""Logistic regression for the toss winner's win probability, with one term per venue.

Given the three shared weights, each venue weight is an independent one-dimensional optimisation.
Tasks solve these and return only the derivatives with respect to the shared weights, so the fit
scales with the number of venues.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scorebook.league.results import filter_decided_tosses
from scorebook.models.newton import Derivatives, minimise, sigmoid
from scorebook.runtime import scratch

_SHARED_TERMS = ("base", "field", "home")

# One column per shared term and one row per situation, indexed by field + 2 * home.
_DESIGN_MATRIX = np.array([[1, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]], dtype=float)
_PLAYED_COLUMNS = [f"played_{i}" for i in range(len(_DESIGN_MATRIX))]
_WON_COLUMNS = [f"won_{i}" for i in range(len(_DESIGN_MATRIX))]

_BISECTION_STEPS = 60


def toss_effects(matches: DataFrame) -> DataFrame:
    """Return each term's odds ratio, fitted with an L2 penalty (half the sum of squared weights)."""
    venues = scratch.checkpoint(_venue_records(matches))
    shared_weights = minimise(
        lambda weights: _derivatives(venues, weights), len(_SHARED_TERMS)
    )

    def compute_venue_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known_venues = batch[batch["venue_name"].notna()]
            yield pd.DataFrame(
                {
                    "term": "venue:" + known_venues["venue_name"],
                    "match_count": known_venues[_PLAYED_COLUMNS]
                    .sum(axis=1)
                    .astype("int64"),
                    "odds_ratio": np.exp(
                        _fit_venue_weights(known_venues, shared_weights)
                    ),
                }
            )

    schema = "term string, match_count bigint, odds_ratio double"
    return _shared_terms(venues, shared_weights).union(
        venues.mapInPandas(compute_venue_terms, schema)
    )


def _venue_records(matches: DataFrame) -> DataFrame:
    """Count the toss winners' matches and wins in each situation per venue, including null."""
    situation = expr("int(decision = 'field') + 2 * int(toss_winner <=> team1)")
    return (
        filter_decided_tosses(matches)
        .withColumn("situation", situation)
        .groupBy("venue_name")
        .agg(
            *(
                expr(f"count_if(situation = {i}) AS {name}")
                for i, name in enumerate(_PLAYED_COLUMNS)
            ),
            *(
                expr(f"count_if(situation = {i} AND toss_winner_won) AS {name}")
                for i, name in enumerate(_WON_COLUMNS)
            ),
        )
    )


def _derivatives(venues: DataFrame, shared_weights: np.ndarray) -> Derivatives:
    """Return the loss, gradient and Hessian for the shared weights, at the optimal venue weights."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flattened = np.hstack(
                [np.ravel(part) for part in _batch_derivatives(batch, shared_weights)]
            )
            yield pd.DataFrame({"place": np.arange(len(flattened)), "part": flattened})

    size = len(shared_weights)
    totals = np.hstack(
        [shared_weights @ shared_weights / 2, shared_weights, np.eye(size).ravel()]
    )
    partial_sums = venues.mapInPandas(compute_partial_sums, "place bigint, part double")
    for index, total in partial_sums.groupBy("place").sum("part").collect():
        totals[index] += total
    return totals[0], totals[1 : size + 1], totals[size + 1 :].reshape(size, size)


def _batch_derivatives(batch: pd.DataFrame, shared_weights: np.ndarray) -> Derivatives:
    played = batch[_PLAYED_COLUMNS].to_numpy(float)
    won = batch[_WON_COLUMNS].to_numpy(float)
    has_venue = batch["venue_name"].notna().to_numpy()
    venue_weights = _fit_venue_weights(batch, shared_weights) * has_venue
    log_odds = _DESIGN_MATRIX @ shared_weights + venue_weights[:, None]
    win_prob = sigmoid(log_odds)
    loss = (
        played * np.logaddexp(0, log_odds) - won * log_odds
    ).sum() + venue_weights @ venue_weights / 2
    gradient = (played * win_prob - won).sum(axis=0) @ _DESIGN_MATRIX
    variance = played * win_prob * (1 - win_prob)
    # Optimal venue weights depend on the shared ones, which reduces the curvature (Schur complement).
    cross_terms = (variance @ _DESIGN_MATRIX) * (
        has_venue / np.sqrt(variance.sum(axis=1) + 1)
    )[:, None]
    hessian = (
        _DESIGN_MATRIX.T * variance.sum(axis=0)
    ) @ _DESIGN_MATRIX - cross_terms.T @ cross_terms
    return loss, gradient, hessian


def _fit_venue_weights(batch: pd.DataFrame, shared_weights: np.ndarray) -> np.ndarray:
    """Find each venue's optimal weight by bisection on its monotonically increasing loss gradient."""
    played = batch[_PLAYED_COLUMNS].to_numpy(float)
    won = batch[_WON_COLUMNS].to_numpy(float)
    offsets = _DESIGN_MATRIX @ shared_weights
    weights = np.zeros(len(batch))
    search_radius = np.abs(offsets).max() + np.log1p(played.sum(axis=1)) + 1
    for _ in range(_BISECTION_STEPS):
        gradient = (played * sigmoid(offsets + weights[:, None]) - won).sum(
            axis=1
        ) + weights
        search_radius = search_radius / 2
        weights = weights - np.sign(gradient) * search_radius
    return weights


def _shared_terms(venues: DataFrame, shared_weights: np.ndarray) -> DataFrame:
    term_exprs = []
    for term, mask, weight in zip(
        _SHARED_TERMS, _DESIGN_MATRIX.T, shared_weights, strict=True
    ):
        played_sql = " + ".join(
            name for name, used in zip(_PLAYED_COLUMNS, mask, strict=True) if used
        )
        term_exprs.append(f"'{term}', sum({played_sql}), exp({weight}D)")
    stack_sql = f"stack({len(term_exprs)}, {', '.join(term_exprs)}) AS (term, match_count, odds_ratio)"
    return venues.agg(expr(stack_sql)).where("match_count > 0")
