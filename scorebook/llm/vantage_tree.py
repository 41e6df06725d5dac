"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node routes fingerprints farther than its radius from its vantage point to the outer branch, and
those within radius + ``max_distance`` (stored as ``VantageTree.reach``) to the inner one. By the
triangle inequality, two fingerprints at most ``max_distance`` apart differ by at most that much in
their distance to any point. They therefore share a branch at every node and at least one leaf, so
no cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 16
_SPLIT_SAMPLE_SIZE = 256

# Branches overlap, so a split only helps if they contain fewer pairs in total than their parent.
_MAX_REMAINING_PAIR_RATIO = 0.95


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as parallel node arrays. Node 0 is the root, and leaves have ``inner == 0``."""

    reach: int
    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_distance: int, leaf_size: float
    ) -> VantageTree:
        """Split until each leaf has at most ``leaf_size`` sample rows or is too dense to split."""
        nodes, stack = [(0, 0, 0)], [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (
                split := _find_best_split(points, max_distance)
            ):
                nodes[node] = (*split, len(nodes))
                for mask in _split_masks(points, *split, max_distance):
                    stack.append((len(nodes), points[mask]))
                    nodes.append((0, 0, 0))
        vantage, radius, inner = zip(*nodes)
        return cls(
            max_distance,
            np.array(vantage, np.uint64),
            np.array(radius),
            np.array(inner),
        )

    def route(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel row and leaf indices for every leaf that each fingerprint belongs to."""
        rows = np.arange(len(fingerprints))
        nodes = np.zeros(len(fingerprints), np.int64)
        while (inner := self.inner[nodes]).any():
            inner_mask, outer_mask = _split_masks(
                fingerprints[rows], self.vantage[nodes], self.radius[nodes], self.reach
            )
            leaf_mask = inner == 0
            inner_mask = inner_mask & (inner > 0)
            outer_mask = outer_mask & (inner > 0)
            rows = np.concatenate([rows[leaf_mask], rows[inner_mask], rows[outer_mask]])
            nodes = np.concatenate(
                [nodes[leaf_mask], inner[inner_mask], inner[outer_mask] + 1]
            )
        return rows, nodes


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int, leaf_size: int = 512
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs within ``max_distance`` bits. Each pair appears at least once."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        rows = stack.pop()
        points = fingerprints[rows]
        if len(rows) > leaf_size and (split := _find_best_split(points, max_distance)):
            stack += [rows[mask] for mask in _split_masks(points, *split, max_distance)]
            continue
        batch_size = max(1, leaf_size**2 // max(len(rows), 1))
        for start in range(0, len(rows), batch_size):
            remaining = points[start:]
            is_close = (
                np.bitwise_count(remaining[:batch_size, None] ^ remaining)
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(remaining))
            if (is_ordered := left < right).any():
                yield rows[start + left[is_ordered]], rows[start + right[is_ordered]]


def _split_masks(
    fingerprints: np.ndarray,
    vantage: np.ndarray | int,
    radius: np.ndarray | int,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(fingerprints ^ vantage)
    return distances <= radius + max_distance, distances > radius


def _find_best_split(points: np.ndarray, max_distance: int) -> tuple[int, int] | None:
    """Return the sampled vantage point and median-based radius that leave the fewest pairs.

    Returns None if no candidate reduces the number of pairs enough.
    """
    sample = np.random.default_rng(len(points)).choice(
        points, _NUM_VANTAGE_CANDIDATES + _SPLIT_SAMPLE_SIZE
    )
    candidates = sample[:_NUM_VANTAGE_CANDIDATES, None]
    eval_points = sample[_NUM_VANTAGE_CANDIDATES:]
    medians = np.sort(np.bitwise_count(candidates ^ eval_points), kind="stable")[
        :, _SPLIT_SAMPLE_SIZE // 2
    ]
    radii = medians.astype(np.int64) - (max_distance + 1) // 2
    inner_mask, outer_mask = _split_masks(
        eval_points, candidates, radii[:, None], max_distance
    )
    pair_ratios = inner_mask.mean(axis=1) ** 2 + outer_mask.mean(axis=1) ** 2
    best_index = pair_ratios.argmin()
    if pair_ratios[best_index] > _MAX_REMAINING_PAIR_RATIO:
        return None
    return int(candidates[best_index, 0]), int(radii[best_index])
