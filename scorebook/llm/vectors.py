"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from scorebook.llm.arrays import places


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        all_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as float64 rows, truncated or zero-padded to ``dim`` or the median length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    dim = dim or int(np.median(lengths))
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[places(lengths) < dim]
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflowing on large components. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
