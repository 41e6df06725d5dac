"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity.

This is an exact variant of Abbas et al., "SemDeDup" (2023). A vector's home cell is that of its
nearest centroid. If two vectors in different cells match, the cell boundary lies between them and
so within the threshold angle of both. Each vector is therefore replicated to every lower-numbered
cell whose boundary is within that angle, and compared with that cell's home vectors. This finds
every similarity edge exactly once.

A cluster of near-duplicates gets a single centroid regardless of its size. The vectors within half
the threshold angle of a centroid form its *core*. By the triangle inequality they all match each
other, so their edges are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import StructType

from scorebook.llm.arrays import union_components
from scorebook.llm.columns import digest
from scorebook.llm.partitioning import bounded_sample, group_into_tiles
from scorebook.llm.vectors import as_matrix, is_valid_vector, normalise_rows
from scorebook.operators.components import connected_components
from scorebook.operators.joins import lookup_join, with_group_totals
from scorebook.runtime import scratch

_BATCH_ROWS = 256
_K_MEANS_ITERATIONS = 8
_SAMPLE_ROWS_PER_CELL = 16
_ROUNDING_MARGIN = 1e-9
_REPLICA_CLIQUE_ID = -1


def embedding_groups(
    embeddings: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 256,
    sample_rows: int = 262_144,
) -> DataFrame:
    """Group vectors into connected components by cosine similarity.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``.
    Returns one row per input row: the id, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether the row has that id).

    Centroids target about ``cell_rows`` vectors per cell and are fitted on a sample of 16 vectors
    per cell, capped at ``sample_rows``. They affect performance only, never the result. Oversized
    cells are compared exhaustively, tile by tile. Unclustered vectors lie near most cell boundaries
    and take quadratic time.

    Vectors match only if they have the same dimension and equal non-null values in the ``within``
    column. A row has no matches if its id is null, or its vector is null, zero, or has a null or
    non-finite element. Duplicate rows match each other, and each gets an output row. Other columns
    are ignored, and empty input produces empty output.
    """
    scope = col(within) if within else lit(0)
    vectors = embeddings.select(id_column, vector_column, scope).toDF(
        "id", "vector", "scope"
    )
    is_valid = (
        col("id").isNotNull() & col("scope").isNotNull() & is_valid_vector("vector")
    )
    vectors = vectors.withColumn("key", when(is_valid, digest("scope", "vector")))

    with scratch.workspace(embeddings.sparkSession, "embedding-groups") as workspace:
        distinct = workspace.table(
            vectors.filter(is_valid)
            .groupBy("key", "scope", "vector")
            .agg(F.min("id").alias("node"), count("*").alias("copies")),
            "distinct",
        )
        centroids = _fit_centroids(distinct, cell_rows, sample_rows, threshold)
        assignments = workspace.table(
            _assign_cells(distinct, centroids, threshold), "placed"
        )
        members = (
            assignments.selectExpr(
                "*", "size(vector) AS width", "explode(cells) AS cell"
            )
            .withColumn("clique", expr(f"if(cell = home, core, {_REPLICA_CLIQUE_ID})"))
            .drop("cells", "home", "core")
        )
        cell_tiles = group_into_tiles(
            members, ["scope", "width", "cell"], "key", 2 * cell_rows, "clique"
        )
        edges = workspace.table(
            _find_similarity_edges(cell_tiles, threshold).union(
                _find_core_edges(assignments)
            ),
            "links",
        )
        duplicate_groups = scratch.written_table(
            distinct.join(
                edges.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
            )
            .selectExpr("key", "node", "coalesce(links, 0) + copies - 1 AS n_links")
            .join(connected_components(edges.select("node", "root")), "node", "left")
            .filter("n_links > 0")
            .selectExpr("key", "n_links", "coalesce(component, node) AS component"),
            "embedding-groups",
        )

    component = coalesce("component", "id").cast("long")
    return lookup_join(vectors.select("id", "key"), duplicate_groups).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _fit_centroids(
    vectors: DataFrame, cell_rows: float, sample_rows: int, threshold: float
) -> np.ndarray:
    """Fit enough centroids to split a typical vector's scope into cells of ``cell_rows`` rows."""
    scope_sizes = vectors.groupBy("scope").agg(count("*").alias("size"))
    num_rows, num_pairs = scope_sizes.selectExpr(
        "sum(size)", "sum(pow(size, 2))"
    ).first()
    if not num_rows:
        return np.ones((1, 1), np.float32)
    num_cells = math.ceil(
        min(num_pairs / num_rows / cell_rows, sample_rows / _SAMPLE_ROWS_PER_CELL)
    )
    sample = bounded_sample(
        vectors, "key", min(sample_rows, num_cells * _SAMPLE_ROWS_PER_CELL), num_rows
    )
    points = normalise_rows(
        as_matrix(sample.select("vector").toArrow()["vector"])
    ).astype(np.float32)
    return _spherical_k_means(points, _deduplicate_seeds(points[:num_cells], threshold))


def _deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Drop seeds that match an earlier one, as multiple seeds in a cluster would split its core."""
    is_duplicate = np.empty(len(seeds), bool)
    for start in range(0, len(seeds), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        is_duplicate[batch] = np.tril(
            seeds[batch] @ seeds.T >= threshold, start - 1
        ).any(axis=1)
    return seeds[~is_duplicate]


def _spherical_k_means(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Iteratively update unit ``centroids`` to the mean direction of their assigned points.

    The largest and tightest cells are sorted last, so they receive the fewest replicas.
    """
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalise_rows(sums), centroids
        )
    return centroids[np.argsort(np.linalg.norm(sums, axis=1), kind="stable")]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int32)
    for start in range(0, len(points), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        nearest[batch] = (points[batch] @ centroids.T).argmax(axis=1)
    return nearest


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Assign each vector to its nearest cell and any cells it must be replicated to.

    Adds ``home`` (the nearest cell), ``cells`` (all assigned cells) and ``core`` (the home cell if
    the vector is in its core, otherwise null).
    """
    core_cosine = math.sqrt(max(1 + threshold, 0) / 2) + _ROUNDING_MARGIN
    threshold_sine = math.sqrt(1 - np.clip(threshold, 0, 1) ** 2 + _ROUNDING_MARGIN)
    dimensions = centroids.shape[1]

    def assign_batch(
        batch: pa.RecordBatch, unit_centroids: np.ndarray
    ) -> pa.RecordBatch:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        # Normalise longer vectors before truncating to preserve their angles to the centroids.
        points = np.zeros((len(batch), dimensions))
        for length in np.unique(lengths):
            mask = lengths == length
            points[mask, :length] = normalise_rows(
                as_matrix(batch["vector"].filter(mask))
            )[:, :dimensions]
        cosines = points @ unit_centroids.T
        home_cell = cosines.argmax(axis=1).astype(np.int32)
        max_cosine = cosines.max(axis=1)
        # For centroids a and b, the angle from x to their boundary has sine (x.a - x.b) / |a - b|.
        centroid_distances = np.sqrt(
            2 - 2 * unit_centroids[home_cell] @ unit_centroids.T + _ROUNDING_MARGIN
        )
        in_cell = max_cosine[:, None] - cosines <= threshold_sine * centroid_distances
        in_cell &= np.arange(len(unit_centroids)) <= home_cell[:, None]
        cells = pa.array([np.flatnonzero(row).astype(np.int32) for row in in_cell])
        core = pa.array(
            home_cell, mask=(lengths != dimensions) | (max_cosine < core_cosine)
        )
        names = [*batch.column_names, "home", "cells", "core"]
        return pa.record_batch(
            [*batch.columns, pa.array(home_cell), cells, core], names
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_centroids = normalise_rows(centroids.astype(np.float64))
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield assign_batch(batch.slice(start, _BATCH_ROWS), unit_centroids)

    cell_fields = StructType.fromDDL("home int, cells array<int>, core int")
    return vectors.mapInArrow(
        assign_partition, StructType([*vectors.schema, *cell_fields])
    )


def _find_core_edges(assignments: DataFrame) -> DataFrame:
    """Return the edges within each core, in the same format as :func:`_find_similarity_edges`."""
    cores = assignments.filter("core IS NOT NULL").select(
        "key", "node", "copies", "scope", "core"
    )
    totals = F.sum("copies").alias("in_core"), F.min("node").alias("root")
    return (
        with_group_totals(cores, ["scope", "core"], *totals)
        .selectExpr("key", "bigint(node)", "bigint(root)", "in_core - copies AS links")
        .filter("links > 0")
    )


def _find_similarity_edges(cell_tiles: GroupedData, threshold: float) -> DataFrame:
    """Return each matched vector's edge count and local component root, per tile.

    Individual pairs are never emitted. Pairs within the same ``clique`` (the cell's core or its
    replicas) are excluded.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        points = normalise_rows(as_matrix(tile["vector"]))
        copies = tile["copies"].to_numpy()
        block = tile["block"].to_numpy()
        roots = np.arange(len(points))
        order_key = roots if tile["low"][0] == tile["high"][0] else block
        low_indices, high_indices = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        clique = pc.coalesce(
            tile["clique"], pa.array(_REPLICA_CLIQUE_ID - 1 - roots)
        ).to_numpy()
        degrees = np.zeros(len(points), np.int64)
        for start in range(0, len(low_indices), _BATCH_ROWS):
            batch = low_indices[start : start + _BATCH_ROWS]
            left, right = np.nonzero(
                points[batch] @ points[high_indices].T >= threshold
            )
            left, right = batch[left], high_indices[right]
            should_count = (order_key[left] < order_key[right]) & (
                clique[left] != clique[right]
            )
            left = left[should_count]
            right = right[should_count]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_components(roots, left, right)
        nodes = tile["node"].cast(pa.int64())
        columns = {
            "key": tile["key"],
            "node": nodes,
            "root": nodes.take(roots),
            "links": degrees,
        }
        return pa.table(columns).filter(degrees > 0)

    return cell_tiles.applyInArrow(
        compare_tile,
        "key struct<high: long, low: long>, node long, root long, links long",
    )
