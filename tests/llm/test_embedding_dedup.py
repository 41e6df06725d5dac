import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from scorebook.llm.embedding_dedup import embedding_groups
from scorebook.llm.partitioning import group_into_tiles
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)

NAN, INFINITY = float("nan"), float("inf")


def vectors_at_cosine(points, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=points.shape)
    noise -= (noise * points).sum(axis=1, keepdims=True) * points
    return cosine * points + np.sqrt(1 - cosine**2) * unit(noise)


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force(points, labels):
    adjacency = (unit(points) @ unit(points).T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(range(len(points)), np.argwhere(adjacency))
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_cluster_spanning_tiles_and_cells_counts_each_edge_once(spark, as_if_huge):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(200, 32)))
    cluster = vectors_at_cosine(np.repeat(base_vectors[:1], 120, axis=0), 0.97, rng)
    points = np.concatenate([base_vectors, cluster, cluster[:9], 5 * base_vectors[:20]])
    labels = (np.arange(len(points)) % 7 == 0).astype(int)
    df = embeddings(spark, points.tolist(), labels=labels)
    actual = embedding_groups(df, 0.93, within="label", cell_rows=50)
    assert_rows(actual, brute_force(points, labels))


@pytest.mark.parametrize("cosines", [(0.995, 0.999), (0.96, 0.999), (0.96, 0.97)])
def test_finds_all_edges_when_a_third_of_rows_are_near_duplicates(spark, cosines):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(1200, 64)))
    cluster = vectors_at_cosine(
        np.repeat(base_vectors[:1], 600, axis=0), rng.uniform(*cosines, (600, 1)), rng
    )
    points = np.concatenate([base_vectors, cluster, cluster[:30]])
    labels = (np.arange(len(points)) % 9 == 0).astype(int)
    df = embeddings(spark, points.tolist(), labels=labels)
    actual = embedding_groups(df, 0.93, within="label", cell_rows=48)
    assert_rows(actual, brute_force(points, labels))


@pytest.mark.parametrize("cosine", [0.94, 0.95, 0.955])
def test_finds_all_edges_in_loose_cluster_split_across_cells(spark, cosine):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(2000, 64)))
    points = np.concatenate(
        [
            base_vectors,
            vectors_at_cosine(np.repeat(base_vectors[:1], 1000, axis=0), cosine, rng),
        ]
    )
    actual = embedding_groups(
        embeddings(spark, points[1:].tolist()), 0.93, cell_rows=64
    )
    assert_rows(actual, brute_force(points[1:], np.zeros(len(points) - 1)))


def test_finds_all_edges_with_mixed_vector_dimensions(spark):
    rng = np.random.default_rng(4)
    vectors = []
    for dim, num_pairs in [(3, 40), (6, 400), (40, 150)]:
        points = unit(rng.normal(size=(num_pairs, dim)))
        vectors += [*points.tolist(), *vectors_at_cosine(points, 0.9301, rng).tolist()]
    padded = np.array([np.pad(vector, (0, 40 - len(vector))) for vector in vectors])
    actual = embedding_groups(embeddings(spark, vectors), 0.93, cell_rows=24)
    assert_rows(actual, brute_force(padded, np.array([*map(len, vectors)])))


def test_tiling_pairs_clique_with_all_other_rows_but_not_itself(spark):
    df = spark.range(1010).selectExpr(
        "id", "0 AS cell", "if(id < 1000, 7, NULL) AS core"
    )
    tiles = collect_rows(
        group_into_tiles(df, ["cell"], "id", 50, clique="core").agg(collect_list("id"))
    )
    assert sorted(
        row_id for *_, ids in tiles for row_id in ids if row_id < 1000
    ) == list(range(1000))
    assert all(
        set(range(1000, 1010)) <= set(ids) and len(ids) < 100 for *_, ids in tiles
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    points = unit(rng.normal(size=(3000, 64)))
    above = vectors_at_cosine(points[:1000], 0.9301, rng)
    below = vectors_at_cosine(points[1000:2000], 0.9299, rng)
    df = embeddings(spark, np.concatenate([points, above, below]).tolist())
    degrees = dict(
        collect_rows(
            embedding_groups(df, 0.93, cell_rows=100).select("vec_id", "n_links")
        )
    )
    assert sum(degrees[vec_id] for vec_id in range(1000)) >= 980
    assert not any(degrees[vec_id] for vec_id in range(1000, 3000))


def test_handles_edge_case_rows(spark):
    cases = [
        (1, [1.0, 0.0], 0, 3, 1),
        (1, [1.0, 0.0], 0, 3, 1),
        (2, [1e200, 0.0], 0, 3, 1),
        (3, [1.0, 0.3], 0, 4, 1),
        (4, [1.0, 0.7], 0, 1, 1),
        (5, [1.0, 0.0], 1, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0, 0.0], None, 0, 7),
        (8, [1.0, 0.0, 0.0], 0, 0, 8),
        (None, [1.0, 0.0], 0, 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
    ] * 2
    cases += [
        (vec_id, vector, 0, 0, vec_id)
        for vec_id, vector in enumerate(invalid_vectors, start=10)
    ]
    ids, vectors, labels, _, _ = zip(*cases)
    df = with_conflicting_columns(embeddings(spark, vectors, ids, labels))
    actual = embedding_groups(df, 0.93, within="label")
    assert_rows(
        actual,
        [
            (vec_id, degree, root, vec_id == root)
            for vec_id, _, _, degree, root in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_groups(embeddings(spark, []), 0.93), [])
