import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm.neighbours import OneBitIndex, Quantiser
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import embeddings, with_conflicting_columns


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 64)) + 1
    query = rng.normal(size=64)
    quantiser = Quantiser(np.ones(64), min_bits=256, seed=0)
    codes = quantiser.encode(pa.array(vectors.tolist()))
    packed = np.frombuffer(b"".join(codes.field("bits").to_pylist()), np.uint8)
    signs = 2.0 * np.unpackbits(packed).reshape(4000, 256) - 1
    scale, error, shift = (
        codes.field(name).to_numpy() for name in ("scale", "error", "shift")
    )
    centre, rotation = quantiser.frame(64)
    estimates = query @ centre + shift + scale * (signs @ ((query - centre) @ rotation))
    normalised_errors = (estimates - vectors @ query) / (
        error * np.linalg.norm(query - centre)
    )
    assert abs(normalised_errors.mean()) < 0.1
    assert (abs(normalised_errors) < 3).mean() > 0.99


def test_recall_and_scores_against_brute_force_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 48)) + 0.3) * rng.uniform(0.5, 2, size=(3000, 1))
    df = embeddings(spark, vectors.tolist())
    index = OneBitIndex.build(df, sample_rows=100)
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = index.search(queries_df, 20, query_block_rows=60, index_block_rows=900)
    exact_scores = vectors @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    expected_pairs = {
        (q, vec_id)
        for q in range(0, 3000, 20)
        for vec_id in np.argsort(-exact_scores[q])[:20]
    }
    query_ids, ranks, neighbour_ids, scores = map(
        np.array, zip(*sorted(collect_rows(result_df)))
    )
    assert ranks.tolist() == list(range(1, 21)) * 150
    assert scores == pytest.approx(exact_scores[query_ids, neighbour_ids], rel=1e-12)
    assert (np.diff(scores.reshape(150, 20)) <= 0).all()
    assert len(expected_pairs & set(zip(query_ids, neighbour_ids))) >= 0.995 * len(
        expected_pairs
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = embeddings(spark, [[0.1, 0.7, 0.3]] * 300, ids=range(299, -1, -1))
    result_df = OneBitIndex.build(df).search(
        df.filter("vec_id = 1"), 3, index_block_rows=100
    )
    assert_rows(result_df, [(1, 1, 0, 0.59), (1, 2, 2, 0.59), (1, 3, 3, 0.59)])


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    cases = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 0.0]),
    ]
    cases += [
        (None, [9.0, 9.0]),
        (3, [1.0, 1.0, 1.0]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
    ]
    cases += [(7, [1.0, None]), (8, [1.0, float("nan")]), (9, [float("inf"), 1.0])]
    ids, vectors = zip(*cases)
    df = with_conflicting_columns(embeddings(spark, vectors, ids))
    result_df = OneBitIndex.build(df).search(df.filter("vec_id NOT IN (1, 2)"), 20)
    assert_rows(result_df, [(0, 1, 2, 5.0), (0, 2, 1, -1.0)])


def test_empty_index(spark):
    index = OneBitIndex.build(embeddings(spark, []))
    assert_rows(index.search(embeddings(spark, [[1.0]]), 5), [])
