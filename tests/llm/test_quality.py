import math

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm.quality import Ftrl, features, fit_quality_model
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)


def junk(seed, words=60):
    """Generate synthetic low-quality text."""
    return random_text(seed, words).upper().replace(" ", "?? ")


def make_quality_labels(spark, pairs):
    ids, labels = zip(*pairs) if pairs else ((), ())
    return table(
        spark, doc_id=pa.array(ids, pa.int64()), quality=pa.array(labels, pa.int32())
    )


def scores(spark, model, texts):
    scores_df = documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(collect_rows(scores_df))]


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    z, n = np.zeros(2), np.zeros(2)
    ref_z = ref_n = 0.0
    for value, label in [(0.3, 1), (1.0, 1), (0.5, 0), (2.0, 1)]:
        thresholded_z = math.copysign(max(abs(ref_z) - 0.2, 0), ref_z)
        weight = -thresholded_z / ((1 + math.sqrt(ref_n)) / 0.5 + 0.1)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        ref_z += (
            gradient
            - (math.sqrt(ref_n + gradient**2) - math.sqrt(ref_n)) / 0.5 * weight
        )
        ref_n += gradient**2
        learner.learn(z, n, (np.array([1]), np.array([value])), label)
    assert [*z, *n] == pytest.approx([0, ref_z, 0, ref_n])


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"a a", b"a b c", b"", b"c", random_text(0, 500).encode()]
    for text, (buckets, values) in zip(
        texts, features(pa.array(texts), 4096), strict=True
    ):
        [(expected_buckets, expected_values)] = features(pa.array([text]), 4096)
        assert (buckets.tolist(), values.tolist()) == (
            expected_buckets.tolist(),
            expected_values.tolist(),
        )
        assert (values**2).sum() == pytest.approx(2 if text else 1)


def test_sampled_sharded_training_is_invariant_to_dirty_rows_and_partitioning(spark):
    texts = [
        junk(doc_id) if doc_id % 4 == 0 else random_text(doc_id, 60)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    params = {"max_examples": 120, "shard_examples": 40}
    model = fit_quality_model(
        documents(spark, texts), make_quality_labels(spark, labels), **params
    )

    ids = [*range(200), *range(50), None, 300]
    dirty_df = with_conflicting_columns(
        documents(spark, [*texts, *texts[:50], "no id", None], ids)
    ).repartition(5)
    labels += [*labels[:9], (0, 1), (None, 1), (300, None), (300, 7), (999, 0)]
    refit_model = fit_quality_model(
        dirty_df, with_conflicting_columns(make_quality_labels(spark, labels)), **params
    )
    assert (model.weights == refit_model.weights).all()

    mostly_junk = f"{random_text(500, 2000)} {junk(501, 50_000)}"
    held_out_texts = [random_text(502, 60), junk(503), mostly_junk, *EDGE_CASE_TEXTS]
    clean_score, junk_score, mostly_junk_score, *edge_case_scores = scores(
        spark, model, held_out_texts
    )
    assert clean_score > 0.9 > 0.1 > max(junk_score, mostly_junk_score)
    assert edge_case_scores[0] == edge_case_scores[1] == edge_case_scores[2]
    assert all(0 <= score <= 1 for score in edge_case_scores)


def test_scores_are_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), make_quality_labels(spark, []))
    assert scores(spark, model, ["words", None]) == [0.5, 0.5]
