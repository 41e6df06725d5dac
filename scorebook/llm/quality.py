"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013) on shards of the
examples, averaging the optimiser states between epochs (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from scorebook.llm.arrays import WordSpans, ahead, chunk_texts, combine_hashes, mix
from scorebook.llm.columns import bucket, utf8
from scorebook.llm.partitioning import bounded_sample
from scorebook.operators.joins import lookup_join
from scorebook.runtime import scratch

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1 for the full text.

        Null texts are treated as empty, and empty texts are scored like any other. A model trained
        on no examples always returns 0.5.
        """
        weights = self.weights

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            vectors = features(texts, len(weights))
            margins = ((weights[buckets] * values).sum() for buckets, values in vectors)
            return pa.array(map(_sigmoid, margins), pa.float64())

        return quality_score(utf8(text))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters. The state, ``z`` and ``n``, is two per-bucket accumulators."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, example: SparseVector, label: int
    ) -> None:
        """Update the state in place with one example."""
        buckets, values = example
        old_n = n[buckets]
        weights = self.weights(z[buckets], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 12_000,
    shard_examples: int = 2000,
    buckets: int = 1 << 18,
    epochs: int = 2,
    passes: int = 3,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the full text of up to ``max_examples`` labelled documents, sampled by hash.

    In each epoch, every shard of about ``shard_examples`` starts from the shared state and iterates
    over its examples ``passes`` times. The model is independent of the input partitioning.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Duplicate ids are
    reduced to one example with the minimum label and text. Other columns are ignored.
    """
    texts = documents.select(id_column, utf8(text_column)).toDF("id", "text")
    valid_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).try_cast("int").alias("y")
        )
        .filter("y IN (0, 1)")
        .groupBy("id")
        .agg(F.min("y").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    z, n = np.zeros(buckets), np.zeros(buckets)
    with scratch.workspace(documents.sparkSession, "quality-model") as workspace:
        valid_labels = workspace.table(valid_labels, "labels")
        n_labels = valid_labels.count()
        sample = workspace.table(
            bounded_sample(valid_labels, "id", max_examples, n_labels), "chosen"
        )
        n_shards = max(1, math.ceil(min(n_labels, max_examples) / shard_examples))
        labelled = lookup_join(texts, sample, how="inner").groupBy("id", "label")
        examples = workspace.table(
            labelled.agg(F.min("text").alias("text")), "examples"
        )
        examples = examples.withColumn("shard", bucket(n_shards, "id"))
        for epoch in range(epochs):
            z, n = _train_epoch(examples, n_shards, learner, z, n, passes, seed=epoch)
    return QualityModel(learner.weights(z, n))


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    learner: Ftrl,
    z: np.ndarray,
    n: np.ndarray,
    passes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        vectors = list(features(shard["text"], len(z)))
        labels = shard["label"].to_pylist()
        local_z, local_n = z.copy(), n.copy()
        rng = np.random.default_rng(seed)
        for _ in range(passes):
            for index in rng.permutation(len(labels)):
                learner.learn(local_z, local_n, vectors[index], labels[index])
        updated = np.flatnonzero(local_n != n)
        return pa.table(
            {
                "bucket": updated,
                "z": (local_z - z)[updated],
                "n": (local_n - n)[updated],
            }
        )

    # Sum as decimals so the result does not depend on shard order.
    def average_delta(name: str) -> Column:
        return (
            F.sum(col(name).cast("decimal(28,12)")).cast("double") / n_shards
        ).alias(name)

    deltas = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "bucket long, z double, n double")
        .groupBy("bucket")
        .agg(average_delta("z"), average_delta("n"))
        .toArrow()
    )
    updated = deltas["bucket"].to_numpy()
    return (
        z + np.bincount(updated, deltas["z"].to_numpy(), len(z)),
        n + np.bincount(updated, deltas["n"].to_numpy(), len(n)),
    )


def features(texts: pa.Array | pa.ChunkedArray, buckets: int) -> Iterator[SparseVector]:
    """Yield each text's hash buckets and the square roots of their relative n-gram frequencies.

    This gives the n-gram features unit L2 norm for any text length. Bucket 0 is the intercept.
    """
    for chunk in chunk_texts(texts):
        text_ids, hashes = _hash_n_grams(chunk)
        indices = (
            text_ids * buckets
            + 1
            + ((hashes >> 32) * (buckets - 1) >> 32).view(np.int64)
        )
        intercepts = np.arange(len(chunk)) * buckets
        indices, counts = np.unique(
            np.concatenate([intercepts, indices]), return_counts=True
        )
        bounds = [*np.searchsorted(indices, intercepts), len(indices)]
        for intercept, start, end in zip(intercepts, bounds, bounds[1:]):
            frequencies = counts[start:end] / max(counts[start + 1 : end].sum(), 1)
            frequencies[0] = 1
            yield indices[start:end] - intercept, np.sqrt(frequencies)


def _hash_n_grams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram and bigram of words and of word shapes.

    A word's shape encodes the class of its first and last characters, and whether the next word
    repeats it. Shapes help the model generalise from a few examples to unseen words.
    """
    words = WordSpans(texts)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    has_next = ahead(text_ids + 1, 1) == text_ids + 1
    unigrams = words.hashes()
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        classes[first : last + 1] = first
    repeated = has_next & (unigrams == ahead(unigrams, 1))
    shapes = mix(
        classes[words.data[words.starts]] << 9
        | classes[words.data[words.ends - 1]] << 1
        | repeated
    )
    bigrams = [
        combine_hashes(hashes, ahead(hashes, 1))[has_next]
        for hashes in (unigrams, shapes)
    ]
    return (
        np.concatenate([text_ids, text_ids, text_ids[has_next], text_ids[has_next]]),
        np.concatenate([unigrams, shapes, *bigrams]),
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
