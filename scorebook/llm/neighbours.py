"""Maximum inner product search using randomly rotated one-bit quantisation.

The estimator and its error bound are from Gao and Long, "RaBitQ" (2024). For a centre c,

    <q, x> = <q, c> + <c, x - c> + <q - c, x - c>

and only the last term is estimated, from the signs of the rotated x - c.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
)

from scorebook.llm.columns import bucket
from scorebook.llm.partitioning import bounded_sample
from scorebook.llm.vectors import as_matrix, is_valid_vector, normalise_rows
from scorebook.runtime import scratch

_CODE_SCHEMA = "bits binary, scale double, error double, shift double"
_BATCH_ROWS = 128


@dataclass(frozen=True)
class Quantiser:
    """Quantises vectors of any dimension into binary codes of at least ``min_bits`` bits."""

    centre: np.ndarray
    min_bits: int
    seed: int

    def frame(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and the rotation into code space for vectors of this dimension."""
        num_bits = 64 * math.ceil(max(dimensions, self.min_bits) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dimensions))
        )
        centre = self.centre if len(self.centre) == dimensions else np.zeros(dimensions)
        return centre, (q * np.sign(np.diag(r))).T

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        lengths = pc.list_value_length(vectors).to_numpy()
        length_groups = [
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ]
        codes = pa.concat_arrays(
            [
                self._encode(as_matrix(vectors.take(indices)))
                for indices in length_groups
            ]
        )
        return codes.take(np.argsort(np.concatenate(length_groups)))

    def _encode(self, points: np.ndarray) -> pa.StructArray:
        centre, rotation = self.frame(points.shape[1])
        residuals = points - centre
        norms = np.linalg.norm(residuals, axis=1)
        rotated = normalise_rows(residuals) @ rotation
        num_bits = rotated.shape[1]
        # The cosine between a unit vector and its code is never below 1 / sqrt(num_bits).
        cosines = np.clip(
            np.abs(rotated).sum(axis=1), 1, math.sqrt(num_bits)
        ) / math.sqrt(num_bits)
        fields = {
            "bits": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
            "scale": norms / (cosines * math.sqrt(num_bits)),
            "error": norms * np.sqrt((1 - cosines**2) / (num_bits - 1)) / cosines,
            "shift": residuals @ centre,
        }
        return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class OneBitIndex:
    """A materialised table of vectors and their quantised codes."""

    entries: DataFrame
    quantiser: Quantiser

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_bits: int = 256,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> OneBitIndex:
        """Quantise every vector, centred on the mean of a sample of at most ``sample_rows``.

        A row is skipped if its id is null, or its vector is null, zero, or has a null or non-finite
        element. Rows are deduplicated by id, keeping the smallest vector. Other columns are
        ignored, and searching an empty index returns no results.
        """
        with scratch.workspace(embeddings.sparkSession, "one-bit-index") as workspace:
            valid_vectors = workspace.table(
                _select_valid_vectors(embeddings, id_column, vector_column), "vectors"
            )
            sample = bounded_sample(
                valid_vectors, "id", sample_rows, valid_vectors.count()
            ).toArrow()["vector"]
            centre = as_matrix(sample).mean(axis=0) if len(sample) else np.zeros(0)
            quantiser = Quantiser(centre, min_bits, seed)

            @arrow_udf(_CODE_SCHEMA)
            def encode(vectors: pa.Array) -> pa.Array:
                return quantiser.encode(vectors)

            encoded = valid_vectors.withColumn("code", encode("vector")).select(
                *valid_vectors.columns, "code.*"
            )
            return cls(scratch.written_table(encoded, "one-bit-index"), quantiser)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        confidence: float = 3.0,
        query_block_rows: int = 2048,
        index_block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k`` by inner product: query_id, rank (from 1), id and score.

        Each pair of query and index blocks is searched in one task. A vector is reranked only if
        its estimate plus ``confidence`` standard errors could reach that pair's top ``k``. Scores
        are exact, in double precision, and ties go to the smaller id.

        Queries are validated and deduplicated like the index rows. A query's candidates are the
        vectors of the same dimension, excluding its own id. If there are fewer than ``k``, all are
        returned.
        """
        valid_queries = scratch.written_table(
            _select_valid_vectors(queries, id_column, vector_column), "queries"
        )
        num_query_blocks = max(1, math.ceil(valid_queries.count() / query_block_rows))
        num_index_blocks = max(1, math.ceil(self.entries.count() / index_block_rows))
        quantiser = self.quantiser

        def search_tile(query_rows: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_tile(query_rows, entries, quantiser, k, confidence)

        tile_keys = ("width", "query_block", "index_block")
        query_side = _replicate_across_blocks(
            valid_queries,
            "query_block",
            num_query_blocks,
            "index_block",
            num_index_blocks,
        )
        index_side = _replicate_across_blocks(
            self.entries,
            "index_block",
            num_index_blocks,
            "query_block",
            num_query_blocks,
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return (
            query_side.groupBy(*tile_keys)
            .cogroup(index_side.groupBy(*tile_keys))
            .applyInArrow(search_tile, "query_id long, id long, score double")
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", col("id").alias(id_column), "score")
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .filter(col("id").isNotNull() & is_valid_vector("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("width", size("vector"))
    )


def _replicate_across_blocks(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it for every block on the other cogroup side."""
    return df.withColumn(block_column, bucket(num_blocks, "id").cast("int")).withColumn(
        other_block_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )


def _search_tile(
    queries: pa.Table,
    entries: pa.Table,
    quantiser: Quantiser,
    k: int,
    confidence: float,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and entries.num_rows:
        ids = entries["id"].to_numpy()
        points = as_matrix(entries["vector"])
        scale, error, shift = (
            entries[name].to_numpy() for name in ("scale", "error", "shift")
        )
        packed = np.frombuffer(b"".join(entries["bits"].to_pylist()), np.uint8)
        signs = 2.0 * np.unpackbits(packed).reshape(len(ids), -1) - 1
        centre, rotation = quantiser.frame(points.shape[1])
        for batch in queries.to_batches(_BATCH_ROWS):
            vectors = as_matrix(batch["vector"])
            dot_products = (vectors - centre) @ rotation @ signs.T
            for query_id, query, dot_product in zip(
                batch["id"].to_numpy(), vectors, dot_products
            ):
                estimates = query @ centre + shift + scale * dot_product
                margins = confidence * np.linalg.norm(query - centre) * error
                top_ids, scores = _rerank(
                    query, points, ids, ids != query_id, estimates + margins, k
                )
                results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)], ["query_id", "id", "score"]
    )


def _rerank(
    query: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    is_eligible: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact scores of the top ``k``, given an upper bound on every score.

    Candidates with the highest bounds are scored first to set a cutoff for pruning the rest.
    """

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this scores duplicate vectors identically regardless of position.
        return (points[indices] * query).sum(axis=1)

    candidates = np.flatnonzero(is_eligible)
    if len(candidates) > 2 * k:
        shortlist = candidates[
            np.argpartition(upper_bounds[candidates], -2 * k)[-2 * k :]
        ]
        cutoff = min(
            np.sort(compute_exact_scores(shortlist))[-k], upper_bounds[shortlist].min()
        )
        candidates = candidates[upper_bounds[candidates] >= cutoff - 1e-9 * abs(cutoff)]
    scores = compute_exact_scores(candidates)
    top_k = np.lexsort((ids[candidates], -scores))[:k]
    return ids[candidates[top_k]], scores[top_k]
