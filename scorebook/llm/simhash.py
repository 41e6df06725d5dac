"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first. The top levels of a tree then partition them into shards that
overlap at their boundaries, and each shard builds its subtree in a separate task. Shards emit a
spanning forest of their matches, so large groups are never expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr

from scorebook.llm.arrays import union_components
from scorebook.llm.columns import utf8
from scorebook.llm.partitioning import (
    left_join_nested,
    bounded_sample,
    group_into_tiles,
)
from scorebook.llm.vantage_tree import VantageTree, find_close_pairs
from scorebook.operators.components import connected_components
from scorebook.operators.joins import lookup_join
from scorebook.runtime import scratch

_SEED = 42
_SAMPLE_ROWS_PER_SHARD = 256
_MIN_SAMPLE_ROWS_PER_SHARD = 16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, lower-casing A-Z and counting repeats.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, so ties give 0. A text
    shorter than a shingle is treated as one shingle. Null texts and texts without words give 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(
            [xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(hash_text(text.as_py()) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash(utf8(text))


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    See :func:`fingerprint` for text edge cases, and :func:`hamming_groups` for the grouping and the
    handling of null or duplicate ids. Other columns are ignored.
    """
    fingerprints = documents.select(id_column, fingerprint(text_column, shingle_words))
    staged = scratch.written_table(
        fingerprints.toDF("id", "fingerprint"), "fingerprints"
    )
    return hamming_groups(staged, max_distance).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, preserving all columns.

    Rows that share a retained id are deduplicated by fingerprint. Rows with a null id are all kept.
    """
    groups = simhash_groups(
        documents.select(id_column, text_column).toDF("id", "text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column="id",
    )
    ids_to_deduplicate = scratch.written_table(
        groups.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("collect_set(fingerprint) FILTER (WHERE id = component_id)").alias(
                "leading"
            ),
            count("*").alias("rows"),
        )
        .filter("size(leading) < rows")
        .drop("rows"),
        "near-duplicates",
    )
    joined = left_join_nested(documents, id_column, ids_to_deduplicate)
    unaffected_rows = joined.filter("leading IS NULL").select("row.*")
    if ids_to_deduplicate.filter("size(leading) > 0").isEmpty():
        return unaffected_rows
    return unaffected_rows.union(
        joined.filter("size(leading) > 0")
        .withColumn("fingerprint", fingerprint(col("row")[text_column], shingle_words))
        .filter("array_contains(leading, fingerprint)")
        .dropDuplicates(["id", "fingerprint"])
        .select("row.*")
    )


def hamming_groups(
    df: DataFrame,
    max_distance: int,
    *,
    shard_rows: int = 32_768,
    sample_rows: int = 262_144,
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to rows of ``id`` and ``fingerprint``.

    Fingerprints match within Hamming distance ``max_distance``, and the search is exact. Shards of
    about ``shard_rows`` are fitted on a sample of up to ``sample_rows``; neither setting affects
    the result. The shard size increases when the sample is too small for the shard count: with the
    defaults, to 1.2 million rows at 20 billion fingerprints. Shards too dense to split are searched
    tile by tile.

    There is one output row per input row, including duplicates, so empty input gives empty output.
    Rows with a null id match nothing and get a null component. Fingerprints with the same smallest
    id are treated as one document, so their groups merge.
    """
    with scratch.workspace(df.sparkSession, "hamming-groups") as workspace:
        distinct_df = workspace.table(
            df.filter("id IS NOT NULL")
            .groupBy("fingerprint")
            .agg(F.min("id").cast("long").alias("node"), count("*").alias("copies")),
            "distinct",
        )
        n_rows = distinct_df.count()
        shard_rows = max(shard_rows, _MIN_SAMPLE_ROWS_PER_SHARD * n_rows // sample_rows)
        tree = _fit_shard_tree(
            distinct_df, n_rows, max_distance, shard_rows, sample_rows
        )
        sharded = workspace.table(_assign_shards(distinct_df, tree), "shards")
        components = connected_components(
            _find_spanning_edges(sharded, max_distance, 2 * shard_rows)
        )
        component_lookup = scratch.written_table(
            distinct_df.join(components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .selectExpr("fingerprint", "coalesce(component, node) AS component"),
            "hamming-groups",
        )
    return lookup_join(df.select("id", "fingerprint"), component_lookup).selectExpr(
        "id",
        "fingerprint",
        "if(id IS NULL, NULL, coalesce(component, id)) AS component_id",
    )


def _fit_shard_tree(
    distinct_df: DataFrame,
    n_rows: int,
    max_distance: int,
    shard_rows: int,
    sample_rows: int,
) -> VantageTree:
    limit = min(sample_rows, _SAMPLE_ROWS_PER_SHARD * n_rows // shard_rows)
    sample_df = bounded_sample(
        distinct_df.select("fingerprint"), "fingerprint", limit, n_rows
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    leaf_rows = max(
        shard_rows * len(sample) / max(n_rows, 1), _MIN_SAMPLE_ROWS_PER_SHARD
    )
    return VantageTree.fit(sample, max_distance, leaf_rows)


def _assign_shards(distinct_df: DataFrame, tree: VantageTree) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, shard_ids = tree.route(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )
            yield batch.take(row_indices).append_column("shard", pa.array(shard_ids))

    return distinct_df.select("node", "fingerprint").mapInArrow(
        route_batches, "node long, fingerprint long, shard long"
    )


def _find_spanning_edges(
    sharded: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        roots = np.arange(len(nodes))
        for left, right in find_close_pairs(
            tile["fingerprint"].to_numpy().view(np.uint64), max_distance
        ):
            roots = union_components(roots, left, right)
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    return group_into_tiles(sharded, ["shard"], "fingerprint", block_rows).applyInArrow(
        build_spanning_forest, "node long, root long"
    )
