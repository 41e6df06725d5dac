"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic edge cases: no words, unusual whitespace, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\twords",
    "no\u00a0break\u2003or\x1fparting\x00here",
    "12 345 !!!",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ e\u0301 日本語 \U0001f600\U0001f600",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row size copies score spans shard node fingerprint component_id leading rows start end "
    "host path rule weight target item bin kind cell vector scope n_words"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **labels: Sequence[str | None],
) -> DataFrame:
    return table(
        spark,
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in labels.items()},
    )


def embeddings(
    spark: SparkSession,
    vectors: Sequence[Sequence[float | None] | None],
    ids: Iterable[int | None] | None = None,
    labels: Sequence[int | None] | None = None,
) -> DataFrame:
    return table(
        spark,
        vec_id=pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(pa.float64())),
        label=pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: int(find_root(node)) for node in parents}
