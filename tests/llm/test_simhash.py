import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from scorebook.llm.simhash import drop_near_duplicates, hamming_groups, simhash_groups
from scorebook.llm.vantage_tree import VantageTree, find_close_pairs
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def brute_force_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints).view(np.uint64)
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return set(map(tuple, np.argwhere(np.triu(within_distance, 1))))


def make_sparse_and_dense_fingerprints():
    """Generate random fingerprints, variants with up to three bit flips, and a dense cluster with duplicates."""
    rng = np.random.default_rng(0)
    variants = [rng.integers(0, 2**64, 700, np.uint64)]
    for _ in range(3):
        variants.append(
            variants[-1] ^ np.uint64(1) << rng.integers(0, 64, 700, np.uint64)
        )
    dense_cluster = variants[0][0] ^ rng.integers(0, 2**13, 1200, np.uint64)
    return rng.permutation(
        np.concatenate([variants[0], variants[2][:350], variants[3], dense_cluster])
    )


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_vantage_tree_finds_all_pairs_within_hamming_distance(reach):
    fingerprints = make_sparse_and_dense_fingerprints()
    expected_pairs = brute_force_pairs(fingerprints, reach)
    assert {
        pair
        for batch in find_close_pairs(fingerprints, reach, 32)
        for pair in zip(*batch)
    } == expected_pairs

    leaves = [set() for _ in fingerprints]
    for row_index, leaf in zip(
        *VantageTree.fit(fingerprints[::4], reach, 40).route(fingerprints)
    ):
        leaves[row_index].add(leaf)
    assert len(set().union(*leaves)) > 10
    assert all(leaves[left] & leaves[right] for left, right in expected_pairs)


@pytest.mark.parametrize("sample_rows", [262_144, 64])
def test_groups_are_exact_across_shards_and_tiles(spark, as_if_huge, sample_rows):
    fingerprints = make_sparse_and_dense_fingerprints().view(np.int64)
    df = table(
        spark, id=pa.array(range(len(fingerprints))), fingerprint=pa.array(fingerprints)
    )
    result_df = hamming_groups(df, 2, shard_rows=150, sample_rows=sample_rows).drop(
        "fingerprint"
    )
    assert_rows(
        result_df,
        reference_connected_components(
            range(len(fingerprints)), brute_force_pairs(fingerprints, 2)
        ).items(),
    )


def test_simhash_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    long_text = random_text(0, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of four",
        long_text,
        long_text.upper(),
        f"{long_text} more",
        random_text(1, 50),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        range(len(texts)), brute_force_pairs(fingerprints, 2)
    )
    assert len({component_ids[doc_id] for doc_id in range(10, 13)}) == 1
    result_df = simhash_groups(with_conflicting_columns(documents(spark, texts)))
    assert_rows(result_df, zip(itertools.count(), fingerprints, component_ids.values()))


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    text_a, text_b, text_c, text_d = (random_text(seed, 60) for seed in range(4))
    expected = [
        (1, text_a),
        (3, text_b),
        (3, text_c),
        (4, None),
        (7, text_d),
        (None, text_a),
    ]
    duplicates = [
        (1, text_a),
        (2, text_a),
        (3, text_a),
        (5, ""),
        (6, text_b),
        (6, text_b),
    ]
    ids, texts = zip(*expected, *duplicates)
    df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert_rows(simhash_groups(documents(spark, [])), [])
