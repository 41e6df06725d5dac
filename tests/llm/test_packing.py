import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm.packing import assemble_sequences, best_fit, pack
from scorebook.llm.tokens import Encoder, tokenize_documents
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    ["'s", "'LL", "<|endoftext|>", *"< \n\u0301\u2028Σ日\U0001f600"]
)


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_ways(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


def packed_ids(tokenizer, text, *extra_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


def assert_same_ids(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    actual = encoder.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [packed_ids(tokenizer, text) for text in texts]


def count_gapless_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_encoder_matches_tokenizer_on_latin_characters(both_ways):
    assert_same_ids(
        both_ways, [f"{c} a{c}{c}B 1{c}. '{c}" for c in map(chr, range(0x300))]
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.lists(FRAGMENTS | st.characters(max_codepoint=0x17F)), min_size=1))
def test_encoder_matches_tokenizer_on_arbitrary_text(both_ways, texts):
    assert_same_ids(both_ways, ["".join(parts) for parts in texts])


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(0, 3000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 77, 77, None]
    chunks_df = tokenize_documents(
        with_conflicting_columns(documents(spark, texts, ids)), tokenizer_path(), 64, 1
    )
    packed_df = pack(chunks_df, 64)
    count_gapless_sequences(packed_df, 64)
    sequences = {
        sequence_id: content
        for sequence_id, content, _ in collect_rows(assemble_sequences(packed_df))
    }
    actual = [
        (
            doc_id,
            chunk_index,
            start,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, chunk_index, start, length, _, sequence_id, offset in collect_rows(
            packed_df
        )
    ]
    encoded_docs = [packed_ids(tokenizer, text, 1) for text in texts]
    expected = [
        (doc_id, start // 256, start // 4, content[start : start + 256])
        for doc_id, content in zip(ids, encoded_docs)
        for start in range(0, len(content), 256)
    ]
    assert_rows(actual, expected)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([7, 5, 4, 1, 3], 10) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_multilevel_packing_is_near_optimal(spark, as_if_huge):
    rng = random.Random(0)
    lengths = [min(1000, 1 + int(rng.expovariate(1 / 150))) for _ in range(4000)]
    packed_df = pack(
        table(spark, length=pa.array(lengths)), 1000, group_items=30, nearly_full=0.97
    )
    assert_rows(packed_df.select("length"), zip(lengths))
    assert count_gapless_sequences(packed_df, 1000) <= 1.05 * math.ceil(
        sum(lengths) / 1000
    )


def test_packing_terminates_when_bins_cannot_be_merged(spark):
    packed_df = pack(table(spark, length=pa.array([6] * 200)), 10, group_items=20)
    assert count_gapless_sequences(packed_df, 10) == 200


@pytest.mark.parametrize("group_items", [20, 3])
def test_merges_small_bins_across_groups_when_most_bins_are_unmergeable(
    spark, group_items
):
    lengths = [6] * 200 + [5] * 20
    packed_df = pack(
        table(spark, length=pa.array(lengths)), 10, group_items=group_items
    )
    assert_rows(packed_df.select("length"), zip(lengths))
    assert count_gapless_sequences(packed_df, 10) == 210


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    df = with_conflicting_columns(
        table(spark, length=pa.array([None, -1, 11, 10]), offset=pa.array("abcd"))
    )
    packed_df = pack(df, 10)
    assert packed_df.columns == [*df.columns, "sequence_id"]
    expected = [
        (length, 0 if length == 10 else None, "extra") for length in (None, -1, 11, 10)
    ]
    assert_rows(packed_df.select("length", "offset", "item"), expected)


def test_empty_input(spark):
    assert_rows(
        pack(tokenize_documents(documents(spark, []), tokenizer_path(), 64, 1), 64), []
    )
