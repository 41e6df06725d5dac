import itertools
import random
from collections import Counter

import pytest

from scorebook.llm.arrays import WordSpans
from scorebook.llm.substring_dedup import (
    _collapse_skewed_duplicates,
    remove_repeated_passages,
)
from tests.compare import assert_rows, executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(ids, texts, window):
    tokenized_docs = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(itertools.chain(*ngrams))
    for doc_id, words, doc_ngrams in zip(ids, tokenized_docs, ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), spans, deduplicated_text


def test_passages_at_every_alignment_and_around_the_window_length(spark):
    texts = []
    for offset, length in itertools.product(range(19), (34, 35, 36, 60)):
        passage = random_text(len(texts), length)
        texts += [
            f"{random_text(1000 + len(texts), offset)} {passage} end{offset}.{length}"
        ]
        texts += [f"{random_text(1000 + len(texts), 7)}\n{passage.replace(' ', ' \t')}"]
    result_df = remove_repeated_passages(documents(spark, texts), 35, shard_bytes=3000)
    assert_rows(result_df, brute_force(itertools.count(), texts, 35))


@pytest.mark.parametrize("window", [1, 2, 7, 8])
def test_matches_brute_force_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocabulary = (
        ["a", "b", "A"] if window > 2 else random_text(0, 2000 // window**5).split()
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(50)]
    result_df = remove_repeated_passages(documents(spark, texts), window)
    assert_rows(result_df, brute_force(itertools.count(), texts, window))


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    common_passage = random_text(1, 50)
    repeated_passage = random_text(2, 40)
    duplicate_text = random_text(3, 35)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 35,
        "da " * 36,
        f"{repeated_passage} and {repeated_passage}",
        random_text(4, 60_000),
    ]
    texts += [
        f"{random_text(seed, seed % 20)} {common_passage}" for seed in range(10, 90)
    ]
    ids = [*range(len(texts)), 500, 500, None]
    texts += [duplicate_text, duplicate_text, common_passage]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts, ids)), 35
    )
    assert_rows(result_df, brute_force(ids, texts, 35))


def test_collapses_skewed_duplicates_to_two_rows_before_sharding(spark):
    skewed_text = random_text(1, 40)
    texts = (
        [skewed_text] * 300
        + ["too short"] * 70_000
        + [f"before {skewed_text} after", random_text(2, 50)]
    )
    ids = [None] * 300 + [7] * 70_000 + [8, 9]
    df = documents(spark, texts, ids)
    collapsed_df, _ = _collapse_skewed_duplicates(
        df.toDF("id", "text"), shard_bytes=50_000
    )
    assert collapsed_df.count() == 6
    assert_rows(
        remove_repeated_passages(df, 35, shard_bytes=50_000),
        brute_force(ids, texts, 35),
    )


def test_plan_scans_input_once(spark, small_data):
    plan = executed_plan(
        remove_repeated_passages(
            spark.read.parquet(f"{small_data}/documents.parquet"), 35
        )
    )
    assert plan.count("FileScan") == 1


def test_words_differing_by_one_byte_or_length_have_distinct_hashes():
    words = [
        b"a" * n + suffix
        for n in range(1, 30)
        for suffix in (b"", b"\0", b"b", b"b" + b"a" * 8)
    ]
    hashes = (
        WordSpans([b" ".join(words), b"", b"\n".join(words)]).hashes().reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all()
    assert len(set(hashes[0])) == len(words)


def test_empty_input(spark):
    assert_rows(remove_repeated_passages(documents(spark, []), 35), [])
