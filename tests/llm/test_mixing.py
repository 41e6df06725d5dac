import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scorebook.llm.mixing import assign_cyclic_weights, sample_mix
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)


def make_sized_documents(spark, *rows):
    sources, sizes = zip(*rows)
    return documents(spark, ["w " * size for size in sizes], source=sources)


def draw_weighted_mix(df, **kwargs):
    return sample_mix(df, assign_cyclic_weights(df, (1, 2, 3)), **kwargs)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark, as_if_huge):
    df = make_sized_documents(
        spark, *((source, 1) for source in [None, "b", "é", "B", "", "b", "a"])
    )
    expected = [("", 1), ("B", 2), ("a", 3), ("b", 1), ("é", 2), (None, 3)]
    assert_rows(assign_cyclic_weights(df, (1, 2, 3)), expected)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # With a 900-word budget, c and d are capped immediately; b only after their excess is redistributed.
    df = make_sized_documents(
        spark, ("a", 400), ("b", 100), ("c", 10), ("d", 0), (None, 390)
    )
    targets_df = draw_weighted_mix(df).plan().select("source", "source_size", "target")
    expected = [("a", 400, 190.0), ("b", 100, 300.0), ("c", 10, 30.0), ("d", 0, 0.0)]
    assert_rows(targets_df, [*expected, (None, 390, 380.0)])


def test_deep_tree_sampling_is_deterministic_and_within_half_a_document_of_target(
    spark, as_if_huge
):
    rng = random.Random(0)
    df = make_sized_documents(
        spark, *((rng.choice("aaaabbc"), rng.randint(1, 40)) for _ in range(900))
    )
    plan_df = draw_weighted_mix(df, fan_in=8).plan()
    assert_rows(draw_weighted_mix(df.repartition(5), fan_in=8).plan(), plan_df)
    assert plan_df.filter("abs(copies - target / source_size) >= 1").isEmpty()
    for _, target, sampled_size in collect_rows(
        plan_df.groupBy("source", "target").agg(F.sum("taken"))
    ):
        assert abs(sampled_size - target) <= 20


def test_sampling_probability_is_independent_of_document_length(spark):
    df = make_sized_documents(spark, *(("a", size) for size in [1, 5, 30] * 2000))
    weights_df = table(spark, source=pa.array(["a"]), weight=pa.array([1]))
    plan_df = sample_mix(df, weights_df, share=0.3).plan()
    sampling_rates = [
        rate for _, rate in collect_rows(plan_df.groupBy("size").avg("copies"))
    ]
    assert sampling_rates == pytest.approx([0.3] * 3, abs=0.035)


def test_upsamples_edge_case_rows_as_planned_and_preserves_schema(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 50_000,
        "same row",
        "same row",
        "no id",
        "other text, same id",
    ]
    ids = [*range(len(texts) - 4), 77, 77, None, 77]
    sources = ["b"] * len(EDGE_CASE_TEXTS) + ["a", None, None, "c", "c"]
    df = with_conflicting_columns(documents(spark, texts, ids, source=sources))
    mix = draw_weighted_mix(df)
    plan = collect_rows(mix.plan().select("doc_id", "size", "copies"))
    assert_rows(
        [row[:2] for row in plan], zip(ids, (len(split_words(text)) for text in texts))
    )
    assert {copies for _, size, copies in plan if size < 50_000} == {3}

    mixed_df = mix.documents()
    assert mixed_df.dtypes == df.dtypes
    actual = [
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_rows(mixed_df.select("doc_id", "text"))
    ]
    assert Counter(actual) == Counter(
        (doc_id, size) for doc_id, size, copies in plan for _ in range(copies)
    )


def test_splits_large_duplicate_group_to_meet_target(spark):
    df = spark.range(70_020).selectExpr(
        "least(id, 20) AS doc_id",
        "'four made up words' AS text",
        "if(id < 20, 'b', 'a') AS source",
        "id AS arrival",
    )
    weights_df = table(spark, source=pa.array(["a"]), weight=pa.array([1]))
    mix = sample_mix(df, weights_df, share=1.25)
    expected = [(0, 20), (1, 52_475), (2, 17_525)]
    assert_rows(mix.plan().groupBy("copies").count(), expected)
    copies_df = mix.documents().groupBy("arrival").agg(count("*").alias("copies"))
    assert_rows(copies_df.groupBy("copies").count(), expected[1:])


def test_empty_input(spark):
    assert_rows(draw_weighted_mix(documents(spark, [], source=[])).plan(), [])
