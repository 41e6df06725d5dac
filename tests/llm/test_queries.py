import hashlib
import zlib

import duckdb
import pytest

from scorebook.llm import queries, queries_sql
from tests.compare import assert_rows, collect_rows
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_pii import PATTERNS, direct_spans
from tests.llm.test_simhash import reference_simhash


def read_texts_by_id(spark, data_dir):
    return dict(
        collect_rows(
            queries.read(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["urls", "passages"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        result_df = query(spark, medium_data)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_language_detection_accuracy_on_held_out_set(spark, medium_data):
    labels_df = queries.read(spark, medium_data, "documents").select("doc_id", "lang")
    rows = collect_rows(
        queries.document_languages(spark, medium_data).join(labels_df, "doc_id")
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        predicted == lang for _, held_out, predicted, _, lang in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_quality_model_per_class_accuracy_on_held_out_set(spark, medium_data):
    labels_df = queries.read(spark, medium_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        collect_rows(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[0] <= 0.05 and acceptance_rates[1] >= 0.98


def test_pii_counts_and_digests_match_reference(spark, small_data):
    expected = []
    for doc_id, text in read_texts_by_id(spark, small_data).items():
        spans = direct_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    assert_rows(queries.personal_data(spark, small_data).drop("spans"), expected)


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, small_data):
    result_df = queries.simhash_near_duplicates(spark, small_data).drop("component_id")
    texts = read_texts_by_id(spark, small_data).items()
    assert_rows(
        result_df,
        [(doc_id, f"{reference_simhash(text) % 2**64:016x}") for doc_id, text in texts],
    )


def test_packing_efficiency_exceeds_99_percent(spark, medium_data):
    packed_df = queries.packed_pieces(spark, medium_data)
    [(total_tokens,)] = collect_rows(packed_df.selectExpr("sum(length)"))
    assert total_tokens / (4096 * count_gapless_sequences(packed_df, 4096)) > 0.99
