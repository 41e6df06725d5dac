from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from scorebook.runtime import scratch
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_quality import junk

GOOD, JUNK = range(40), range(40, 60)
COPY, CONTACT = 60, 61


@pytest.fixture
def corpus(spark):
    texts = [
        *(random_text(doc_id, 300) for doc_id in GOOD),
        *map(junk, JUNK),
        random_text(0, 300),
    ]
    # The email address is synthetic test data.
    texts += [
        f"{random_text(CONTACT, 300)} someone@mail.example",
        random_text(62, 9000),
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), 1, None]
    texts += [texts[1], random_text(99, 300)]
    sources = [
        None if doc_id == CONTACT else "abb"[(doc_id or 0) % 3] for doc_id in ids
    ]
    df = documents(spark, texts, ids, lang=[None] * len(ids), source=sources)
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


@pytest.fixture
def labels(spark):
    labelled_ids = [*GOOD[::2], *JUNK[::2]]
    quality_labels = [int(doc_id in GOOD) for doc_id in labelled_ids]
    return table(spark, doc_id=pa.array(labelled_ids), quality=pa.array(quality_labels))


def test_each_stage_processes_previous_stage_output(spark, corpus, labels, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    results = [corpus]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            scratch.written_table(stage(spark, results[-1], str(tmp_path)), name)
        )
    _, filtered, deduplicated, redacted, mixed, packed = results

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))

    assert all(df.dtypes == corpus.dtypes for df in results[:-1])
    assert count_ids(filtered).keys() >= {*GOOD, COPY, CONTACT, None} and count_ids(
        filtered
    ).keys().isdisjoint(JUNK)
    assert count_ids(deduplicated).keys() >= {*GOOD, CONTACT, None}
    assert COPY not in count_ids(deduplicated) and set(
        count_ids(deduplicated).values()
    ) == {1}
    assert count_ids(redacted) == count_ids(deduplicated)
    expected_text = f"{random_text(CONTACT, 300)} [EMAIL]"
    changed = redacted.subtract(deduplicated).select("doc_id", "text", "n_chars")
    assert_rows(changed, [(CONTACT, expected_text, len(expected_text))])
    assert count_ids(mixed)[CONTACT] == 3
    assert count_ids(packed.filter("piece = 0")) == count_ids(mixed)
    count_gapless_sequences(packed, 4096)


def test_empty_corpus_returns_no_rows(spark, corpus, labels, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
