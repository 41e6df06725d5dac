"""Turn raw documents into packed training sequences, using five stages from ``scorebook.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last preserve the document columns, including extra ones, and empty input gives empty
output. See each operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from scorebook.llm import packing, pii, quality, queries, simhash
from scorebook.runtime import scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-scoring documents.

    Null text is scored as an empty string, and duplicate rows get the same score. A score of
    exactly 0.5 passes, so every document is kept when there are no labels.
    """
    model = quality.fit_quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null texts and texts with no words form one group. Duplicate rows are reduced to one, and rows
    with a null id are kept.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute ``n_chars``.

    No rows are dropped, and ``n_chars`` is null for null text.
    """
    return pii.sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each document zero to three times.

    A null source is its own group, null text has zero words, and duplicate rows are each sampled
    the same number of times.
    """
    return queries.mix_sources(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into pieces and assign every piece a sequence and an offset.

    Null or empty text yields one end-of-document token, and duplicate rows are each packed.
    """
    pieces = queries.tokenize(docs).withColumn("ids_crc32", crc32("ids"))
    return packing.pack(pieces, queries.SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each result in the shared scratch directory."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch.workspace(spark, "corpus") as workspace:
        for name, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir), name)
        return scratch.written_table(final_stage(spark, docs, sf_dir), final_name)
