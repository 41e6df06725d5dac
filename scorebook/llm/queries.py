"""The corpus operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from scorebook.llm import pii, simhash, url_filter
from scorebook.llm.columns import in_fold
from scorebook.llm.embedding_dedup import embedding_groups
from scorebook.llm.identifiers import IDENTIFIERS
from scorebook.llm.language import fit_language_model
from scorebook.llm.mixing import Mix, assign_cyclic_weights, sample_mix
from scorebook.llm.neighbours import OneBitIndex
from scorebook.llm.packing import pack
from scorebook.llm.quality import fit_quality_model
from scorebook.llm.substring_dedup import remove_repeated_passages
from scorebook.llm.tokens import tokenize_documents
from scorebook.operators.frames import literal_dataframe

MIN_COSINE = 0.93
NEIGHBOURS = 20
QUERY_STRIDE = 20
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
WINDOW_WORDS = 35
MIN_QUALITY = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Words that put a host on the blocklist: adult content, advertising, gambling and spam.
BLOCKED_HOST_WORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces that fit a sequence. The directory defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_documents(documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def mix_sources(documents: DataFrame) -> Mix:
    return sample_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        max_copies=MAX_COPIES,
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches, group and deduplication decision within its label."""
    return embedding_groups(
        read(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts, a digest of their spans, and all spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != pii.TERM)
    return pii.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in IDENTIFIERS),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("nearest")
    ).selectExpr("doc_id", "held_out", "nearest.lang AS lang_pred", "nearest.score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, return the top 20 other vectors by inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return OneBitIndex.build(embeddings).search(queries, NEIGHBOURS)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(
        read(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum, sequence id and offset."""
    pieces = tokenize(read(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to the host blocklist."""
    pages = read(spark, data_dir, "pages")
    rules = literal_dataframe(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    blocked_hosts = url_filter.find_hosts_with_terms(pages, BLOCKED_HOST_WORDS)
    return url_filter.classify_urls(pages, rules, blocked_hosts)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 1, 2 and 3."""
    return mix_sources(read(spark, data_dir, "documents")).plan()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    return remove_repeated_passages(
        read(spark, data_dir, "documents"), WINDOW_WORDS
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality_model(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
