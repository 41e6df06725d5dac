"""Redact personal data and the terms that could re-identify it after masking.

The criterion is from Sánchez and Batet, "C-sanitized" (2016). Each direct identifier is a protected
entity c with information content IC(c) = -log p(c). A term t discloses PMI(c; t) of that, estimated
from document co-occurrence, and is risky once this reaches a set fraction of IC(c). A risky word is
generalised to its prefix if the prefix is safe by the same test, and is removed otherwise.

Only DataFrame functions are used. Duplicate texts are scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    decode,
    encode,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from scorebook.llm.columns import digest
from scorebook.llm.identifiers import IDENTIFIERS, may_contain_identifier
from scorebook.llm.partitioning import left_join_nested
from scorebook.operators.frames import literal_array
from scorebook.operators.joins import lookup_join, aggregate_by_key
from scorebook.runtime import scratch

TERM = "term"
KINDS = (*(identifier.kind for identifier in IDENTIFIERS), TERM)

_LETTER = r"[\p{L}\p{M}\p{N}]"
_REDACTION_PLACEHOLDER = "[REMOVED]"

# Above this many regex alternatives, it is cheaper to match every word in the text.
_MAX_REGEX_ALTERNATIVES = 256
_UTF32_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising risky terms.

    A term is risky if it discloses at least the fraction ``threshold`` of an entity's information
    content, with no minimum document frequency. In a large corpus, this includes a word found only
    in the entity's one document. Words are generalised to a ``stem_letters`` prefix plus ``*``.
    """

    threshold: float = 0.9
    stem_letters: int = 3


def find_personal_data(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and its ``spans`` of kind, start, end and replacement.

    Spans use end-exclusive code point offsets and are sorted by start, then in ``KINDS`` order.
    Identifiers of different kinds may overlap. Terms are flagged only in documents that contain the
    entity they disclose, so a document without identifiers has no spans.

    Null or empty texts have no spans. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    keyed = texts.select("id", digest("text").alias("key"))
    spans = transform("spans", lambda span: span.dropFields("rank", "covered"))
    return lookup_join(keyed, _find_spans_by_text(texts.select("text"), policy)).select(
        col("id").alias(id_column), coalesce(spans, array()).alias("spans")
    )


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data`, keeping all rows and columns.

    Identifiers are replaced by their kind, such as ``[EMAIL]``, and nested spans are replaced as
    part of the enclosing span. Texts without spans, including nulls, are unchanged.
    """
    spans_by_text = _find_spans_by_text(
        documents.select(col(text_column).alias("text")), policy
    )
    text = col("row")[text_column]

    def redact_segment(span: Column) -> Column:
        prefix = _slice_code_points("utf32", span["covered"], span["start"])
        return when(span["end"] > span["covered"], concat(prefix, span["replacement"]))

    redacted = concat(
        array_join(transform("spans", redact_segment), ""),
        _slice_code_points(
            "utf32", array_max("spans.end"), expr("length(utf32) div 4")
        ),
    )
    sanitised = when(col("spans").isNull(), text).otherwise(redacted)
    return (
        left_join_nested(documents, digest(text_column), spans_by_text)
        .withColumn("utf32", when(col("spans").isNotNull(), encode(text, "UTF-32")))
        .select(col("row").withField(text_column, sanitised).alias("row"))
        .select("row.*")
    )


def _slice_code_points(utf32_column: str, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` without scanning the preceding text.

    The decoder strips a leading byte order mark, so one is prepended to preserve any in the text.
    """
    encoded_slice = substr(col(utf32_column), 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), encoded_slice), "UTF-32")


def _find_spans_by_text(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return sorted spans per distinct text with PII. ``covered`` is the maximum preceding end."""
    with scratch.workspace(texts.sparkSession, "personal-data") as workspace:
        candidates = workspace.table(
            texts.filter(may_contain_identifier("text"))
            .groupBy("text")
            .agg(count("*").alias("copies"))
            .withColumn("key", digest("text")),
            "suspects",
        )
        mentions = workspace.table(_find_identifier_mentions(candidates), "mentions")
        pii_df = workspace.table(
            candidates.join(_build_entity_groups(mentions), "key"), "exposed"
        )
        risky_df = workspace.table(_find_risky_terms(texts, pii_df, policy), "risky")

        placeholder = concat(lit("["), upper("kind"), lit("]"))
        spans = mentions.select(
            "key", "kind", "start", "end", placeholder.alias("replacement")
        )
        spans = spans.unionByName(_find_term_spans(pii_df, risky_df, policy))
        span_window = Window.partitionBy("key").orderBy("start", "rank")
        max_prior_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = struct("start", "rank", "end", "kind", "replacement", "covered")
        return scratch.written_table(
            spans.withColumn("rank", array_position(literal_array(KINDS), col("kind")))
            .withColumn("covered", coalesce(max_prior_end, lit(0)))
            .filter((col("kind") != TERM) | (col("start") >= col("covered")))
            # Recompute coverage to exclude dropped terms that started inside an identifier.
            .withColumn("covered", coalesce(max_prior_end, lit(0)))
            .groupBy("key")
            .agg(sort_array(collect_list(span)).alias("spans")),
            "personal-data",
        )


def _locate_matches(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every ``match`` of each row's ``pattern`` in its text, with start and end offsets.

    Splitting by a pattern gives the gaps between its matches, so offsets are running sums.
    """
    gap_lengths = transform(split("text", col("pattern")), lambda gap: length(gap))
    matches = regexp_extract_all("text", col("pattern"), 0)
    segments = arrays_zip(gap_lengths.alias("gap"), matches.alias("match"))
    match_window = Window.partitionBy("key", "kind").orderBy("place")
    end = F.sum(col("gap") + length("match")).over(match_window).cast("int")
    return (
        df.select(
            "key", "kind", *extra_columns, posexplode(segments).alias("place", "step")
        )
        .select("key", "kind", *extra_columns, "place", "step.*")
        .filter("match IS NOT NULL")
        .withColumn("end", end)
        .withColumn("start", col("end") - length("match"))
    )


def _find_identifier_mentions(candidates: DataFrame) -> DataFrame:
    patterns = [
        struct(
            lit(identifier.kind).alias("kind"), lit(identifier.pattern).alias("pattern")
        )
        for identifier in IDENTIFIERS
    ]
    validity_checks = [
        when(col("kind") == identifier.kind, identifier.is_valid(col("match")))
        for identifier in IDENTIFIERS
    ]
    return _locate_matches(
        candidates.select("*", inline(array(*patterns))), "copies"
    ).filter(coalesce(*validity_checks))


def _build_entity_groups(mentions: DataFrame) -> DataFrame:
    """Return each text's entity groups (``circles``): the sets of texts that share an entity.

    Entities found in exactly the same texts have identical statistics and form one group. This
    avoids pairing a long contact list with its own words once per address.
    """
    text_entities = mentions.select(
        "key", "copies", digest("kind", lower("match")).alias("entity")
    )
    text_entities = text_entities.distinct()
    entity_stats = aggregate_by_key(
        text_entities,
        ["entity"],
        bit_xor("key.high").alias("circle"),
        F.sum("copies").alias("with_entity"),
    )
    entity_groups = collect_set(struct("circle", "with_entity")).alias("circles")
    return (
        lookup_join(text_entities, entity_stats, how="inner")
        .groupBy("key")
        .agg(entity_groups)
    )


def _find_risky_terms(
    texts: DataFrame, pii_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the pairs of entity group and term (word or stem) that reach the disclosure threshold.

    p(c | t) is smoothed with one pseudo-document containing only the term, to discount rare terms.
    """
    words = _extract_distinct_words(lower("text"))
    terms = explode(
        array_union("words", transform("words", lambda w: _stem(w, policy)))
    )
    document_frequencies = aggregate_by_key(
        texts.select(words.alias("words")).select(terms.alias("term")),
        ["term"],
        count("*").alias("with_term"),
    )
    cooccurrences = (
        pii_df.select("copies", "circles", words.alias("words"))
        .select("copies", "circles", terms.alias("term"))
        .select("copies", "term", inline("circles"))
        .groupBy("circle", "with_entity", "term")
        .agg(F.sum("copies").alias("with_both"))
    )
    information_content = -log(col("with_entity") / max(texts.count(), 1))
    pmi = log(col("with_both") / (col("with_term") + 1)) + information_content
    return (
        cooccurrences.join(document_frequencies, "term")
        .filter(pmi >= policy.threshold * information_content)
        .select("circle", "term")
    )


def _find_term_spans(
    pii_df: DataFrame, risky_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    lowercased = lower("word")
    terms = posexplode(array(lowercased, _stem(lowercased, policy))).alias(
        "is_stem", "term"
    )
    candidate_terms = (
        pii_df.select(
            "key", "circles", explode(_extract_distinct_words("text")).alias("word")
        )
        .select("key", "word", explode("circles.circle").alias("circle"))
        .select("key", "word", "circle", terms)
    )
    must_remove = (F.max("is_stem") == 1) | (length("word") <= policy.stem_letters)
    replacement = when(must_remove, _REDACTION_PLACEHOLDER).otherwise(
        _stem(col("word"), policy)
    )
    risky_words = (
        lookup_join(candidate_terms, risky_df, how="left_semi")
        .groupBy("key", "word")
        .agg(
            (F.min("is_stem") == 0).alias("is_risky"), replacement.alias("replacement")
        )
        .filter("is_risky")
    )
    alternation = array_join(collect_list("word"), "|")
    word_re = when(count("*") <= _MAX_REGEX_ALTERNATIVES, alternation).otherwise(
        f"{_LETTER}++"
    )
    pattern = concat(lit(f"(?<!{_LETTER})(?:"), word_re, lit(f")(?!{_LETTER})"))
    patterns = risky_words.groupBy("key").agg(pattern.alias("pattern"))
    return (
        _locate_matches(pii_df.join(patterns, "key").withColumn("kind", lit(TERM)))
        .join(risky_words.withColumnRenamed("word", "match"), ["key", "match"])
        .select("key", "kind", "start", "end", "replacement")
    )


def _extract_distinct_words(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"{_LETTER}+"), 0))


def _stem(word: Column, policy: DisclosurePolicy) -> Column:
    return concat(substring(word, 1, policy.stem_letters), lit("*"))
