"""URL filtering by host and path, without a join against the allowlists and blocklists.

A URL's lookup keys combine each suffix of its host with the path prefixes a rule could match.
A Bloom filter cascade, built over the keys of all URLs, then gives an exact membership test.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from scorebook.llm.bloom_cascade import MAX_BYTES, BloomCascade
from scorebook.operators.frames import literal_array
from scorebook.runtime import scratch

ALLOW, BLOCK = "allow", "block"

_LISTED_HOST = "host"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def find_hosts_with_terms(
    pages: DataFrame, terms: Sequence[str], url_column: str = "url"
) -> DataFrame:
    """Build a blocklist of the corpus hosts that contain any of ``terms`` as a whole word."""
    hosts = pages.select(url_host(url_column).alias("host"))
    words = split("host", "[^a-z]+")
    return hosts.filter(arrays_overlap(words, literal_array(terms))).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    cascade_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` has the columns verdict, host and path; a path is empty or begins with ``/``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    (host plus path) takes precedence; ties go to the longer host, and then to block. If no rule
    matches, ``rule`` is null and the URL is allowed unless its host or a parent domain is in
    ``blocked_hosts``.

    No task receives a cascade larger than ``cascade_bytes``. Larger lists are split across several
    cascades that are applied sequentially, which does not affect the verdicts.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Rules with a
    null field or an unknown verdict are ignored. Duplicate rules count once, while duplicate pages
    each produce a row. Other columns are ignored, and empty input produces empty output.
    """
    entries = rules.select("verdict", "host", "path").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_LISTED_HOST), "host", lit(""))
        )
    entries = (
        entries.dropna().filter("host != ''").withColumn("host", _ascii_lower("host"))
    )
    urls = pages.select(id_column, url_host(url_column), url_path(url_column))
    urls = urls.toDF("id", "host", "path")

    with scratch.workspace(pages.sparkSession, "url-lists") as workspace:
        entries = workspace.table(entries, "entries")
        candidates = _build_candidate_rules(entries)
        cascades = BloomCascade.build_shares(
            entries.select(_rule_key(col("verdict"), concat("host", "path"))),
            urls.select(inline(candidates)).select(
                _rule_key(col("verdict"), col("rule"))
            ),
            cascade_bytes,
        )
        classified = _with_best_matching_rule(urls, candidates, cascades, workspace)

    best_match = col("best")
    return classified.select(
        col("id").alias(id_column),
        "host",
        "path",
        when(best_match["is_rule"], best_match["rule"]).alias("rule"),
        when(best_match["verdict"] != ALLOW, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _with_best_matching_rule(
    urls: DataFrame,
    candidates: Column,
    cascades: Iterator[BloomCascade],
    workspace: scratch.Workspace,
) -> DataFrame:
    """Add each URL's top-ranked match as ``best``, using at most one cascade per query plan."""

    def find_best_match(cascade: BloomCascade) -> Column:
        return array_max(
            F.filter(
                candidates,
                lambda entry: cascade.contains(
                    _rule_key(entry["verdict"], entry["rule"])
                ),
            )
        )

    classified = first_pass = urls.withColumn("best", find_best_match(next(cascades)))
    for cascade in cascades:
        best_match = greatest("best", find_best_match(cascade))
        classified = workspace.table(classified, "judged").withColumn(
            "best", best_match
        )
    return (
        classified
        if classified is first_pass
        else scratch.written_table(classified, "judged-urls")
    )


def _build_candidate_rules(entries: DataFrame) -> Column:
    """Build a URL's candidate rules, one per distinct shape, as structs that sort by precedence.

    A shape is a (verdict, host label count, path length) tuple, so even large lists have few.
    """
    shapes = entries.selectExpr(
        "verdict", r"size(split(host, '\\.')) AS labels", "length(path) AS length"
    )
    shapes_json = json.dumps([shape.asDict() for shape in shapes.distinct().collect()])

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        rule = concat(host, left(col("path"), shape["length"]))
        return struct(
            (shape["verdict"] != _LISTED_HOST).alias("is_rule"),
            length(rule).alias("rule_length"),
            length(host).alias("host_length"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    return transform(
        from_json(lit(shapes_json), ArrayType(shapes.schema)), build_candidate
    )


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
