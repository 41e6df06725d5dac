import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from scorebook.llm.bloom_cascade import BloomCascade
from scorebook.llm.queries import URL_RULES
from scorebook.llm.url_filter import find_hosts_with_terms, classify_urls
from scorebook.operators.frames import literal_dataframe
from tests.compare import assert_rows, executed_plan
from tests.llm.corpora import table, with_conflicting_columns

LONG_HOST_PREFIX = "a." * 20_000

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("x://net/://org/fr/", "net", "/://org/fr/", "net/", "block"),
    ("://É.example.com/de/\n", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("http://m.listed.org/fr/1", "m.listed.org", "/fr/1", "org/fr/", "allow"),
    ("http://m.listed.org/en/1", "m.listed.org", "/en/1", None, "block"),
    ("http://unlisted.org/en/1", "unlisted.org", "/en/1", None, "allow"),
    ("http://a.tie/ab", "a.tie", "/ab", "a.tie/", "allow"),
    ("http://both/", "both", "/", "both/", "block"),
    (f"http://{LONG_HOST_PREFIX}net/", f"{LONG_HOST_PREFIX}net", "/", "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return table(
        spark, page_id=pa.nulls(len(urls), pa.int64()), url=pa.array(urls, pa.string())
    )


def make_url_rules(spark, *extra_rules):
    return literal_dataframe(
        spark,
        [*URL_RULES, *extra_rules],
        verdict="string",
        host="string",
        path="string",
    )


def test_bloom_cascade_is_exact_on_its_universe_despite_false_positives(spark):
    universe_df = spark.range(20_000)
    cascade = BloomCascade.build(spark.range(0, 40_000, 7), universe_df, bits_per_key=3)
    assert len(cascade.levels) > 3
    assert universe_df.filter(
        cascade.contains(col("id")) != (col("id") % 7 == 0)
    ).isEmpty()


def test_bloom_cascade_raises_when_size_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(spark.range(1000), spark.range(1000), max_bytes=100)


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    tied_rules = [("allow", "A.tie", "/"), ("block", "tie", "/ab")]
    tied_rules += [("allow", "both", "/"), ("block", "both", "/")]
    ignored_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "org", "/"),
        URL_RULES[0],
    ]
    df = with_conflicting_columns(pages(spark, [url for url, *_ in CASES * 2]))
    blocklist_df = table(spark, host=pa.array(["listed.org"]))
    classified_df = classify_urls(
        df, make_url_rules(spark, *tied_rules, *ignored_rules), blocklist_df
    )
    assert_rows(classified_df, [(None, *expected) for _, *expected in CASES * 2])
    plan = executed_plan(classified_df)
    assert "Join" not in plan and "Exchange" not in plan and "from_json" not in plan


def test_verdicts_are_unchanged_when_lists_span_multiple_cascades(spark, monkeypatch):
    cascade_sizes = []
    original_contains = BloomCascade.contains

    def spy_contains(cascade, key):
        cascade_sizes.append(sum(8 * len(level.words) for level in cascade.levels))
        return original_contains(cascade, key)

    monkeypatch.setattr(BloomCascade, "contains", spy_contains)
    hosts = [f"site{i}.org" for i in range(300)]
    df = pages(
        spark, [f"http://{host}{path}" for host in hosts for path in ("/en/", "/fr/")]
    )
    blocklist_df = table(spark, host=pa.array(hosts[::2]))
    classified_df = classify_urls(
        df, make_url_rules(spark), blocklist_df, cascade_bytes=200
    )
    verdicts = zip(hosts, ["block", "allow"] * 150)
    expected = [(None, host, "/en/", None, verdict) for host, verdict in verdicts]
    assert_rows(
        classified_df,
        expected + [(None, host, "/fr/", "org/fr/", "allow") for host in hosts],
    )
    assert len(cascade_sizes) > 1 and max(cascade_sizes) <= 200


def test_host_terms_match_whole_words_only(spark):
    df = pages(spark, ["http://Ads-4.example/", "http://roads.example/ads", None])
    assert_rows(find_hosts_with_terms(df, ["ads"]), [("ads-4.example",)])


def test_empty_pages_or_rules(spark):
    assert_rows(classify_urls(pages(spark, []), make_url_rules(spark)), [])
    classified_df = classify_urls(
        pages(spark, ["a://net/"]), make_url_rules(spark).limit(0)
    )
    assert_rows(classified_df, [(None, "net", "/", None, "allow")])
