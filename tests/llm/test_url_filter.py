"""Test that site rules take precedence and terms match only whole words. All URLs are synthetic."""

import pytest

from lanewise.llm import queries
from lanewise.llm.url_filter import UrlVocabulary, classify_urls
from tests.llm.support import assert_agrees_with_sql

# Maps each URL to its expected (host, path, rule, verdict) under the default policy.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/casino": ("", "", None, "block"),
    "https://WWW.Example.ORG/es/1?a=/b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://example.org/en/17#x": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org?q=/es/": ("example.org", "", None, "allow"),
    "https://casino.example.com/fr/": (
        "casino.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    "x://É.example.com:80/de/://y": ("É.example.com:80", "/de/://y", None, "allow"),
    "http://free-bets.example/": ("free-bets.example", "/", None, "block"),
    "http://free.example/free\nfree": ("free.example", "/free\nfree", None, "allow"),
    "http://a.example?" + "a" * 300_000 + "=casino": ("a.example", "", None, "block"),
}


def pages(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return df.selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS soft_terms"
    )


def test_returns_expected_host_path_rule_and_verdict(spark):
    classified_df = classify_urls(pages(spark, [*CASES, *CASES]), queries.SITE_RULES)

    assert (
        classified_df.select("host", "path", "rule", "verdict").collect()
        == [*CASES.values()] * 2
    )


@pytest.mark.parametrize(
    ("url", "strict", "soft"),
    [
        ("http://essex.example/specialist/alphabet/winter", [], []),
        ("http://CASINO777.example/", ["casino"], []),
        ("http://a.example/%63asino?bet=1&bet=2", ["casino"], ["bet"]),
        ("betting_bonus", [], ["betting", "bonus"]),
        ("http://a.example/écasino", [], []),
    ],
)
def test_terms_match_only_on_word_boundaries(url, strict, soft):
    assert UrlVocabulary().hits(url) == (strict, soft)


def test_custom_vocabulary_and_weights(spark):
    vocabulary = UrlVocabulary(strict=["Get rich"], soft=["a", "b", "c"], soft_hits=3)

    classified_df = classify_urls(
        pages(spark, ["get--rich", "a/b/a", "a/b/c"]), vocabulary=vocabulary
    )

    verdicts = classified_df.select("weight", "verdict").collect()
    assert verdicts == [(1, "block"), (2 / 3, "allow"), (1, "block")]


def test_stored_pages_match_reference_sql(spark, large_dir):
    assert_agrees_with_sql(spark, large_dir, queries.url_verdicts)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, [])).collect() == []
