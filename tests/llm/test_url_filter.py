"""Test indexed rule matching against a brute-force reference. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import frames, queries
from shoptrail.llm.url_filter import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpora import bag, stored_rows, make_df

PATTERNS = [
    ("^casino^", "block"),
    ("/ads/*.gif^", "block"),
    ("^casino^history^", "allow"),
]


def make_rules_df(spark, sites=queries.SITES, patterns=PATTERNS):
    sites = make_df(spark, sites, host="string", path="string", verdict="string")
    patterns = make_df(spark, patterns, pattern="string", verdict="string")
    return compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))


def make_pages_df(spark, rows):
    return make_df(spark, list(rows), page_id="int64", url="string")


def test_parses_and_classifies_example_urls(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "x://casino.example.net/en/#a": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://my-example.com/de/": ("my-example.com", "/de/", None, "allow"),
        "http://É\n.org/fr/?u=http://b": ("É\n.org", "/fr/", "org/fr/", "allow"),
        "http://Casino-win.com": ("casino-win.com", "", "^casino^", "block"),
        "http://a.com/?q=casino": ("a.com", "/", "^casino^", "block"),
        "http://a.com/casinos": ("a.com", "/casinos", None, "allow"),
        "http://a.com/casino-history": (
            "a.com",
            "/casino-history",
            "^casino^history^",
            "allow",
        ),
        "http://a.com/ads/1/b.GIF": ("a.com", "/ads/1/b.GIF", "/ads/*.gif^", "block"),
        "http://a.com/ads/1-gif": ("a.com", "/ads/1-gif", None, "allow"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(cases)), make_rules_df(spark)
    ).drop("kind")
    assert (
        dict(zip(cases, (row[1:] for row in sorted(classified_df.collect())))) == cases
    )


def test_indexes_rules_by_rarest_whole_token(spark):
    tokens_df = make_df(
        spark, [("example",)] * 3 + [("com",)] * 2 + [("de",)], token="string"
    )
    sites = [("example.com", "/de/", "block"), ("example.com", "/de", "block")]
    index_df = index_rules(
        make_rules_df(spark, sites, [("ad*/example/x", "block")]), tokens_df
    )
    expected_tokens = {
        "example.com/de/": "de",
        "example.com/de": "com",
        "ad*/example/x": "example",
    }
    assert dict(index_df.select("rule", "token").collect()) == expected_tokens
    with pytest.raises(ValueError, match="no whole literal token"):
        index_rules(make_rules_df(spark, [], [("casino", "block")]), tokens_df)


def test_handles_edge_case_rows_and_rules_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    url = "http://a.net/"
    long_url = "http://" + "a." * 50_000 + "net/"
    pages_df = make_pages_df(
        spark, [(1, url), (1, url), (None, url), (1, "x://b"), (2, long_url)]
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("host", "rule", "token", "verdict")}
    )
    sites = [
        ("net", None, "allow"),
        *[("net", None, "block")] * 2,
        (None, "/", "allow"),
    ]
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, sites, [(None, "block")])
    )
    assert bag(classified_df, "page_id", "verdict") == Counter(
        [(1, "block"), (1, "block"), (None, "block"), (1, "allow"), (2, "block")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert not classify_urls(make_pages_df(spark, []), make_rules_df(spark)).collect()
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "x://a")]),
        make_rules_df(spark, [], []),
        default="block",
    )
    assert classified_df.first().verdict == "block"


def test_url_verdicts_query_matches_reference(spark, large_shop):
    expected = Counter()
    for page_id, url in stored_rows(large_shop, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (site + path_prefix, verdict)
            for site, path_prefix, verdict in queries.SITES
            if f".{host.lower()}".endswith(f".{site}") and path.startswith(path_prefix)
        ]
        tokens = {f"^{token}^" for token in re.findall("[a-z0-9]+", url.lower())}
        fallback = (
            None,
            "block" if tokens & set(queries.BLOCKED_PATTERNS) else "allow",
        )
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=fallback
        )
        expected[(page_id, host.lower(), path, *longest_match)] += 1
    assert bag(queries.url_verdicts(spark, large_shop).drop("pattern")) == expected
