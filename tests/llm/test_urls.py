import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.urls import ALLOW, BLOCK, Rule, canonical_url, classify_urls
from tillhouse.runtime.session import settings

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
]


def create_urls_df(spark, urls):
    return create_documents_df(spark, zip(urls), "url string")


def test_canonical_urls(spark):
    cases = {
        "HTTP://WWW.Example.ORG.:80/a//b/./c/../d/?z=1&utm_source=x&a=2#top": "example.org/a/b/d?a=2&z=1",
        # These credentials are fake test values.
        " https://user:word@example.org:443\n": "example.org",
        "example.org:8080/Path?": "example.org:8080/Path",
        "//example.org/../%61%2fb%zz%?q=%7e%c3%a9": "example.org/a%2Fb%zz%?q=~%C3%A9",
        "example.org/go?to=http://other.example": "example.org/go?to=http://other.example",
        "http://[::1]:80/": "[::1]",
        "http:///path": None,
        "": None,
    }
    assert (
        dict(
            collect_sorted_rows(
                create_urls_df(spark, cases).select("url", canonical_url(F.col("url")))
            )
        )
        == cases
    )


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://Éxample.com:80/de/x://y/z": (
            "Éxample.com:80",
            "/de/x://y/z",
            None,
            ALLOW,
        ),
        "https://www.example.com/listed/#a": (
            "www.example.com",
            "/listed/",
            None,
            BLOCK,
        ),
        "https://example.com/listed/more": ("example.com", "/listed/more", None, ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
    }
    blocklist_df = create_urls_df(spark, ["example.com/listed", "a.example.net/en/1?x"])
    classified_df = classify_urls(
        create_documents_df(spark, enumerate(cases), PAGE_SCHEMA), blocklist_df, RULES
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            classified_df, "url", "host", "path", "rule", "verdict"
        )
    } == cases


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(120_000).selectExpr("id", "concat('value ', id) AS value")
    probed_df = BlockedBloomFilter.of(
        values_df.filter("id < 20000").select("value")
    ).probe(values_df, "value", "maybe")
    assert probed_df.filter("maybe AND id < 20000").count() == 20_000
    assert probed_df.filter("maybe AND id >= 20000").count() < 300


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://example.org/{0 if n % 3 == 0 else n}" for n in range(3000)]
    with settings(spark, LARGE_DATA_CONF):
        classified_df = classify_urls(
            create_documents_df(spark, enumerate(urls), PAGE_SCHEMA),
            create_urls_df(spark, urls[:1000]),
            max_filter_bytes=64,
        )
        assert collect_sorted_rows(classified_df, "page_id", "listed") == [
            (n, n < 1000 or n % 3 == 0) for n in range(3000)
        ]


def test_edge_case_rows(spark):
    long_url = "http://example.org/" + "a/" * 100_000
    pages = [
        (None, "http://example.org/x"),
        (1, None),
        (2, ""),
        (3, long_url),
        (3, long_url),
        (4, long_url + "b"),
    ]
    blocklist_df = create_urls_df(
        spark, [None, "", long_url, long_url, "example.org/x"]
    )
    classified_df = classify_urls(
        with_conflicting_columns(create_documents_df(spark, pages, PAGE_SCHEMA)),
        with_conflicting_columns(blocklist_df),
        RULES,
    )
    expected = [
        (None, BLOCK),
        (1, ALLOW),
        (2, ALLOW),
        (3, BLOCK),
        (3, BLOCK),
        (4, ALLOW),
    ]
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == expected
    assert collect_sorted_rows(
        classified_df.filter("page_id = 1"), "host", "path", "rule"
    ) == [("", "", None)]


def test_empty_tables(spark):
    pages_df = create_documents_df(spark, [(1, "http://example.org/")], PAGE_SCHEMA)
    assert collect_sorted_rows(
        classify_urls(pages_df, create_urls_df(spark, [])), "verdict"
    ) == [(ALLOW,)]
    assert classify_urls(pages_df.limit(0), pages_df).count() == 0


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            create_documents_df(spark, [], PAGE_SCHEMA),
            create_urls_df(spark, []),
            [Rule("deny", "net")],
        )
