"""Tests for URL rule matching on synthetic URLs."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from curbline.llm import urls
from curbline.llm.queries import URL_RULES
from curbline.operators.frames import create_small_df
from tests.builders import rows
from tests.comparison import assert_same_rows

parametrize_index_storage = pytest.mark.parametrize(
    "max_bytes", [urls.MAX_INDEX_BYTES, -1], ids=["file", "table"]
)


def build_rule_index(spark, rules, **options):
    rules_df = create_small_df(spark, rules, "host string, path string, verdict string")
    return urls.RuleIndex.build(rules_df, **options)


@parametrize_index_storage
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    long_host = "a." * 50_000 + "org"
    invalid_url_result = ("", "", None, "allow")
    expected = {
        "http://Example.ORG/es/x?q": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://m.example.org/en/12#a": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/de/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://www.spam.net": ("www.spam.net", "", "spam.net", "block"),
        "x://a.net/é/": ("a.net", "/é/", "a.net/", "allow"),
        f"x://{long_host}/": (long_host, "/", "org/", "allow"),
        **dict.fromkeys(["example.org/es/", "", None], invalid_url_result),
    }
    extra_rules = [
        ("SPAM.net", None, "block"),
        ("spam.net", "", "allow"),
        (None, "/", "block"),
    ]
    tied_rules = [("net", "/é/", "block"), ("a.net", "/", "allow")]
    pages_df = create_small_df(spark, [[url] for url in expected] * 2, "url string")
    name_collision_df = pages_df.withColumns(
        {"rule": lit(1), "host": lit(2), "address": lit(3)}
    )
    index = build_rule_index(
        spark, [*URL_RULES, *extra_rules, *tied_rules], max_bytes=max_bytes
    )
    classified_df = urls.classify_urls(name_collision_df, index)
    actual = rows(classified_df, "url", "host", "path", "rule", "verdict", "address")
    assert_same_rows(
        actual, [(url, *result, 3) for url, result in expected.items()] * 2
    )


def test_hash_collisions_are_resolved_by_rule_text():
    rules = pa.table(
        {"digest": [7, 7, 9], "rule": ["a/", "b/", "c/"], "blocks": [True] * 3}
    )
    matches = urls.find_longest_match(
        rules, pa.array([["b/"], ["z/"], []]), pa.array([[7], [7], []])
    )
    assert matches.field("rule").to_pylist() == ["b/", None, None]


@parametrize_index_storage
def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(
    spark, max_bytes
):
    pages_df = create_small_df(spark, [["http://a.org/"]], "url string")
    index = build_rule_index(spark, [], max_bytes=max_bytes)
    assert rows(urls.classify_urls(pages_df, index, urls.BLOCK), "rule", "verdict") == [
        (None, "block")
    ]
    assert not urls.classify_urls(pages_df.limit(0), index).collect()


def test_index_over_size_limit_is_not_distributed_to_executors(spark):
    assert build_rule_index(spark, URL_RULES, max_bytes=10).file_name is None
    assert build_rule_index(spark, URL_RULES).file_name is not None
