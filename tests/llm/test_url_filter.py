"""Tests for the URL filter's hash-prefix join against brute-force rule matching."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import simulate_large_data, assert_matches_sql, assert_same_rows
from threshmill.llm import queries, queries_sql
from threshmill.llm.url_filter import apply_url_rules, create_rules_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a#b",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://planet/",
    "http://.net/",
    "http://É.org/fr/\nnext line",
    "a?b://example.com/de/://org/fr/",
    f"http://{'a.' * 20_000}example.com/de/{'x/' * 20_000}",
]


def brute_force_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def run_url_filter(spark, urls: list, rules: list[tuple], **options):
    pages_df = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    pages_df = with_conflicting_columns(pages_df.withColumn("verdict", pages_df.url))
    result_df = apply_url_rules(pages_df, create_rules_df(spark, rules), **options)
    assert result_df.columns == [
        "url",
        *CONFLICTING_COLUMN_NAMES,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    return result_df.drop(*CONFLICTING_COLUMN_NAMES)


def test_sample_pages_match_sql_without_python_workers(spark, sample):
    def check_verdicts():
        assert_matches_sql(
            queries.url_verdicts(spark, sample), sample, queries_sql.URL_VERDICTS
        )

    assert not uses_python_worker(spark, check_verdicts)


@pytest.mark.parametrize(
    ("urls", "n_rules"), [(EDGE_CASE_URLS * 2, 4), (EDGE_CASE_URLS, 0), ([], 4)]
)
def test_edge_case_urls_and_empty_tables(spark, urls, n_rules):
    rules = queries.URL_RULES[:n_rules]
    assert_same_rows(
        run_url_filter(spark, urls, rules),
        [brute_force_verdict(url, rules) for url in urls],
    )


def test_hash_prefix_collisions_rule_ties_and_skewed_host(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_length))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(80)
    ]
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(600)] + [
        "http://a.b/x"
    ] * 300
    with simulate_large_data(spark, rows_per_task=50):
        result_df = run_url_filter(spark, urls, rules, prefix_bytes=1)
        assert_same_rows(result_df, [brute_force_verdict(url, rules) for url in urls])


def test_incomplete_rules_and_custom_default_verdict(spark):
    rules = [
        ("allow", "A.org", None),
        ("allow", None, "/"),
        (None, "org", "/"),
        ("?", "org", "/"),
    ]
    result_df = run_url_filter(
        spark, ["x://a.org", "x://b.org/"], rules, default="block"
    )
    assert_same_rows(
        result_df.select("rule", "verdict"), [("a.org", "allow"), (None, "block")]
    )


def test_url_canonicalization_prevents_rule_bypass(spark):
    obfuscated_urls = [
        "http://some:one@org@EXAMPLE.com:8080/de/",
        "http://.example..com./de//",
        "http://%45xample.com/%64e/.",
        "http://example.com/../en/x/.././../de/",
        "http://example.com/de/x//..",
        "http://example.com\\de\\",
    ]
    expected = [
        (url, "example.com", "/de/", "example.com/de/", "block")
        for url in obfuscated_urls
    ]
    expected += [
        (
            "http://example.com/de/../a+b%20%/..c",
            "example.com",
            "/a+b %/..c",
            None,
            "allow",
        ),
        ("http://example.net?x=/en/", "example.net", "/", "net/", "block"),
        ("http://[::1]:80/%ff", "[::1]", "/�", None, "allow"),
        (None, "", "/", None, "allow"),
    ]

    def check_verdicts():
        urls = [url for url, *_ in expected]
        assert_same_rows(
            run_url_filter(spark, urls, queries.URL_RULES, canonical=True), expected
        )

    assert not uses_python_worker(spark, check_verdicts)
