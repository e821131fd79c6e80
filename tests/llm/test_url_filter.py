"""Tests for the range join of URLs to rules, checked against brute-force rule matching."""

import random
import re
from collections import Counter

from hazecast.llm.queries import URL_RULES
from hazecast.llm.url_filter import apply_url_rules
from hazecast.session import create_local_df
from tests.llm.corpora import with_clashing_columns


def run_url_filter(spark, pages: list[tuple], rules: list[tuple], **options) -> dict:
    input_dfs = (
        create_local_df(spark, pages, "page_id long, url string"),
        create_local_df(spark, rules, "host string, path string, verdict string"),
    )
    results = apply_url_rules(
        *map(with_clashing_columns, input_dfs), **options
    ).collect()
    assert Counter(row.page_id for row in results) == Counter(
        page_id for page_id, _ in pages
    )
    assert len(set(results)) == len(set(pages))
    return {row.page_id: row[1:] for row in results}


def test_returns_expected_host_path_and_verdict_for_known_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = {
        "https://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "a://É.example.com/de/\nb://org/fr/": (
            "É.example.com",
            "/de/\nb://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    ids = [None, *range(1, len(cases))]
    assert run_url_filter(spark, list(zip(ids, cases)) * 2, URL_RULES) == dict(
        zip(ids, cases.values())
    )


def test_nested_rules_and_skewed_host_match_brute_force(spark):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_length)))

    rules = [
        (
            random_host(),
            rng.choice(["", random_path(3)]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    urls = [f"http://{random_host()}{random_path(5)}" for _ in range(1500)] + [
        "http://a.a/ab"
    ] * 1000

    def brute_force_match(url: str) -> tuple:
        url_host, url_path = re.fullmatch(r"http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for rule_host, prefix, verdict in rules
            if f".{url_host}".endswith(f".{rule_host}") and url_path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return url_host, url_path, rule, verdict

    invalid_rules = [
        (None, "/", "allow"),
        ("a", "/abababab", None),
        ("", "", "allow"),
        ("a", "/ab", "maybe"),
    ]
    actual = run_url_filter(
        spark, list(enumerate(urls)), rules + invalid_rules, default="block"
    )
    assert actual == dict(enumerate(map(brute_force_match, urls)))


def test_empty_rules_return_default_verdict(spark):
    assert run_url_filter(spark, [(1, "http://a.b/c")], []) == {
        1: ("a.b", "/c", None, "allow")
    }
