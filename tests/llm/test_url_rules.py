"""Test sort-and-sweep URL rule matching against brute force. Hosts and rules are synthetic."""

from __future__ import annotations

import random
import re

from hustings.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from hustings.llm.url_rules import apply_url_rules
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import physical_plan, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_match(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return max(matches, default=("block", None))[:-3:-1]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        url_verdicts(spark, corpus_dir), run_sql(corpus_dir, URL_VERDICTS_SQL)
    )


def test_nested_rules_apply_across_range_partitions_with_skewed_urls(spark):
    rng = random.Random(0)

    def generate_host_and_path(min_labels):
        labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(min_labels, 3))
        return ".".join(labels), "/" + "".join(
            rng.choices("/x😀\U0010ffff", k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(1), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    rules += [("", "/x/", "allow"), ("a", "", "allow")]
    urls = [
        (
            "http://a.a/x"
            if n % 3 == 0
            else "http://{}{}".format(*generate_host_and_path(0))
        )
        for n in range(3000)
    ]
    verdicts_df = apply_url_rules(
        spark.createDataFrame(enumerate(urls), PAGES_SCHEMA),
        spark.createDataFrame(rules, RULES_SCHEMA),
        "block",
    )
    actual = {row.page_id: (row.rule, row.verdict) for row in verdicts_df.collect()}
    assert actual == {n: brute_force_match(url, rules) for n, url in enumerate(urls)}
    assert "Join" not in physical_plan(verdicts_df)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "x://EXAMPLE.com/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://example.com?y://a.net/es/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        f"x://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
    }
    pages = with_clashing_columns(
        spark.createDataFrame([(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    invalid_rules = [
        ("com", "/en", None),
        ("com/", "en", "block"),
        ("com", "/en/a?", "block"),
    ]
    rules = spark.createDataFrame(
        [*URL_RULES, *URL_RULES, *invalid_rules], RULES_SCHEMA
    )
    actual = apply_url_rules(pages, rules).collect()
    assert len(actual) == len(cases) and {row.url: row[2:] for row in actual} == cases
    assert apply_url_rules(pages, rules.limit(0)).filter("rule IS NULL").count() == len(
        cases
    )
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
