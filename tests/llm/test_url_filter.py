"""Tests for URL rule matching, rule precedence and correctness under hash prefix collisions.

All URLs in these tests are synthetic.
"""

import random

import pytest

from changeflow.llm.url_filter import apply_url_rules, remove_blocked
from tests.builders import table
from tests.comparison import to_multiset, to_tuples
from tests.llm.builders import with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def make_pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = table(
        spark, [("org", "/", "allow"), ("Site.org", "/en/1", "block")], RULE_SCHEMA
    )
    expected = {
        "HTTP://A.SITE.org/en/12?q=/#x": (
            "a.site.org",
            "/en/12",
            "site.org/en/1",
            "block",
        ),
        "x://notsite.org/en/1": ("notsite.org", "/en/1", "org/", "allow"),
        "x://site.org/EN/1": ("site.org", "/EN/1", "org/", "allow"),
        "x://site.org?/en/1": ("site.org", "", None, "allow"),
        "x://site.org:80/en/1": ("site.org:80", "/en/1", None, "allow"),
        "x://\xc9.net/a\nb://site.org/en/1": (
            "\xc9.net",
            "/a\nb://site.org/en/1",
            None,
            "allow",
        ),
        "site.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"://{'a.' * 9000}org{'/b' * 9000}": (
            "a." * 9000 + "org",
            "/b" * 9000,
            "org/",
            "allow",
        ),
    }
    pages = with_conflicting_columns(
        make_pages(spark, expected), "host", "prefix", "verdict"
    )
    actual = sorted(to_tuples(apply_url_rules(pages.union(pages), rules.union(rules))))
    assert actual[::2] == actual[1::2]
    assert [row[1:] for row in actual[::2]] == list(expected.values())


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_reference(spark, configure, prefix_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)

    def random_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path(5) for _ in range(300)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(max(matching_rules, default=("block", None))[-2:])

    pages = make_pages(spark, [f"https://{host}{path}" for host, path in url_parts])
    result_df = apply_url_rules(
        pages, table(spark, rules, RULE_SCHEMA), "block", prefix_bytes
    )
    assert to_tuples(result_df.orderBy("page_id").select("verdict", "rule")) == expected


def test_remove_blocked_preserves_columns_and_ignores_invalid_rules(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
        ("b", "c/", "block"),
    ]
    pages = with_conflicting_columns(
        make_pages(spark, ["x://a", "x://b/", "x://bc/", None]), "verdict"
    )
    allowed_df = remove_blocked(
        pages, table(spark, [("a", None, "block"), *invalid_rules], RULE_SCHEMA)
    )
    assert to_multiset(allowed_df) == to_multiset(pages.where("page_id > 0"))


def test_handles_empty_rule_and_page_tables(spark):
    result_df = apply_url_rules(
        make_pages(spark, ["x://a/b"]), table(spark, [], RULE_SCHEMA)
    )
    assert to_tuples(result_df) == [(0, "a", "/b", None, "allow")]
    assert apply_url_rules(
        make_pages(spark, []), table(spark, [("a", "/", "block")], RULE_SCHEMA)
    ).isEmpty()
