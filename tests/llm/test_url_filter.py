"""Tests for URL filtering against hand-computed cases and a brute-force scan of all rules."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm.reports import URL_RULES
from shoplens.llm.url_filter import apply_url_rules, create_url_rules
from tests.comparing import collect_multiset, final_plan, collect_rows

RULES_SCHEMA = "verdict string, host string, path string"
INVALID_RULES = [
    ("allow", None, "/"),
    (None, "ab", "/"),
    ("allow", "a", "b/"),
    ("x", "ab", ""),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, frame):
    expected = [
        (
            "https://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É..com/fr/a://b", "É..com", "/fr/a://b", "com/fr/", "allow"),
        ("http://x.com/de", "x.com", "/de", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame("url string", [row[:1] for row in expected])
    assert collect_multiset(
        apply_url_rules(pages_df, create_url_rules(spark, URL_RULES))
    ) == Counter(expected)


def test_tie_breaking_prefers_longer_host_then_block_rule(frame):
    rules = [
        ("allow", "a.b", "/"),
        ("block", "b", "/xy"),
        ("allow", "C", None),
        ("block", "c", ""),
    ]
    verdicts_df = apply_url_rules(
        frame("url string", [("x://a.b/xy",), ("x://c",)]), frame(RULES_SCHEMA, rules)
    )
    assert set(collect_rows(verdicts_df.select("rule", "verdict"))) == {
        ("a.b/", "allow"),
        ("c", "block"),
    }


@pytest.mark.parametrize("rules", [[], INVALID_RULES])
def test_falls_back_to_default_without_valid_rules(spark, frame, rules):
    verdicts_df = apply_url_rules(
        frame("url string", [("x://ab/",)]),
        create_url_rules(spark, rules),
        default="block",
    )
    assert collect_rows(verdicts_df.select("rule", "verdict")) == [(None, "block")]


def test_very_long_url_is_matched_without_truncation(spark, frame):
    host = "a." * 50_000 + "com"
    path = "/de/" + "x/" * 100_000
    verdicts_df = apply_url_rules(
        frame("url string", [(f"x://{host}{path}",)]),
        create_url_rules(spark, URL_RULES),
    )
    assert collect_rows(verdicts_df.drop("url")) == [(host, path, "com/de/", "block")]


def test_hash_prefix_collisions_do_not_affect_verdicts(frame, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    urls = [generate_host_and_path(5) for _ in range(600)]
    expected = Counter()
    for host, path in urls:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected[host, path, rule, verdict] += 1
    pages_df = frame("url string", [(f"x://{host}{path}",) for host, path in urls])
    verdicts_df = apply_url_rules(pages_df, frame(RULES_SCHEMA, rules), prefix_bytes=1)
    assert collect_multiset(verdicts_df.drop("url")) == expected
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|NestedLoop", final_plan(verdicts_df)
    )
