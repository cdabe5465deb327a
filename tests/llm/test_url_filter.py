"""Tests for URL filtering. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest

from kinscore.llm.queries import URL_RULES
from kinscore.llm.url_filter import (
    RULE_SCHEMA,
    compile_rules,
    index_rules,
    apply_url_rules,
)
from kinscore.operators import joins
from kinscore.sources.parameters import parameter_frame
from tests.llm.corpora import make_frame, sort_rows
from tests.support import collect_sorted_rows


def run_url_filter(spark, pages, rules, **options):
    pages_df = make_frame(spark, pages, "page_id long, url string")
    return collect_sorted_rows(
        apply_url_rules(pages_df, parameter_frame(spark, rules, RULE_SCHEMA), **options)
    )


def test_parses_and_classifies_edge_case_urls(spark):
    cases = [
        (
            1,
            "https://WWW.Example.COM/en/a?x=/es/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?/en/", "example.com", "", None, "allow"),
        (6, "http://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
        (7, "a://net/fr/\nb://c", "net", "/fr/\nb://c", "net/fr/", "block"),
        (8, "http://Ä.example.net:80/es/", "Ä.example.net:80", "/es/", None, "allow"),
        (9, "example.com/en/", "", "", None, "allow"),
        (9, "example.com/en/", "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (
            11,
            f"x://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        (None, None, "", "", None, "allow"),
    ]
    assert run_url_filter(spark, [case[:2] for case in cases], URL_RULES) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_indexed_rule_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path(labels):
        host = ".".join(rng.choices(labels, k=rng.randint(1, 3)))
        return host, "".join(
            f"/{label}" for label in rng.choices(labels, k=rng.randint(0, 2))
        )

    names = ["ad", "ads", "bad", "x-y", "c+d", "shop", "news", "wiki"]
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path([*names, "a*", "*d"]))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(names) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if fnmatchcase(f".{host}", f"*.{suffix}")
            and fnmatchcase(path, f"{prefix}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert run_url_filter(spark, pages, rules, default="block") == expected


def test_indexes_rules_by_least_frequent_complete_token(spark):
    rules = [
        ("block", "shop.example.com", "/en/rare"),
        ("block", "example.com", "/fr/"),
        ("block", None, None),
    ]
    tokens = [
        (token,)
        for token in ["com"] * 4 + ["example", "en"] * 3 + ["shop"] * 2 + ["fr"]
    ]
    index_df = index_rules(
        compile_rules(parameter_frame(spark, rules, RULE_SCHEMA)),
        parameter_frame(spark, tokens, "token string"),
    )
    expected = [
        ("*", ""),
        ("example.com/fr/", "fr"),
        ("shop.example.com/en/rare", "shop"),
    ]
    assert collect_sorted_rows(index_df, "rule", "token") == expected


def test_accepts_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, [(1, "a://b/c")], []) == [
        (1, "b", "/c", None, "allow")
    ]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [(None, "com", "/")])
