"""Test site rules against SQL and mined rules against brute-force counts. URLs are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from string import ascii_lowercase

import pytest

from outlay.llm import queries
from outlay.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    label_by_seed_words,
    mine_rules,
)
from tests.llm.corpus import WORDS, query_duckdb, make_pages_df, make_df
from tests.support import assert_same_rows, values

MINING_CONFIG = RuleMiningConfig(min_support=0.02, min_confidence=0.8)


def make_labelled_urls():
    """Yield labelled URLs where ``free`` and ``prize`` strongly predict blocking only together."""
    rng = random.Random(0)
    for n in range(400):
        site = rng.choice(["free", "news", "shop", "scam"])
        page = rng.choice(["prize", "a", "b"])
        blocked = site == "scam" or (site, page) == ("free", "prize")
        tokens = (f"host:{site}", "host:test", "path:0", f"path:{page}")
        yield f"http://{site}.test/{page}/{n}", blocked != (rng.random() < 0.03), tokens


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, blocked) for url, blocked, _ in make_labelled_urls()]
    dirty_rows = [*rows, *rows[:50], (None, True), ("http://unjudged.test", None)]
    return mine_rules(
        make_df(spark, dirty_rows, "url string, blocked boolean"), MINING_CONFIG
    )


def test_query_applies_longest_matching_site_rule(spark, sample):
    expected = query_duckdb(sample, "pages", queries.LONGEST_SITE_RULE_SQL)
    rows = values(queries.url_verdicts(spark, sample))
    assert_same_rows([(*row[:4], row[3] and row[4]) for row in rows], expected)
    assert all(row[4] == ("block" if row[5] else "allow") for row in rows if not row[3])


def expected_minimal_rules(labelled_urls, least, confidence, longest):
    match_counts = Counter()
    blocked_counts = Counter()
    for _, is_blocked, tokens in labelled_urls:
        for size in range(1, longest + 1):
            match_counts.update(combinations(tokens, size))
            blocked_counts.update(combinations(tokens, size) if is_blocked else [])
    strong_rules = [
        rule
        for rule, n in blocked_counts.items()
        if n >= least and n / match_counts[rule] >= confidence
    ]
    return [
        (list(rule), blocked_counts[rule], blocked_counts[rule] / match_counts[rule])
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]


def test_mines_minimal_rules_meeting_support_and_confidence(mined):
    expected = expected_minimal_rules(
        make_labelled_urls(), least=8, confidence=0.8, longest=4
    )
    assert sorted(rule for rule, *_ in expected) == [
        ["host:free", "path:prize"],
        ["host:scam"],
    ]
    assert_same_rows(mined.drop("anchor"), expected)


def make_variable_length_urls():
    """Yield URLs with 1 to 16 path letters, usually blocked if they include a and b, or c, d and e."""
    rng = random.Random(1)
    for n in range(300):
        letters = sorted(rng.sample(ascii_lowercase, rng.randint(1, 16)))
        blocked = set("ab") <= set(letters) or set("cde") <= set(letters)
        tokens = ("host:test", "path:0", *(f"path:{letter}" for letter in letters))
        yield f"http://test/{'/'.join(letters)}/{n}", blocked != (
            rng.random() < 0.03
        ), tokens


@pytest.mark.parametrize("basket_tokens", [2, 10])
def test_mines_all_rules_when_urls_exceed_fp_growth_basket_limit(spark, basket_tokens):
    expected = expected_minimal_rules(
        make_variable_length_urls(), least=6, confidence=0.8, longest=3
    )
    assert ["path:c", "path:d", "path:e"] in [rule for rule, *_ in expected]
    rows = [(url, blocked) for url, blocked, _ in make_variable_length_urls()]
    labelled_df = make_df(spark, rows, "url string, blocked boolean")
    rules_df = mine_rules(
        labelled_df, replace(MINING_CONFIG, basket_tokens=basket_tokens)
    )
    assert_same_rows(rules_df.drop("anchor"), expected)


def test_classifies_edge_case_urls(spark, mined, at_any_size):
    long_path = "/x" * 50_000 + "/PRIZE"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "scam.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://NET/?x": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.Example.NET/en/A#b": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net:80/\n": ("example.net:80", "/\n", None, "allow"),
        "http://a.org?b=://c.net/": ("a.org", "", None, "allow"),
        "http://scam.org/fr/": ("scam.org", "/fr/", "org/fr/", "allow"),
        "http://scam.org/de/": ("scam.org", "/de/", None, "block"),
        "http://free.org/a": ("free.org", "/a", None, "allow"),
        "http://prize.org/free": ("prize.org", "/free", None, "allow"),
        f"http://free.org{long_path}": ("free.org", long_path, None, "block"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (None, 1, 1)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), spark.sql(queries.SITE_RULES_SQL), mined
    )
    expected = [(page_id, *cases[url]) for page_id, url, _ in rows]
    assert_same_rows(classified_df.drop("mined_rule", "confidence"), expected)


def test_many_frequent_tokens_do_not_cause_combinatorial_explosion(spark):
    shared_path = "/".join(WORDS[:60])
    rows = [
        (n, f"http://{'casino' if n < 5 else 'shop'}.test/{shared_path}/{n}", "")
        for n in range(20)
    ]
    rules_df = mine_rules(
        label_by_seed_words(make_pages_df(spark, rows)),
        RuleMiningConfig(basket_tokens=4),
    )
    assert values(rules_df, "tokens", "support") == [(["host:casino"], 5)]


def test_empty_input_returns_no_rules_or_rows(spark):
    rules_df = mine_rules(label_by_seed_words(make_pages_df(spark, [])))
    assert rules_df.isEmpty()
    assert classify_urls(
        make_pages_df(spark, []), spark.sql(queries.SITE_RULES_SQL).limit(0), rules_df
    ).isEmpty()
