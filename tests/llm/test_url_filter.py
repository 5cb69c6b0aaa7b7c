"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelkin.llm.queries import URL_RULES
from reelkin.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MiningSettings,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import collect_row_counts

LABELLED_SCHEMA = "url string, blocked boolean, tokens string"
PAGES_SCHEMA = "page_id long, url string, host string, verdict string"


def generate_labelled_urls(seed: int, n: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. A URL is blocked if it contains "casino", or both "free" and "pills"."""
    rng, labelled_urls = random.Random(seed), []
    for index in range(n):
        first, second = rng.sample(["casino", "free", "news", "shop", "wiki"], 2)
        section = rng.choice(["pills", "books", "maps"])
        url = f"https://{first}-{second}.example/{section}/{seed}x{index}"
        labelled_urls.append(
            (url, "casino" in url or "free" in url and section == "pills")
        )
    return labelled_urls


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("x://org/ES/\nmore", "org", "/ES/\nmore", "org/", ALLOW),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, ALLOW),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, ALLOW),
        ("a.com/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_local_df(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES_SCHEMA
    )
    empty_rules_df = mine_rules(create_local_df(spark, [], LABELLED_SCHEMA))
    classified_df = classify_urls(pages_df, URL_RULES, empty_rules_df)
    assert collect_row_counts(classified_df, *classified_df.columns[:5]) == Counter(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )
    assert classify_urls(pages_df.limit(0), URL_RULES, empty_rules_df).isEmpty()


@pytest.mark.parametrize("basket_tokens", [10, 3, 0])
def test_mined_rules_match_brute_force_minimal_rules(spark, basket_tokens):
    labelled_df = create_local_df(
        spark,
        [
            *generate_labelled_urls(0, 400),
            *generate_labelled_urls(0, 9),
            (None, True),
            ("http://a/", None),
        ],
        LABELLED_SCHEMA,
    )
    total_counts = Counter()
    blocked_counts = Counter()
    valid_df = labelled_df.dropna(subset=["url", "blocked"]).distinct()
    for row in valid_df.select(tokenize_url(F.col("url")), "blocked").collect():
        itemsets = [
            itemset
            for size in range(1, 6)
            for itemset in combinations(sorted(row[0]), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if row.blocked else [])
    qualifying = {
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 5 and n / total_counts[itemset] >= 0.6
    }
    minimal = {
        itemset
        for itemset in qualifying
        if not any(set(other) < set(itemset) for other in qualifying)
    }
    mined_rules = mine_rules(
        labelled_df, MiningSettings(min_confidence=0.6, basket_tokens=basket_tokens)
    ).collect()
    assert len(minimal) > 2
    assert {tuple(r.needed): (r.support, r.confidence) for r in mined_rules} == {
        itemset: (
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    }


def test_mined_rules_classify_held_out_urls_unless_overridden_by_listed_rule(spark):
    held_out = generate_labelled_urls(1, 200)
    pages_df = create_local_df(
        spark, [(index, url) for index, (url, _) in enumerate(held_out)], PAGES_SCHEMA
    )
    mined_rules_df = mine_rules(
        create_local_df(spark, generate_labelled_urls(0, 400), LABELLED_SCHEMA)
    )
    classified = sorted(
        classify_urls(
            pages_df, [ListedRule(ALLOW, "casino-news.example", "/")], mined_rules_df
        ).collect()
    )
    assert [row.verdict == BLOCK for row in classified] == [
        blocked and "//casino-news" not in url for url, blocked in held_out
    ]
    assert {row.mined_rule for row in classified} == {
        None,
        "host:casino",
        "host:free path:pills",
    }


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"step{n}" for n in range(60))
    labelled_df = create_local_df(
        spark,
        [(f"http://a.example/{path}/{n}", True) for n in range(30)],
        LABELLED_SCHEMA,
    )
    pages_df = create_local_df(
        spark,
        [(1, f"http://b.test/{'filler/' * 5000}{path}"), (2, "http://b.test/")],
        PAGES_SCHEMA,
    )
    assert [
        row.verdict
        for row in sorted(
            classify_urls(pages_df, [], mine_rules(labelled_df)).collect()
        )
    ] == [BLOCK, ALLOW]


def test_rule_is_mined_despite_many_higher_confidence_tokens(spark):
    path = "/".join(f"step{n}" for n in range(40))
    url_specs = [
        (f"free/pills/{path}", True, 10),
        (f"free/{path}", False, 3),
        (f"pills/{path}", False, 3),
    ]
    url_specs += [("free", False, 40), ("pills", False, 40)]
    urls = [
        (f"http://a.example/{prefix}/{len(prefix)}x{n}", blocked)
        for prefix, blocked, count in url_specs
        for n in range(count)
    ]
    mined_rules = mine_rules(create_local_df(spark, urls, LABELLED_SCHEMA)).collect()
    assert [(rule.needed, rule.support, rule.confidence) for rule in mined_rules] == [
        (["path:free", "path:pills"], 10, 1)
    ]
