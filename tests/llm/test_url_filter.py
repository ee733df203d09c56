"""Tests for URL rule matching, and for host reputation against a NumPy reference. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tabflow.llm.queries import URL_RULES
from tabflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    UrlRule,
    filter_urls,
    extract_host_links,
    compute_host_reputation,
)
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, verdict string, weight double"
NO_PROPAGATION = PropagationSettings(steps=0, threshold=1.0)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/1#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "x://net/?to=http://a.org/fr/": ("net", "/", "net/", BLOCK),
        "https://example.net?/en/": ("example.net", "", None, ALLOW),
        "https://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", ALLOW),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, rows[0], (None, None, "")])
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule")
    actual = collect_sorted_rows(
        filter_urls(pages_df, URL_RULES, propagation=NO_PROPAGATION).drop(
            "trust", "distrust"
        )
    )
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert actual == [expected[0], *expected, (None, "", "", None, ALLOW)]


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert (
        filter_urls(
            make_df(spark, PAGES_SCHEMA, [(1, "x://a.test/ab", "")]),
            rules,
            None,
            NO_PROPAGATION,
        )
        .first()
        .verdict
        == BLOCK
    )
    assert filter_urls(make_df(spark, PAGES_SCHEMA, []), []).count() == 0


def test_extracts_links_from_entire_page(spark):
    html = (
        "<a href='/local'>"
        + "filler " * 200_000
        + '<A class="x" HREF = "HTTPS://B.test/p"><a href=//c.test>'
    )
    html += '<a data-href="http://no.test"><img src="http://no.test"><a href="http://www.a.test/self">'
    pages_df = make_df(
        spark,
        "host string, html string",
        [("www.a.test", html), ("10.0.0.1", None), ("", html)],
    )
    outbound_links = [("www.a.test", "b.test"), ("www.a.test", "c.test")]
    assert (
        collect_sorted_rows(extract_host_links(pages_df, link_subdomains=False))
        == outbound_links
    )
    assert collect_sorted_rows(extract_host_links(pages_df)) == [
        ("a.test", "www.a.test"),
        ("www.a.test", "a.test"),
        *outbound_links,
    ]


def test_reputation_matches_personalised_pagerank_on_forward_and_reversed_links(spark):
    rng, num_hosts, steps = random.Random(2), 25, 6
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)} | {
        (source, 0) for source in range(1, 12)
    }
    seeds = [(3, ALLOW, 1.0), (4, ALLOW, 0.5), (0, BLOCK, 1.0)]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    reputation_rows = compute_host_reputation(
        make_df(
            spark,
            "source string, target string",
            [(str(source), str(target)) for source, target in links],
        ),
        make_df(spark, SEEDS_SCHEMA, [(str(host), *rest) for host, *rest in seeds]),
        PropagationSettings(steps=steps, tolerance=0),
    ).collect()
    for column, seed_verdict, matrix, excluded_host in (
        ("trust", ALLOW, adjacency, 0),
        ("distrust", BLOCK, adjacency.T, 3),
    ):
        seed_weights = np.bincount(
            *zip(
                *(
                    (host, weight)
                    for host, verdict, weight in seeds
                    if verdict == seed_verdict
                )
            ),
            num_hosts,
        )
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        transition[:, excluded_host] = 0
        expected = 0.15 * sum(
            seed_weights @ np.linalg.matrix_power(transition, power)
            for power in range(steps + 1)
        )
        scores = {int(row.host): row[column] for row in reputation_rows}
        assert [scores.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected
        )


def test_host_linking_to_blocked_hosts_is_blocked_unless_trusted(spark):
    link_targets = {
        "spam": "victim",
        "farm": "spam",
        "portal": "news",
        "news": "scam",
        "victim": "",
        "scam": "",
    }
    rows = [
        (0, f"http://{host}.test/", target and f'<a href="http://{target}.test/">')
        for host, target in link_targets.items()
    ]
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "portal.test")]
    seeds_df = make_df(spark, SEEDS_SCHEMA, [("SCAM.test", BLOCK, 1.0)])
    verdicts_df = filter_urls(make_df(spark, PAGES_SCHEMA, rows), rules, seeds_df)
    assert collect_sorted_rows(verdicts_df.filter("verdict = 'block'"), "host") == [
        ("farm.test",),
        ("scam.test",),
        ("spam.test",),
    ]
