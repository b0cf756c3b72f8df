"""Tests for URL filtering. All hosts and pages are fictitious."""

import random

import numpy as np
import pytest

from stratalog.llm.queries import URL_RULES
from stratalog.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    host_scores,
    judge_urls,
    derive_seed_hosts,
)
from tests.support import assert_rows_equal, get_physical_plan


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages.selectExpr("*", "1 AS host", "2 AS path", "3 AS verdict", "4 AS fit")


def apply_url_rules(pages):
    return judge_urls(pages, URL_RULES, derive_seed_hosts(pages, URL_RULES))


def test_rule_matching_and_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.org/en/12?x=/y#z",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/://other", "com", "/de/://other", "com/de/", "block"),
        ("http://a.com/DE/\nb", "a.com", "/DE/\nb", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("http://casino-x.com/fr/", "casino-x.com", "/fr/", "com/fr/", "allow"),
        ("http://casino-x.com/en/", "casino-x.com", "/en/", None, "block"),
        ("http://alphabets.com/en/", "alphabets.com", "/en/", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")),
    ]
    result = apply_url_rules(
        make_pages_df(spark, [(None, url, None) for url, *_ in cases])
    )
    assert_rows_equal(
        result.select("host", "path", "rule", "verdict"), [case[1:] for case in cases]
    )
    assert "Python" not in get_physical_plan(result)


def test_extracts_links_between_hosts(spark):
    html = """<a href="/own">.</a><a href="http://a.net/self"><A class=x HREF='HTTPS://B.net/p'><a href=//c.net?q>
        <a rel="external nofollow" href="http://d.net"><img src="http://e.net"><a href="http://b.net">"""
    html += "<a x" * 9000
    links = extract_host_links(
        make_pages_df(spark, [(1, "http://a.net/", html), (2, None, html)])
    )
    assert_rows_equal(links, [("a.net", "b.net"), ("a.net", "c.net")])


def test_distrust_propagates_to_linking_hosts_unless_trust_is_higher(spark):
    links = {
        "good.org": "news.net",
        "news.net": "farm.net",
        "feeder.net": "farm.net",
        "farm.net": "casino.net",
    }
    links |= {"casino.net": "victim.net", "victim.net": "victim.net"}
    pages = make_pages_df(
        spark,
        [
            (1, f"http://{host}/", f'<a href="http://{target}/">')
            for host, target in links.items()
        ],
    )
    blocked = apply_url_rules(pages).where("verdict = 'block'")
    assert_rows_equal(
        blocked.select("host"), [("casino.net",), ("farm.net",), ("feeder.net",)]
    )


def test_scores_match_exact_pagerank_solution(spark, any_size):
    rng = random.Random(1)
    adjacency = np.zeros((40, 40))
    links = {tuple(rng.sample(range(40), 2)) for _ in range(80)} | {
        (n, 0) for n in range(1, 40)
    }
    adjacency[tuple(zip(*links))] = 1
    seeds = spark.createDataFrame(
        [("1", "allow"), ("2", "allow"), ("2", "allow"), ("0", "block")],
        ["host", "verdict"],
    )
    links_df = spark.createDataFrame(
        [tuple(map(str, link)) for link in links], ["source", "target"]
    ).coalesce(2)
    scores = host_scores(
        links_df, seeds, PropagationConfig(damping=0.4, tolerance=0.002)
    ).rows.collect()
    for name, edges, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(
            np.eye(40) - 0.4 * transition_matrix.T, np.bincount(seed_ids, minlength=40)
        )
        assert {int(row.host): row[name] for row in scores} == pytest.approx(
            dict(enumerate(exact)), abs=0.003
        )


@pytest.mark.parametrize("verdict, score", [("block", "distrust"), ("allow", "trust")])
def test_scores_accumulate_at_hub_after_wide_fan_out(spark, verdict, score):
    links = [link for n in range(1000) for link in (("seed", str(n)), (str(n), "hub"))]
    columns = ["source", "target"] if verdict == "allow" else ["target", "source"]
    seeds = spark.createDataFrame([("seed", verdict)], ["host", "verdict"])
    hub = (
        host_scores(spark.createDataFrame(links, columns).coalesce(2), seeds)
        .rows.where("host = 'hub'")
        .collect()
    )
    assert [(row[score], row.verdict) for row in hub] == [
        (pytest.approx(0.85**2), verdict)
    ]


def test_empty_input(spark):
    assert apply_url_rules(make_pages_df(spark, [])).collect() == []
