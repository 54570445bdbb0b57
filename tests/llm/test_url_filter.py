"""All hosts and pages in this module are synthetic test data."""

import random

import numpy as np

from tasteweave.llm import queries, queries_sql
from tasteweave.llm.link_graph import (
    PropagationSettings,
    extract_host_links,
    compute_host_reputation,
)
from tasteweave.llm.tables import SCHEMAS
from tasteweave.llm.url_filter import apply_rules, filter_urls, create_rule_table
from tests.llm.support import assert_native, query_duckdb_rows, with_clashing_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = SCHEMAS["pages"]


def test_query_matches_sql_for_rule_based_verdicts(corpus):
    result = queries.url_verdicts(*corpus)
    assert_native(result)
    rows = result.collect()
    assert {row.verdict for row in rows} <= {"allow", "block"}
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_rows_equal(
        rule_verdicts, query_duckdb_rows(corpus[1], queries_sql.URL_RULE_VERDICTS)
    )


def test_host_links_exclude_duplicate_nofollow_and_same_host_links(spark):
    html = """<A class=x HREF = 'HTTP://B.test/1'> <a href="https://b.test?2"> <a href=//c.test> <a href="/own">
        <a href="http://a.test/"> <a href="http://d.test" rel="nofollow"> <img src="http://e.test"> http://f.test"""
    pages = make_df(
        spark,
        [(1, "http://A.test/", html), (2, None, html), (3, "http://g.test", None)],
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_host_links(pages), [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_scores_match_linear_solve_on_hubs_cycles_and_long_chain(cramped):
    rng, n = random.Random(3), 125
    links = {(rng.randrange(90), rng.randrange(90)) for _ in range(150)} | {
        (i + 1, i) for i in range(90, n - 1)
    }
    links |= {link for node in range(1, 60) for link in ((0, node), (node + 20, 5))}
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*links))] = 1

    def solve_scores(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n) - transition.T, 0.15 * np.isin(range(n), seeds)
        ).round(14)

    def make_hosts_df(*host_ids: int):
        return make_df(
            cramped, [(str(host_id),) for host_id in host_ids], "host string"
        )

    links_df = make_df(
        cramped,
        [(str(a), str(b)) for a, b in links] * 2,
        "source string, target string",
    )
    result = compute_host_reputation(
        links_df, make_hosts_df(0, 0, 70), make_hosts_df(5, 90)
    )
    scores = enumerate(
        zip(
            solve_scores(adjacency, [0, 70]).tolist(),
            solve_scores(adjacency.T, [5, 90]).tolist(),
        )
    )
    expected = [
        (str(host), trust, distrust, distrust > max(trust, 1e-3))
        for host, (trust, distrust) in scores
        if trust or distrust
    ]
    assert sum(blocked for host, *_, blocked in expected if int(host) > 90) == 30
    assert_rows_equal(result, expected, tolerance=PropagationSettings().tolerance)


def test_distrust_propagates_backward_trust_forward_and_rules_take_precedence(spark):
    links = {
        "casino": ["victim"],
        "farm": ["casino"],
        "feeder": ["farm"],
        "good": ["news"],
        "news": ["casino"],
    }
    links |= {"victim": [], "alone": []}
    pages = [
        (
            None,
            f"http://{host}.test/",
            "".join(f"<a href=//{dst}.test>" for dst in links[host]),
        )
        for host in links
    ]
    pages += [(None, "http://casino.test/help/1", None)]
    rules = create_rule_table(
        spark, [("allow", "GOOD.test", "/"), ("allow", "casino.test", "/help/")]
    )
    verdicts = filter_urls(
        with_clashing_columns(make_df(spark, pages, PAGES_SCHEMA)), rules
    ).collect()
    assert len(verdicts) == len(pages)
    blocked = {row.host + row.path for row in verdicts if row.verdict == "block"}
    assert blocked == {"casino.test/", "farm.test/", "feeder.test/"}


def test_rule_tie_breaking_and_empty_rule_table(spark):
    pages = make_df(
        spark, [(1, "http://a.b/xy", None), (2, "http://c/", None)], PAGES_SCHEMA
    )
    rules = [
        ("block", "b", "/xy"),
        ("allow", "a.b", "/"),
        ("allow", "c", "/"),
        ("block", "c", "/"),
    ]
    verdicts = apply_rules(
        pages, create_rule_table(spark, [*rules, ("block", None, "/")])
    )
    assert_rows_equal(
        verdicts.select("rule", "verdict"), [("a.b/", "allow"), ("c/", "block")]
    )
    assert_rows_equal(
        filter_urls(pages, create_rule_table(spark, [])).select("rule", "verdict"),
        [(None, "allow")] * 2,
    )
