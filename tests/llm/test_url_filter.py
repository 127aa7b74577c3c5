"""Page verdicts against plain rules and a dense PageRank over a few invented pages."""

import random

import numpy as np
import pytest

from rowsieve.llm.queries import URL_RULES
from rowsieve.llm.url_filter import Rule, filter_urls

SCHEMA = "page_id long, url string, html string, host int, verdict string, own_1 string"


RULE_CASES = [
    ("https://A.Example.COM/en/x?q#f", "a.example.com", "/en/x", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://my.www.example.com/EN/", "my.www.example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://com", "com", "", None, "allow"),
    ("http://b.net/es/?u=://c.com/", "b.net", "/es/", "net/es/", "block"),
    ("http://É.net#/fr/", "É.net", "", None, "allow"),
    ("no host", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules(spark):
    pages = [(i, case[0], None, 7, "clash", "own") for i, case in enumerate(RULE_CASES)] * 2
    rows = filter_urls(spark.createDataFrame(pages, SCHEMA), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "own_1").collect()
    assert sorted(map(tuple, rows)) == sorted((i, *case[1:], "own") for i, case in enumerate(RULE_CASES) for _ in range(2))


def test_links_decide_for_hosts_without_rules(spark):
    random.seed(2)
    hosts = [f"{kind}{i}.test" for kind in ("good", "bad", "other") for i in range(8)]
    rules = [*(Rule("allow", h) for h in hosts[:8]), *(Rule("block", h, "/x") for h in hosts[8:16])]
    pages = []
    for i in range(300):
        own = random.randrange(24)
        to = [random.choice(hosts[:8] if own % 2 else hosts[8:16]) if random.random() < 0.4 else random.choice(hosts) for _ in range(random.randrange(4))]
        html = "".join(f"<A class=l HREF={random.choice(['', chr(34)])}{random.choice(['http:', 'HTTPS:', ''])}//{t.upper()}/p?q=1>l</a><a href='/near'>" for t in to)
        pages.append((i, f"http://{hosts[own]}/x{i}", html if to else None, 0, None, None, own, {hosts.index(t) for t in to} - {own}))
    found = filter_urls(spark.createDataFrame([p[:6] for p in pages], SCHEMA).repartition(3), rules, passed=0.5, least=1e-4, blocked_share=0.1).collect()

    count, n_pages = np.zeros((24, 24)), np.zeros(24)
    for *_, own, to in pages:
        n_pages[own] += 1
        for t in to:
            count[own, t] += 1
    kept = {}
    for kind, links, seeds in (("trust", count, slice(0, 8)), ("distrust", count.T, slice(8, 16))):
        share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        start = np.zeros(24)
        start[seeds] = n_pages[seeds]
        kept[kind] = 0.5 * np.linalg.solve(np.eye(24) - 0.5 * share.T, start)
    shunned = kept["distrust"] - kept["trust"] > 0.1 * 0.5 * n_pages
    assert 0 < shunned[16:].sum() < 8 and len(found) == 300
    for r in found:
        own = hosts.index(r.host)
        assert (r.trust, r.distrust) == pytest.approx((kept["trust"][own], kept["distrust"][own]), abs=0.05)
        assert r.verdict == ("allow" if own < 8 else "block" if own < 16 or shunned[own] else "allow")


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], SCHEMA), URL_RULES).count() == 0
