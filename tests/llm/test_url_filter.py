"""The URL filter against regular expressions, and its query against a plain reading of the site rules."""

from __future__ import annotations

import random
import re

import pytest

from factorkit.llm import queries
from factorkit.llm.url_filter import ALLOW, BLOCK, Rule, judge
from factorkit.llm.url_filter_kernel import Automaton

#: Addresses made up for the tests.
URLS = [
    "https://a.example.net/en/1?x=/de/", "http://EXAMPLE.net/en/", "http://example.net/de/", "http://example.net", "http://network/",
    "http://myexample.com/de/1", "http://b.example.com/de/1#top", "ftp://x.org/fr/a://b", "http://x.org?/fr/", "http://x.org/FR/",
    "http://spam-farm.io", "http://x.io/spam", "http://x.io/a/b.JPG", "http://x.io/a/b.jpg", "http://Ünï.net/ü", "no address", "", None, "://", "http://net/",
]


def glob_fits(glob: str, text: str) -> bool:
    parts = {"*": "[^/]*", "?": "[^/]"}
    pattern = "".join(parts.get(p, ".*" if p[0] == "*" else re.escape(p)) for p in re.findall(r"\*+|.", glob, re.S))
    return re.fullmatch(pattern, text, re.S) is not None


def test_automaton_finds_what_regular_expressions_find():
    rng = random.Random(1)
    for _ in range(200):
        globs = ["".join(rng.choice("ab/*?*é") for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 40))]
        texts = ["".join(rng.choice("ab/éz") for _ in range(rng.randint(0, 12))) for _ in range(30)]
        want = [next((i for i, g in enumerate(globs) if glob_fits(g, t)), -1) for t in texts]
        assert Automaton(globs).first_match(texts).tolist() == want


def plain_site_verdict(url: str | None):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    rules = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_query_follows_the_site_rules(spark, tmp_path):
    pages = spark.createDataFrame(list(enumerate(URLS)) * 2, "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.judge_page_addresses(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in rows) == sorted([*range(len(URLS))] * 2)
    for r in rows:
        host, path, rule, verdict = plain_site_verdict(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or (BLOCK if URLS[r.page_id] in ("http://spam-farm.io", "http://x.io/a/b.jpg") else ALLOW))


def test_longer_rules_win_and_clashing_columns_are_replaced(spark):
    rows = spark.createDataFrame([("http://a.b/c/d", 1, "x")], "url string, host int, verdict string")
    rules = [Rule("a*", BLOCK), Rule("a.b/c/*", ALLOW), Rule("**", BLOCK)]
    assert judge(rows, rules).select("host", "rule", "verdict").first() == ("a.b", "a.b/c/*", ALLOW)
    assert judge(rows, []).first().verdict == ALLOW
    assert judge(rows.limit(0), rules).count() == 0
    with pytest.raises(ValueError):
        Rule("net", BLOCK, site=True)
