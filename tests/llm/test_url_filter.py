"""URL filter against trying every rule on every URL."""

from __future__ import annotations

import re

from riskatlas.llm import jobs, url_filter

URLS = [
    None,
    "",
    "no scheme/at all",
    "http://",
    "HTTP://WWW.Example.COM/en/1?x=/es/#y",
    "https://example.com/en/",
    "https://example.com/EN/",
    "https://notexample.com/en/2",
    "https://a.b.example.net/es/3#f",
    "https://net/fr/",
    "https://example.net?u=/fr/",
    "https://example.com",
    "https://org.example.org/net/es/4",
    "https://ads.example.org/x",
    "https://my-casino.org/x/login",
    "https://example.org/loginpage",
    "ftp://x://y/z",
    "https://example.org/" + "long/" * 5000 + "wp-admin/",
]


def brute_force(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    hits = [r for r in rules if re.search(r.regex(), host + path)]
    best = max(hits, key=lambda r: (r.site, len(r.pattern), r.pattern), default=None)
    rule = best.pattern.lstrip("|") if best and best.site else None
    return host, path, rule, best.verdict if best else "allow"


def test_same_as_trying_every_rule(spark):
    rules = (*jobs.SITE_RULES, *url_filter.UNWANTED)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, word string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {i: brute_force(u, rules) for i, u in enumerate([*URLS, *URLS])}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_longest_site_rule_wins():
    verdicts = {u: brute_force(u, jobs.SITE_RULES)[2:] for u in URLS[4:11]}
    assert verdicts["HTTP://WWW.Example.COM/en/1?x=/es/#y"] == ("www.example.com/en/", "allow")
    assert verdicts["https://example.com/en/"] == ("example.com/en/", "block")
    assert verdicts["https://example.com/EN/"] == ("com/", "allow")
    assert verdicts["https://a.b.example.net/es/3#f"] == ("net/es/", "block")
    assert verdicts["https://example.net?u=/fr/"] == (None, "allow")
