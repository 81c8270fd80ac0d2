"""URL rules against a plain test of every rule, on made-up addresses."""

import itertools
import re

import numpy as np
import pytest

from landfall.llm import url_filter as uf

RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es"), ("block", "Example.ORG"),
    ("allow", "org/a"), ("block", "b.org/"), ("allow", "b.org/"), ("block", "com/en/x"), ("allow", "é.de/ü"),
]
HOSTS = ["com", "example.com", "WWW.Example.com", "notexample.com", "net", "a.net", "a.b.org", "example.org", "é.de", "É.de", "", "com.", "example.com:80"]
PATHS = ["", "/", "/en", "/en/", "/en/x?q=/en/", "/es", "/EN/", "/a", "/ü#x", "?a=://com/en/", "/en/\nx"]


def plain(url):
    """Host, path and, by trying each rule, the longest that fits with its verdict."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), match[1]) if match else ""
    path = match[2] if match else ""
    fitting = []
    for verdict, rule in RULES:
        of, slash, begin = rule.partition("/")
        of = of.replace("Example.ORG", "example.org")
        if (host == of or host.endswith("." + of)) and path.startswith(slash + begin):
            fitting.append((len(of + slash + begin), len(of), verdict == "block", of + slash + begin, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_judges_like_a_test_of_every_rule(spark):
    urls = [f"{scheme}://{host}{path}" for scheme, host, path in itertools.product(["http", ""], HOSTS, PATHS)]
    urls += [None, "", "example.com/en/", "http:/com/", "http://a.net/es/" + "x" * 100_000, urls[3], "a://b://com/"]
    rows = [(i, url, "r", "v") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, host string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in uf.judge_urls(pages, RULES).collect()}
    assert got == {i: plain(url) for i, url in enumerate(urls)}
    assert {v[3] for v in got.values()} == {"allow", "block"}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    assert [tuple(r) for r in uf.judge_urls(pages, [], default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert uf.judge_urls(pages.limit(0), RULES).collect() == []
    with pytest.raises(ValueError):
        uf.judge_urls(pages, [("maybe", "com/")])


def test_equal_digests_are_told_apart_by_text():
    rules = [("block", f"site{i}.com/") for i in range(50)]
    array = uf.DigestArray(np.frombuffer(uf.pack_rules(rules, lambda t: len(t) % 3), np.uint8), lambda t: len(t) % 3)
    hosts = [f"www.site{i}.com" for i in range(60)]
    found, verdicts = uf.match_rules(array, hosts, ["/"] * 60)
    assert found == [f"site{i}.com/" if i < 50 else None for i in range(60)]
    assert verdicts == ["block" if i < 50 else None for i in range(60)]
