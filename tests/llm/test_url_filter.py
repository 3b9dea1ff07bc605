"""URL rules against a plain loop over all rules; hosts and URLs are made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/f": "block"}
URLS = [
    "http://x.net/", "https://Example.NET/en/1?q#t", "http://a.b.example.net/en/", "http://badexample.net/en/", "http://net/x",
    "http://x.net", "http://x.net?/", "http://example.com/de/1", "http://example.com/DE/1", "http://xexample.com/de/1",
    "http://www.org/fr/", "http://b.a.org/fr/1", "http://www.casino-win.com/en/", "http://casino.org/fr/", "http://casinos.com/",
    "no scheme.net/", "", None, "http://", "http:///net/", "ftp://u:p@x.net:80/a", "http://x.net:80/", "http://x.net./", "a://b://c.net/",
    "http://" + "a." * 50_000 + "net/" + "x/" * 50_000, "http://É.net/É", "http://x.net/", "http://..net//",
]


def plain_version(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in RULES:
        at = rule.index("/")
        if f".{host}".endswith(f".{rule[:at]}") and path.startswith(rule[at:]):
            fits.append(rule)
    rule = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    unwanted = set(re.split("[^a-z0-9]+", host)) & set(url_filter.UNWANTED_HOST_WORDS)
    return host, path, rule, RULES[rule] if rule else "block" if unwanted else "allow"


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, url, "k", "d") for i, url in enumerate(URLS)], "page_id long, url string, keys string, digests string")
    got = url_filter.url_verdicts(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [plain_version(url) for url in URLS]
    assert url_filter.url_verdicts(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in url_filter.url_verdicts(pages, {}, ()).collect()} == {"allow"}


def test_colliding_digests_are_told_apart():
    entries = pa.array(["a", "b", "c", "d"])
    keys = pa.array(["c", "b", "x", "d", "e", "a"])
    place = url_filter.found_entries(np.array([1, 5, 5, 9]), entries, keys, np.array([5, 5, 5, 9, 10, 1]))
    assert place.tolist() == [2, 1, -1, 3, -1, 0]


def test_a_list_too_long_for_one_process_is_refused(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_ENTRIES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        url_filter.digest_file(spark, ["a/", "b/"], ["allow", "block"])
