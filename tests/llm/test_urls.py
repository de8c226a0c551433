from __future__ import annotations

import math
from collections import Counter

import pytest

from tillroll.llm.urls import RULES, judge_urls, score_addresses

# Addresses made up for the tests.
URLS = {
    1: ("https://a.example.ORG/es/7?x=1", "a.example.org", "/es/7", "example.org/es/"),
    2: ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1"),
    3: ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    4: ("https://x.com/fr/9", "x.com", "/fr/9", "com/fr/"),
    5: ("https://x.com/de/", "x.com", "/de/", "com/de/"),
    6: ("https://x.com/DE/", "x.com", "/DE/", None),
    7: ("https://shop.org", "shop.org", "", None),
    8: ("no scheme.org/x", "", "", None),
    9: (None, "", "", None),
    10: ("", "", "", None),
    11: ("a://b.net/p://c.org/", "b.net", "/p://c.org/", None),
    12: ("https://ü.example.net?q=/fr/", "ü.example.net", "", None),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in URLS.items()], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    verdicts = {r.text: r.verdict for r in RULES}
    assert len(found) == len(URLS)
    for i, (_, host, path, rule) in URLS.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdicts[rule] if rule else found[i].verdict in ("allow", "block")


def brute_force_score(learned, line, size=5, weight=4.0):
    """Mean log ratio per character of two interpolated models, computed context by context."""

    def model(lines):
        counts = Counter()
        for own in lines:
            for i in range(size - 1, len(own)):
                for n in range(size):
                    counts[own[i - n : i + 1]] += 1
                    counts["context", n, own[i - n : i]] += 1

        def p(i):
            value = 1 / 256
            for n in range(size):
                value = (counts[line[i - n : i + 1]] + weight * value) / (counts["context", n, line[i - n : i]] + weight)
            return value

        return p

    allow, block = (model([own for own, v in learned.items() if v == verdict]) for verdict in ("allow", "block"))
    places = range(size - 1, len(line))
    return sum(math.log(allow(i) / block(i)) for i in places) / len(places)


def test_scores_equal_the_models_computed_by_hand(spark):
    rows = [("good.net", "/fr/12", "allow"), ("good.org", "/fr/1", "allow"), ("bad.net", "/win", "block"), ("pills.net", "/win/win", "block"), ("other.net", "/fr", None), ("", "", None)]
    addresses = spark.createDataFrame(rows, "host string, path string, learned string")
    lines = {"\x02" * 4 + h + p + "\x03": v for h, p, v in rows}
    for r in score_addresses(addresses).collect():
        assert r.score == pytest.approx(brute_force_score(lines, "\x02" * 4 + r.host + r.path + "\x03"))


def test_models_tell_kinds_of_hosts_apart(spark):
    """Addresses no rule fits are judged by how accepted and rejected ones look."""
    rows = [(i, f"http://library{i}.org/fr/{i}") for i in range(40)] + [(100 + i, f"http://casino{i}.com/de/{i}") for i in range(40)]
    rows += [(200, "http://library99.net/fr/3"), (201, "http://casino98.net/de/5"), (201, "http://casino98.net/de/5")]
    found = [(r.page_id, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect() if r.page_id >= 200]
    assert sorted(found) == [(200, "allow"), (201, "block"), (201, "block")]


def test_no_pages_and_no_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages).first().verdict == "allow"
