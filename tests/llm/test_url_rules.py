"""URL parts, listed rules and mined rules on made-up addresses."""

from __future__ import annotations

import random

from cohortlift.llm.url_rules import judge_urls


def test_parts_and_listed_rules(spark):
    cases = {
        "https://EXAMPLE.org/es/7?a=/x": ("example.org", "/es/7", "example.org/es/", "block"),
        "http://a.example.org/en/19#top": ("a.example.org", "/en/19", "example.org/en/1", "block"),
        "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://example.org?q=http://b.com/de/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "\n://É.org/\n": ("É.org", "/\n", "org/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url], row.url
    assert judge_urls(pages.limit(0)).collect() == []


def test_mined_rules_judge_what_the_list_leaves_open(spark):
    rng = random.Random(1)
    urls = [f"http://{rng.choice('abc')}.com/{lang}/{rng.randrange(99)}" for lang in ("de", "fr") for _ in range(100)]
    held_out = [f"http://x.net/{lang}/{k}" for lang in ("de", "fr") for k in range(20)]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls + held_out], "url string")).collect()
    judged = {r.url: r.verdict for r in rows if r.rule is None}
    assert judged == {u: "block" if "/de/" in u else "allow" for u in held_out}


def test_deep_urls_and_columns_with_the_same_names(spark):
    # Made up: listed pages differ only in their sixth path segment, and so do those left open.
    listed = [(f"http://shop.com/de/a/b/c/d/bad/{k}", "x") for k in range(40)]
    listed += [(f"http://b.org/de/a/b/c/d/good/{k}", "x") for k in range(40)]
    held_out = [(f"http://x.net/de/a/b/c/d/{end}/{k}", "x") for end in ("bad", "good") for k in range(5)]
    pages = spark.createDataFrame(listed + held_out, "url string, mined string")
    pages = pages.selectExpr("url", "mined", "url as tokens", "1 as page")
    rows = judge_urls(pages).collect()
    assert rows[0].asDict().keys() == {"url", "mined", "tokens", "page", "host", "path", "rule", "verdict"}
    assert {r.mined for r in rows} == {"x"} and all(r.tokens == r.url and r.page == 1 for r in rows)
    judged = {r.url: r.verdict for r in rows if r.rule is None}
    assert judged == {url: "block" if "/bad/" in url else "allow" for url, _ in held_out}
