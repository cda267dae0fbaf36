"""URL verdicts against a direct reading of the rules."""

from __future__ import annotations

from closebook.llm.queries import URL_RULES
from closebook.llm.url_filter import judge_urls, rule_table

URLS = [None, "", "example.org/es/1", "https://a.Example.ORG/es/1?x=/de/", "http://example.org/en/123#x", "http://example.org",
        "http://example.org?x", "https://notexample.org/es/1", "http://shop.com/de/x/y", "http://shop.com/fr/", "http://com/de/",
        "http://a.b.c.example.org/en/2", "http://example.net/de/", "ftp://x.com/DE/", "http:///de/", "http://..com/de/",
        "http://example.org:80/es/", "http://u@shop.com/de/a://b", "http://ÉX.com/fr/é", "http://example.org/es/1"]


def judged(url, rules):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[4]) if fits else (host, path, None, "allow")


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS)], "page_id bigint, url string, host string")
    for rules in (URL_RULES, URL_RULES + (("block", "org", ""), ("allow", "b.c.example.org", "/"), ("block", "com", "/fr/"))):
        rows = judge_urls(pages, rule_table(pages, rules)).select("row.page_id", "host", "path", "rule", "verdict").collect()
        assert len(rows) == len(URLS) * 2
        for r in rows:
            assert (r["host"], r["path"], r["rule"], r["verdict"]) == judged((URLS + URLS)[r["page_id"]], rules)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id bigint, url string")
    rules = rule_table(pages, URL_RULES)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false"), default="block").first()["verdict"] == "block"
