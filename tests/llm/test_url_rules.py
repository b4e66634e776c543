"""URL rules against plain Python; the URLs are made up."""

from __future__ import annotations

import itertools

from ledgerline.llm.url_rules import host_words, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/fr/x": "block"}


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if "casino" in host.replace(".", "-").split("-") else "allow"


def test_same_as_plain_python(spark):
    hosts = ["net", "x.NET", "example.net", "www.example.com", "notexample.com", "a.org", "b.a.org", "my-casino.org", "casinos.org", "É.net", ""]
    tails = ["", "/", "/en/", "/en/a?b=/fr/", "/de/1", "/fr/x1", "/fr/", "?x=/en/", "#/en/", "/EN/", "//en/"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "no url", "a://b.net/://c.org/fr/", "http://x.net/\nfr/"]
    frame = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls + urls[:9])], "page_id long, url string, rule string")
    found = judge_urls(spark, frame, RULES, host_words(["casino"]))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(urls) + 9
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(r.url), r.url


def test_empty_table(spark):
    assert judge_urls(spark, spark.createDataFrame([], "url string"), RULES).count() == 0
