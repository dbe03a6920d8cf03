"""URL verdicts against trying every rule on every URL."""

import re

from tablestakes.llm import urls

RULES = [
    urls.site_rule("com", "/", "allow"),
    urls.site_rule("example.com", "/en/", "block"),
    urls.site_rule("www.example.com", "/en/", "allow"),
    urls.word_rule("spam-farm"),
    urls.word_rule("xxx"),
]
# Made up for the test.
URLS = [
    None, "", "no scheme", "http://", "http://Example.COM/en/a", "http://WWW.example.com/en/", "https://a.www.example.com/en/x?y#z",
    "http://notexample.com/en/", "http://example.com/EN/", "http://example.com", "http://example.com?x=/en/", "http://example.com/de/://www.example.com/en/",
    "http://spam-farm.org/", "http://a.org/x/Spam-Farm/", "http://spamfarm.org/", "http://xxx.example.com/en/", "http://axxx.org/", "http://exampleXcom/en/",
    "http://com/", "ftp://a.b.c.org/xxx", "http://a.org/line\nbreak/xxx", "http://É.com/",
]


def plain(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for site, start, verdict in (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")):
        if (host == site or host.endswith("." + site)) and path.startswith(start):
            fits.append((1000 + len(site + start), site + start, verdict))
    for word in ("spam-farm", "xxx"):
        if re.search(rf"(^|[^a-z0-9]){word}([^a-z0-9]|$)", (host + path).lower()):
            fits.append((len(word), word, "block"))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_every_url(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS * 2)] + [(None, "http://a.com/", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(pages, RULES).collect()}
    assert got == {i: plain(u) for i, u, _ in rows}


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/")], "page_id int, url string")
    assert [r.verdict for r in urls.judge(pages, [], default="block").collect()] == ["block"] * 2
    assert urls.judge(pages.limit(0), RULES).collect() == []
