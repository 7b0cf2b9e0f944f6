"""URL verdicts against a plain reading of the rules, on odd URLs made up for the test."""

import re

from eventide.llm import url_filter

URLS = [None, "", "no-scheme.example.net/en/", "https://a.example.net/en/1", "https://A.EXAMPLE.NET/fr/1",
        "http://example.net", "http://example.net?x=/en/", "http://notexample.net/en/", "https://x.example.org/fr/9#top",
        "https://example.com/de/1", "https://badexample.com/de/1", "https://example.com/free-bets", "http://a.com/freely-bets",
        "http://casino-win.com/", "http://xcasino.com/", "ftp://h://k/p", "http://a.com/free/free", "://", "HTTP://É.com/É?q",
        "http://a.com/x\ny#z"] * 2


def expected(url):
    _, scheme, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(site + prefix, verdict) for site, prefix, verdict in url_filter.SITE_RULES
            if (host == site or host.endswith("." + site)) and path.startswith(prefix)]
    rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, None))
    terms = set(re.split(r"[\W_]+", (url or "").lower()))
    spam = terms & set(url_filter.STRICT) or len(terms & set(url_filter.SOFT)) > 1
    return host, path, rule, verdict or ("block" if spam else "allow")


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "id int, url string, host string")
    judged = {r.id: r for r in url_filter.judge_urls(pages).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in judged.items()} == dict(enumerate(map(expected, URLS)))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_pages(spark, tables_odd):
    for row in url_filter.page_verdicts(spark, tables_odd).join(
            spark.read.parquet(f"{tables_odd}/pages.parquet").select("page_id", "url"), "page_id").collect():
        assert (row.host, row.path, row.rule, row.verdict) == expected(row.url)


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([("http://a.net/x", "own", "mine")], "url string, url_parts string, url_parts_ string")
    row = url_filter.judge_urls(pages).first()
    assert (row.url_parts, row.url_parts_, row.host, row.verdict) == ("own", "mine", "a.net", "block")
