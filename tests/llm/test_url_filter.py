"""URL verdicts against a plain search through all rules."""

from __future__ import annotations

import re

from skein.llm import url_filter
from skein.llm.queries import URL_RULES, page_verdicts

URLS = [
    None,
    "",
    "no scheme/en/",
    "http://",
    "https://EXAMPLE.com/en/1?x=/es/",
    "https://www.example.com/en/1#top",
    "https://m.www.example.com/en/",
    "https://notexample.com/en/",
    "http://a.b.net/es/1",
    "http://net/fr/",
    "http://a.net/es",
    "http://a.org/es/1",
    "http://a.com",
    "http://ÉA.com/\n/x",
    "x://y://a.com/",
    "https://m.bad.org/page.html?utm=1",
    "https://bad.org/page/",
    "https://bad.org/page/more",
    "http://a." + "b." * 3000 + "com" + "/c" * 3000,
]


def plain(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), h + p, verdict)
        for h, p, verdict in URL_RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, max(fits)[1:] if fits else None


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(url, "extra") for url in URLS + URLS[4:6]], "url STRING, verdict STRING")
    listed = spark.createDataFrame([("bad.org/page",), ("bad.org/page",), (None,)], "url STRING")
    rows = url_filter.judge_urls(pages, URL_RULES, listed).collect()
    assert len(rows) == len(URLS) + 2
    for row in rows:
        host, path, rule = plain(row.url)
        assert (row.host, row.path) == (host, path)
        if rule:
            assert (row.rule, row.verdict) == rule
        else:
            assert row.rule is None
            assert row.verdict == ("block" if row.url in URLS[15:17] else "allow")
    assert {row.verdict for row in url_filter.judge_urls(pages, [], listed.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), URL_RULES, listed).count() == 0


def test_filter_passes_listed_urls_and_few_others(spark):
    urls = spark.range(400_000).selectExpr("'a.org/' || id AS url")
    listed, others = urls.limit(100_000), urls.subtract(urls.limit(100_000))
    blocks = 100_000 // url_filter.URLS_PER_BLOCK
    table = url_filter.bloom_filter(listed, blocks)
    assert table.count() <= blocks

    def passed(some):
        bits = some.select(*url_filter._bits(some.url, blocks)).join(table, "__block")
        return bits.where(" AND ".join(f"(__bit{i} & __set{i}) != 0" for i in range(4))).count()

    assert passed(listed) == 100_000
    assert passed(others) < 0.01 * 300_000


def test_more_equal_urls_than_tasks(spark):
    pages = spark.range(5000).selectExpr("id AS page_id", "if(id % 3 = 0, 'http://www.a.org/x/', 'http://b.org/' || id) AS url")
    judged = url_filter.judge_urls(pages, [], spark.createDataFrame([("a.org/x",)], "url STRING"))
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {row.page_id for row in judged.collect() if row.verdict == "block"} == set(range(0, 5000, 3))
    assert judged.count() == 5000


def test_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    urls = {row.page_id: row.url for row in pages.collect()}
    rows = page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule[0])
        assert not rule or row.verdict == rule[1]
    listed = {row.page_id for row in rows if row.rule is None and row.verdict == "block"}
    assert 0 < len(listed) < 0.1 * len(rows)


def test_thin_pages(spark):
    def words(n):
        return "word " * n

    html = [
        f"<html><SCRIPT>{words(9)}</script><p>{words(3)}</p><!-- {words(9)} --></html>",
        f"<nav>{words(9)}</nav>\n<p>{words(4)}<footer>{words(9)}</footer>",
        "",
        None,
    ]
    pages = spark.createDataFrame([(f"http://www.a.org/{i}/", page) for i, page in enumerate(html)], "url STRING, html STRING")
    found = {row.url for row in url_filter.urls_of_thin_pages(pages, 4).collect()}
    assert found == {"a.org/0", "a.org/2", "a.org/3"}
