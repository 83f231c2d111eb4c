import re

from pyspark.sql import functions as F

from cadastro.llm import url_filter
from cadastro.llm.url_filter import canonical_url, judge_urls
from cadastro.sources.tables import read_table

RULES = [("allow", "org/"), ("block", "example.org/en/"), ("allow", "www.example.org/en/"), ("block", "net/fr/")]


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")


def expected(url, listed):
    host, path = parts(url)
    fits = [(len(r), r, v) for v, r in RULES for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    name = lambda u: re.sub(r"^(www|m)\.", "", parts(u)[0]) + parts(u)[1].rstrip("/")
    return host, path, None, "block" if host and name(url) in {name(x) for x in listed if parts(x)[0]} else "allow"


def test_equals_plain_python(spark, data_root, monkeypatch):
    pages = read_table(spark, f"{data_root}/sf0.1", "pages").select("page_id", "url")
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/en/x?y#z", "http://org/", "https://org", "x://a.example.net/fr/\n?q", "http://é.com/É/", "http://Ab.com?x=://c", "http://ab.com/"]
    pages = pages.unionByName(spark.createDataFrame([(-i, u) for i, u in enumerate(odd)], pages.schema))
    listed = pages.where((F.col("page_id") % 3 == 0) | F.col("url").isNull())
    urls = [r.url for r in listed.collect()] + ["http://AB.com/"]
    listed = listed.select("url").unionByName(spark.createDataFrame([("http://AB.com/",)], "url string"))
    names = {r.page_id: r.url for r in pages.collect()}
    monkeypatch.setattr(url_filter, "BITS_PER_URL", 2)  # many false positives, which the exact join removes
    got = {r.id: tuple(r)[1:] for r in judge_urls(pages, listed, RULES).collect()}
    cache = set(urls)
    listed_names = [u for u in cache]
    sample = {i: u for i, u in names.items() if i < 300}
    assert got.keys() == names.keys()
    assert {i: got[i] for i in sample} == {i: expected(u, listed_names) for i, u in sample.items()}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.de/x")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, pages.limit(0), RULES).collect()] == [(1, "a.de", "/x", None, "allow")]
    assert judge_urls(pages.limit(0), pages, RULES).count() == 0
    assert pages.select(canonical_url(F.lit("https://www.A.de/b/?c"))).first()[0] == "a.de/b"
