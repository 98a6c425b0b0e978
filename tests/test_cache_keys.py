"""Cache file names under each site preset, against hashlib digests."""

from __future__ import annotations

import hashlib

from crawlframe.functions.columns import canonical_url, page_cache_key


def digest(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


CASES = [
    ("https://s.example/catalogue/page-2.html", "s.example", "a", "s.example/catalogue-page-2.html"),
    ("https://s.example/catalogue/page-2.html?x=1", "s.example", "a", None),
    ("https://other.example/catalogue/page-2.html", "s.example", "a", None),
    ("https://s.example/books/café_1/index.html", "s.example", "a", None),
    ("https://s.example/books/x/index.html", "s.example", "b", None),
    ("https://s.example/books/x/index.html", "s.example", "c", None),
]


def expected(url, host, profile, fixed):
    if fixed:
        return fixed
    if profile == "a":
        return f"{host}/books/{digest(url)[:16]}.html"
    return f"{host}/{digest(url)}.{'json' if profile == 'b' else 'html'}"


def test_cache_keys(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "url string, host string, profile string")
    got = [r.p for r in df.select(page_cache_key("url", "host", "profile").alias("p")).collect()]
    assert got == [expected(*c) for c in CASES]


def test_canonical_url_rules(spark):
    cases = [
        ("https://s.example/a/#frag", "https://s.example/a"),
        ("https://s.example/a///", "https://s.example/a"),
        ("https://s.example/A?q=1/#x", "https://s.example/A?q=1"),
        ("///", "///"),
        ("#only", ""),
    ]
    df = spark.createDataFrame(cases, "u string, want string")
    for r in df.select("want", canonical_url("u").alias("got"), canonical_url(canonical_url("u")).alias("twice")).collect():
        assert r.got == r.want and r.twice == r.got, r
