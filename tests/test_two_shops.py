"""Every discovery, validation and crawl report on two small shops, with the rows they must give.

The shops, pages and log below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from crawlframe.operators.history import shop_price_index
from crawlframe.plans import crawl, discovery
from crawlframe.plans.saved_pages import crawl_with_saved_pages
from crawlframe.session import drop_stashed, stash
from crawlframe.streaming.jobs import stream_price_watch

A, B = "https://a.example", "https://b.example"
DAY = {n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc) for n in (1, 2, 5)}


def listing(*hrefs: str, following: str = "") -> str:
    items = "".join(f'<article class="product_pod"><h3><a href="{h}">x</a></h3></article>' for h in hrefs)
    return items + (f'<ul><li class="next"><a href="{following}">next</a></li></ul>' if following else "")


def product(title: str, price: str, more: str = '<p class="instock availability">In stock</p><p class="star-rating One"></p>') -> str:
    return f'<div class="product_main"><h1>{title}</h1><p class="price_color">{price}</p>{more}</div>'


PAGES = [
    (f"{A}/l1", listing("/p1", "/p2", "/missing", following="/l2"), DAY[1]),
    (f"{A}/l2", listing("/p1", following="/l3"), DAY[5]),
    (f"{A}/l3", listing("/p3", "http://a.example/plain"), DAY[5]),  # beyond the page cap
    (f"{A}/p1", product("Lamp", "£4.50"), DAY[2]),
    (f"{A}/p2", "<h1>Sold out</h1>", DAY[2]),
    (f"{A}/p3", product("", "free", more=""), DAY[2]),
    (f"{B}/l", listing("/x/", "/x", "http://[bad"), DAY[5]),
    (f"{B}/x", product("Lamp", "£-3"), DAY[2]),
]


def digest(url: str) -> str:
    return hashlib.sha256(url.encode()).hexdigest()


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("two-shops"))
    envelope = json.dumps({"url": f"{B}/gone", "fetched_at": "2026-03-01T00:00:00Z", "html": "<p>old"})
    tables = {
        "sites": (
            "site_id long, host string, profile string, max_pages int, min_gap_s double, retry_on string, user_agent string",
            [(1, "a.example", "a", 2, None, None, "bot"), (2, "b.example", "b", None, None, None, "bot")],
        ),
        "start_pages": ("site_id long, start_ord int, url string", [(1, 1, f"{A}/l1"), (2, 1, f"{B}/l"), (2, 2, f"{B}/gone")]),
        "page_store": ("url string, html string, fetched_at timestamp", PAGES),
        "responses": (
            "url string, attempt int, requested_at timestamp, status int, body binary",
            [(f"{A}/missing", 1, DAY[5], 500, None), (f"{A}/new", 1, DAY[5], 200, b"<p>new")],
        ),
        "cache_files": (
            "path string, content string",
            [
                (f"a.example/books/{digest(f'{A}/missing')[:16]}.html", "<p>cached"),
                (f"b.example/{digest(f'{B}/gone')}.json", envelope),
                (f"b.example/{digest(f'{B}/other')}.json", envelope),  # named for another URL
            ],
        ),
        "url_additions": ("site_id long, url string, added_at timestamp", [(1, f"{A}/extra", DAY[1]), (1, f"{A}/p1", DAY[1])]),
        "record_history": (
            "product_url string, title string, price_text string, price_gbp double, availability_text string, "
            "rating_text string, description string, source_page string, fetched_at string, run_started_at timestamp",
            [(f"{A}/{p}", "Lamp", "£9", 9.0, "In stock", "One", None, f"{A}/l1", "2026-03-01T00:00:00Z", DAY[1]) for p in ("p1", "old")],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


LACKING = "price_gbp:required availability_text:required rating_text:required".split()


def test_cheapest_shop(spark):
    rows = [(1, "u1", " Red  Lamp", 5.0), (2, "u3", "red lamp", 4.0), (2, "u2", "RED LAMP", 4.0), (3, "u4", "red lamp", 4.0), (1, "u5", "Chair", 1.0), (1, "u6", "Chair", 2.0), (2, "u7", " ", 2.0), (3, "u8", "", 2.0)]
    valid = spark.createDataFrame(rows, "site_id long, product_url string, title string, price_gbp double")
    assert [tuple(r) for r in crawl.compare_shops(valid).collect()] == [("red lamp", 3, 4.0, 5.0, 2, "u2")]


def test_price_index(spark):
    first, second, third = DAY.values()
    prices = [("u", first, 1.0), ("v", first, 8.0), ("w", first, 0.0), ("u", second, 4.0), ("v", second, 8.0), ("w", second, 3.0), ("v", second, 8.0), ("u", third, None), ("x", third, 1.0)]
    rows = [(f"{A}/{p}", t, price, *[None] * 7) for p, t, price in prices]
    schema = "product_url string, run_started_at timestamp, price_gbp double, " + ", ".join(f"{c} string" for c in ("title", "price_text", "availability_text", "rating_text", "description", "source_page", "fetched_at"))
    found = shop_price_index(spark.createDataFrame(rows, schema)).orderBy("run_started_at").collect()
    assert [r.matched for r in found] == [0, 2, 0]
    assert [r.price_index for r in found] == pytest.approx([100, 200, 200])
    assert found[1].relative == pytest.approx(2) and found[2].relative is None


def test_intermediate_tables_can_be_dropped(spark):
    kept = stash(spark.range(3), "numbers")
    folder = kept.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    files = spark.sparkContext._jvm.java.io.File(folder.replace("//", "/"))
    assert files.exists() and drop_stashed(spark) > 0 and not files.exists()


@pytest.fixture(scope="module")
def scattered_shops(spark, shops, tmp_path_factory) -> str:
    """The two shops with a listing page that is only in the old cache and a product page that is only in the log."""
    folder = str(tmp_path_factory.mktemp("scattered-shops"))
    pages = [(f"{A}/q", 1, DAY[5], 200, product("Vase", "£2").encode()), (f"{A}/p1", 1, DAY[5], 200, product("Lamp", "£4").encode())]
    new = {
        "page_store": [row for row in PAGES if row[0] != f"{A}/l2"],
        "cache_files": [(f"a.example/books/{digest(f'{A}/l2')[:16]}.html", listing("/q"))],
        "responses": [*pages, (f"{A}/old", 1, DAY[5], 200, b"<p>no price"), pages[1]],
    }
    for name in ("sites", "start_pages", "page_store", "responses", "cache_files", "url_additions", "record_history"):
        table = spark.read.parquet(f"{shops}/{name}.parquet")
        table = spark.createDataFrame(new[name], table.schema) if name in new else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_saved_pages_extend_the_crawl_and_stay_saved(spark, scattered_shops, out_dir):
    def run() -> list[tuple]:
        rows = crawl_with_saved_pages(spark, scattered_shops, f"{out_dir}/run", f"{out_dir}/additions")
        return sorted(map(tuple, rows.select("url", "page_from", "outcome", "reason", "price_gbp").collect()))

    def expected(vase_from: str) -> list[tuple]:
        return [
            (f"{A}/extra", None, "failed", "not_fetched", None),
            (f"{A}/missing", None, "failed", "not_fetched", None),
            (f"{A}/p1", "store", "valid", None, 4.5),
            (f"{A}/p2", "store", "failed", "missing_container", None),
            (f"{A}/q", vase_from, "valid", None, 2.0),
            (f"{B}/x", "store", "invalid", "price_gbp:at_least_0", -3.0),
        ]

    assert run() == expected("log")
    assert run() == expected("store")
    assert spark.read.json(f"{out_dir}/run/records").count() == 2
    added = [r.url for r in spark.read.option("recursiveFileLookup", True).parquet(f"{out_dir}/additions").collect()]
    assert added.count(f"{A}/l2") == added.count(f"{A}/q") == 1 and f"{A}/p1" not in added


def test_price_watch(spark, scattered_shops):
    found = stream_price_watch(spark, scattered_shops).select("url", "old_price", "new_price", "change")
    assert [tuple(r) for r in found.collect()] == [(f"{A}/p1", 9.0, 4.0, -5.0)]
