"""Prices on listing pages, fields that shops stop serving, and old cache folders. All pages are made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from crawlframe.functions.html import page_features
from crawlframe.plans import discovery, extraction

A = "https://a.example"
DAY = [dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc) for n in range(1, 8)]


def box(href: str, price: str) -> str:
    return f'<article class="product_pod"><h3><a href="{href}">x</a></h3>{price}</article>'


def price(text: str) -> str:
    return f'<p class="price_color">{text}</p>'


def product(text: str) -> str:
    return f'<div class="product_main"><h1>Lamp</h1>{text}</div>'


def test_a_link_has_the_first_price_of_its_own_box():
    outer = f'{price("£9")}<article class="product_pod">{price("£1")}<h3><a href="/a">x</a></h3>{box("/b", price("<b>£</b> 2") + price("£3"))}</article>'
    html = outer + box("/c", "") + box(" ", price("£4")) + price("£5") + box("/d", '<p class="price_color"/>') + box("/e", price("£6"))
    found = page_features(A, html)
    assert found["item_hrefs"] == ["/a", "/b", "/c", "/d", "/e"]
    assert found["item_price_texts"] == ["£1", "£2", None, "", "£6"]
    assert found["is_listing"] and not page_features(A, price("£1"))["is_listing"]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("one-shop"))
    items = box("/same", price("£1.50")) + box("/new#top", price("£2")) + box("/none", price("£3")) + box("/gone", price("£4"))
    pages = [
        (f"{A}/l1", items + '<li class="next"><a href="/l2">', DAY[1]),
        (f"{A}/l2", box("/new/", price("£5")) + box("/gone", ""), DAY[2]),
        (f"{A}/same", product(price("1.5 pounds")), DAY[1]),
        (f"{A}/new", product(price("£2")), DAY[3]),
        (f"{A}/new", product(price("£2")), DAY[3]),
        (f"{A}/new", product(""), DAY[5]),
        (f"{A}/none", "<h1>Lamp</h1>", DAY[3]),
        (f"{A}/none", "", DAY[3]),
    ]
    tables = {
        "sites": ("site_id long, host string, profile string, max_pages int, min_gap_s double, retry_on string, user_agent string", [(1, "a.example", "a", 5, None, None, "bot")]),
        "start_pages": ("site_id long, start_ord int, url string", [(1, 1, f"{A}/l1")]),
        "page_store": ("url string, html string, fetched_at timestamp", pages),
        "url_additions": ("site_id long, url string, added_at timestamp", [(1, f"{A}/added", DAY[1])]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_listed_prices(spark, shop):
    found = discovery.check_listed_prices(spark, shop).orderBy("canonical_url").drop("site_id", "listed_at", "fetched_at")
    assert [tuple(r) for r in found.collect()] == [
        (f"{A}/gone", f"{A}/l2", None, None, "no_page"),
        (f"{A}/new", f"{A}/l2", 5.0, 2.0, "different"),
        (f"{A}/none", f"{A}/l1", 3.0, None, "no_price"),
        (f"{A}/same", f"{A}/l1", 1.5, 1.5, "same"),
    ]


def test_template_watch_counts_every_copy_once(spark, shop):
    found = extraction.watch_template_changes(spark, shop)
    rows = {(r.day.day, r.field): (r.pages, r.found, r.share, r.change) for r in found.collect()}
    assert len(rows) == 18
    assert [rows[day, "price_text"] for day in (2, 4, 6)] == [(1, 1, 1.0, None), (2, 1, 0.5, -0.5), (1, 0, 0.0, -0.5)]
    assert [rows[day, "container"] for day in (2, 4, 6)] == [(1, 1, 1.0, None), (2, 1, 0.5, -0.5), (1, 1, 1.0, 0.5)]
