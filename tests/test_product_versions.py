"""Versions of products over the runs that recorded them."""

from __future__ import annotations

from datetime import datetime

from crawlframe.operators.history import VERSION_FIELDS, product_versions


def test_versions_return_skip_runs_and_leave_no_gap(spark):
    day = [datetime(2026, 3, d) for d in range(1, 7)]
    nan = float("nan")
    # The product is absent on day 3; one row is repeated; a price comes back; a null text differs from an empty one.
    runs = [("u", day[0], 1.0, None), ("u", day[1], 1.0, None), ("u", day[1], 1.0, None), ("u", day[3], 1.0, None), ("u", day[4], 1.0, ""), ("u", day[5], 1.0, None), ("v", day[0], nan, "x"), ("v", day[1], nan, "x")]
    rows = [(url, at, "t", "£", price, "One", text) for url, at, price, text in runs]
    columns = "product_url string, run_started_at timestamp, title string, price_text string, price_gbp double, rating_text string, description string"
    found = product_versions(spark.createDataFrame(rows, columns)).orderBy("product_url", "version")
    assert found.columns == ["product_url", "version", "valid_from", "valid_to", "runs", *VERSION_FIELDS]
    assert [tuple(r)[:5] + (r.description,) for r in found.collect()] == [
        ("u", 1, day[0], day[4], 3, None),
        ("u", 2, day[4], day[5], 1, ""),
        ("u", 3, day[5], None, 1, None),
        ("v", 1, day[0], None, 2, "x"),
    ]
