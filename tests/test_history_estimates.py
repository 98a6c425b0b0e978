"""Sales and missed price changes, estimated from the record history."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from compare import assert_same_rows, duckdb_result
from crawlframe.operators.history import missed_changes, shop_sales
from crawlframe.plans import history

DAY = [datetime(2026, 3, d) for d in range(1, 12)]
COLUMNS = "product_url string, run_started_at timestamp, availability_text string, price_gbp double"


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [(history.estimate_shop_sales, history.SALES_SQL), (history.price_refetch_priority, history.MISSED_CHANGES_SQL)],
    ids=["sales", "missed changes"],
)
def test_matches_reference_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duckdb_result(data, sql))


def test_sales_skip_unknown_counts_and_use_the_earlier_price(spark):
    # Stock texts made up for the test. Day 1 has no count, so day 2 is compared with day 0; a code is no count.
    rows = [
        ("https://A.example/p", DAY[0], "In stock (10 available)", 2.0),
        ("https://A.example/p", DAY[1], "In stock", 3.0),
        ("https://A.example/p", DAY[2], "7 left of 20", 4.0),
        ("https://A.example/p", DAY[2], "7 left of 20", 4.0),
        ("https://A.example/p", DAY[3], "9", -1.0),
        ("https://A.example/p", DAY[4], "4", 1.0),
        ("https://a.example/q", DAY[4], "code 99999999999999999999999", 1.0),
    ]
    found = shop_sales(spark.createDataFrame(rows, COLUMNS)).orderBy("run_started_at").collect()
    assert [tuple(r) for r in found] == [
        ("a.example", DAY[0], 1, 0, 0, 0.0),
        ("a.example", DAY[1], 0, 0, 0, 0.0),
        ("a.example", DAY[2], 1, 3, 0, 6.0),
        ("a.example", DAY[3], 1, 0, 2, 0.0),
        ("a.example", DAY[4], 1, 5, 0, 0.0),
    ]


def test_a_product_seen_once_changes_like_its_shop(spark):
    rows = [("https://a.example/p", DAY[0], "", 1.0), ("https://a.example/p", DAY[4], "", 2.0), ("https://a.example/q", DAY[4], "", 1.0), ("https://b.example/r", DAY[0], "", 1.0)]
    store = [("https://a.example/q", "<p>", DAY[8]), ("https://a.example/p", "", DAY[9])]
    pages = spark.createDataFrame(store, "url string, html string, fetched_at timestamp")
    found = missed_changes(spark.createDataFrame(rows, COLUMNS), pages, DAY[10].replace(tzinfo=timezone.utc)).orderBy("product_url")
    assert [tuple(r) for r in found.collect()] == [
        ("https://a.example/p", 1, 4.0, DAY[4], 1.5),
        ("https://a.example/q", 0, 0.0, DAY[8], 0.5),
        ("https://b.example/r", 0, 0.0, DAY[0], 0.0),
    ]
