"""Rules given as rows, table versions, and a shop removed from all tables."""

from __future__ import annotations

import datetime as dt

import pytest

from crawlframe.operators.records import RECORD_FIELDS
from crawlframe.operators.rules import check_by_rules
from crawlframe.plans.extraction import extract_fields_by_spec
from crawlframe.sources.snapshots import current_version, write_version

RULES = "rule int, site_id long, field string, kind string, argument string"
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_rules_apply_to_their_sites_in_order(spark):
    rules = [
        (0, None, "title", "max_length", "3"), (1, None, "rating_text", "one_of", "One/Two"), (2, None, "description", "required", None),
        (3, 1, "price_gbp", "between", "1 and 2"), (4, None, "product_url", "starts_with", "https://"),
    ]
    rows = [
        (1, "漢字🙂", "https://a", 1.0, "One", "d"), (2, "long", "http://a", 9.0, "one", None), (1, None, None, float("nan"), None, ""), (1, "", "https://b", None, "Two", "d"), (1, "x", "https://c", 2.5, "Two", "d"),
    ]
    columns = ["title", "product_url", "price_gbp", "rating_text", "description"]
    full = [(site, *[dict(zip(columns, row)).get(f) for f in RECORD_FIELDS]) for site, *row in rows]
    records = spark.createDataFrame(full, "site_id long, " + ", ".join(f"{f} {'double' if f == 'price_gbp' else 'string'}" for f in RECORD_FIELDS))
    found = [r.violations for r in check_by_rules(records.coalesce(1), spark.createDataFrame(rules, RULES)).orderBy("site_id", "title", "product_url").collect()]
    assert sorted(found) == sorted([[], ["title:max_length", "rating_text:one_of", "description:required", "product_url:starts_with"], ["price_gbp:between"], [], ["price_gbp:between"]])
    assert {tuple(r.violations) for r in check_by_rules(records, spark.createDataFrame([], RULES)).collect()} == {()}
    with pytest.raises(ValueError, match="unknown kind"):
        check_by_rules(records, spark.createDataFrame([(0, None, "title", "shiny", None)], RULES))


def test_a_version_that_was_not_finished_does_not_count(spark, out_dir):
    rows = spark.range(3)
    assert current_version(spark, out_dir) is None
    first = write_version(spark, out_dir, {"a": rows, "b": rows})
    broken = rows.selectExpr("id", "assert_true(id < 2) as x")
    with pytest.raises(Exception, match="assert|true"):
        write_version(spark, out_dir, {"a": rows.limit(1), "b": broken})
    assert current_version(spark, out_dir) == first and spark.read.parquet(f"{first}/a.parquet").count() == 3
    second = write_version(spark, out_dir, {"a": spark.read.parquet(f"{first}/a.parquet").where("id > 0")})
    assert current_version(spark, out_dir) == second and spark.read.parquet(f"{second}/a.parquet").count() == 2


def test_fields_of_two_tables_in_one_pass(spark, out_dir):
    # Made-up pages; the earliest copy that is not empty counts.
    store = [("u", "", DAY), ("u", "<h1>new</h1>", DAY + dt.timedelta(days=2)), ("u", "<h1>old</h1><a href='/1'></a><a href='/2'>", DAY + dt.timedelta(days=1))]
    spark.createDataFrame(store, "url string, html string, fetched_at timestamp").write.parquet(f"{out_dir}/page_store.parquet")
    spark.createDataFrame([(7, "x", "<b>seven"), (8, "x", None)], "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    specs = [("page_store", "name", "h1", "text"), ("page_store", "link", "a", "href"), ("pages", "name", "b", "text")]
    assert set(map(tuple, extract_fields_by_spec(spark, out_dir, specs).collect())) == {
        ("page_store", "u", "name", 1, "old"), ("page_store", "u", "link", 1, "/1"), ("page_store", "u", "link", 2, "/2"), ("pages", "7", "name", 1, "seven"),
    }
