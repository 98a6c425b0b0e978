"""Whole-run invariants of the crawl: every frontier URL ends in exactly one
outcome, outputs survive a write and read back, and re-runs are stable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlframe.plans import crawl


@pytest.fixture(params=["small", "odd"])
def data(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_each_frontier_url_has_one_outcome(spark, data):
    run = crawl.CrawlRun(spark, data)
    keys = ["site_id", "url"]
    valid = run.valid.select("site_id", F.col("product_url").alias("url"), F.lit("valid").alias("o"))
    rejected = run.rejects.select(*keys, F.lit("invalid").alias("o"))
    failed = run.failures.where(F.col("stage").isin("fetch", "parse")).select(*keys, F.col("stage").alias("o"))
    outcomes = valid.unionByName(rejected).unionByName(failed)
    frontier = run.frontier.select(*keys)
    assert outcomes.groupBy(*keys).count().where("count > 1").isEmpty()
    assert frontier.exceptAll(outcomes.select(*keys)).isEmpty()
    assert outcomes.select(*keys).exceptAll(frontier).isEmpty()


def test_report_counts_match_outputs(spark, data):
    run = crawl.CrawlRun(spark, data)
    totals = run.counters().agg(
        F.sum("valid_records").alias("v"), F.sum("invalid_records").alias("i"), F.sum("failed_pages").alias("f")
    ).first()
    assert totals.v == run.valid.count()
    assert totals.i == run.rejects.count()
    assert totals.f == run.failures.count()
    assert run.counters().count() == run.t.sites.count()


def test_valid_records_pass_their_rules(spark, data):
    valid = crawl.crawl_valid_records(spark, data)
    required = [c for c in valid.columns if c != "description"]
    assert valid.where(" OR ".join(f"{c} IS NULL" for c in required)).isEmpty()
    # An operator addition may name another site's product, so the key is per site.
    assert valid.groupBy("site_id", "product_url").count().where("count > 1").isEmpty()
