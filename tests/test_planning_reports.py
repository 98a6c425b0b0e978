"""Crawl-planning reports agree with the jobs they summarize."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlframe.plans import discovery


def test_listing_yield_adds_up_to_discovery_summary(spark, sf_mid):
    by_depth = discovery.listing_yield_by_depth(spark, sf_mid).groupBy("site_id").agg(
        F.sum("listing_pages").alias("listing_pages"), F.sum("links").alias("links"), F.sum("new_urls").alias("u")
    )
    summary = discovery.discovery_summary(spark, sf_mid).where("listing_pages > 0 OR links > 0")
    joined = summary.join(by_depth, "site_id", "left").collect()
    assert joined
    for r in joined:
        assert r[1] == r[4] and r[2] == r[5] and r[3] == r[6], r


def test_schedule_span_matches_last_slot(spark, sf_mid):
    spans = {r.host: (r.pending, r.last_request) for r in discovery.host_schedule_span(spark, sf_mid).collect()}
    slots = discovery.space_requests(spark, sf_mid).groupBy("host").agg(
        F.count("*").alias("n"), F.max("not_before").alias("last")
    )
    got = {r.host: (r.n, r.last) for r in slots.collect()}
    assert spans == got
