"""A full run that first finds again every page that earlier runs fetched or cached.

Listings count too: a listing page that exists only in the request log or the old page cache lets its chain go on and
brings its products into the frontier.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.columns import host_of, page_cache_key
from crawlframe.operators import fetchlog
from crawlframe.operators.pages import CRAWL_FIELDS, parsed_pages
from crawlframe.plans.crawl import RUN_START, CrawlRun
from crawlframe.plans.discovery import Discovery
from crawlframe.session import output_dir, stash
from crawlframe.sources import cache_files as cache
from crawlframe.sources import sinks
from crawlframe.sources.tables import CrawlTables, tables


def pages_with_urls(t: CrawlTables) -> DataFrame:
    """``url, html, fetched_at, page_from`` of pages that the store lacks, from the log or else the JSON envelopes."""
    stored = t.page_store.where(F.length("html") > 0).select("url")
    log = fetchlog.responses_to_pages(t.responses, fetchlog.resolve_attempts(t.responses, t.sites))
    envelopes = cache.read_cache_envelopes(t.cache_files)
    both = log.select("url", "html", "fetched_at", F.lit(0).alias("_rank")).unionByName(
        envelopes.select("url", "html", "fetched_at", F.lit(1).alias("_rank"))
    )
    return (
        both.where(F.length("html") > 0)
        .join(stored, "url", "left_anti")
        .groupBy("url")
        .agg(F.min(F.struct("_rank", "fetched_at", "html")).alias("p"))
        .select("url", "p.html", "p.fetched_at", F.when(F.col("p._rank") == 0, "log").otherwise("cache").alias("page_from"))
    )


def linked_urls(pages: DataFrame) -> DataFrame:
    """Every URL that parsed pages link to as a product or as the next listing."""
    return pages.select(F.explode(F.concat("f.item_urls", F.array("f.next_url"))).alias("url")).where("url is not null")


def html_files_of(urls: DataFrame, t: CrawlTables) -> DataFrame:
    """``url, html`` of the HTML cache files named for ``urls`` under the naming scheme of each URL's site."""
    hosted = urls.distinct().withColumn("host", host_of("url")).join(fetchlog.host_policies(t.sites), "host")
    named = hosted.select("url", page_cache_key("url", "host", "profile").alias("path"))
    files = t.cache_files.where(F.col("path").endswith(".html") & (F.length("content") > 0))
    return named.join(files, "path").select("url", F.col("content").alias("html"))


def find_saved_pages(t: CrawlTables, run_start: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """All pages parsed, and the rows found outside the store (``url, html, fetched_at, page_from``).

    An HTML file does not say its URL, so it is found once a known page links there. Its own links are then looked up in
    turn, which takes as many rounds as there are such files in a row. Each round handles only the pages of the last.
    """
    found = stash(pages_with_urls(t), "saved_pages")
    parsed = stash(parsed_pages(t.page_store.unionByName(found.drop("page_from")), CRAWL_FIELDS, templates=t.templates), "parsed_pages")
    wanted = linked_urls(parsed).unionByName(t.start_pages.select("url")).unionByName(t.url_additions.select("url"))
    while True:
        files = html_files_of(wanted.join(parsed.select("url"), "url", "left_anti"), t)
        files = stash(files.select("*", F.lit(run_start).alias("fetched_at"), F.lit("cache").alias("page_from")), "saved_pages")
        if files.isEmpty():
            break
        fresh = stash(parsed_pages(files, CRAWL_FIELDS, templates=t.templates), "parsed_pages")
        found, parsed, wanted = found.unionByName(files), parsed.unionByName(fresh), linked_urls(fresh)
    return parsed.withColumn("fetched_at", F.coalesce("fetched_at", F.lit(run_start))), found


def crawl_with_saved_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None, additions_path: str | None = None) -> DataFrame:
    """One row per frontier URL: where its page came from, and the record, rejection or failure it led to.

    Pages found in the log or the cache are added to the page store, never in place of a stored page. Records, rejects,
    failures and the run reports overwrite those in ``out_dir``.
    """
    t = tables(spark, data_dir)
    if additions_path:
        t.page_store = sinks.read_page_store(spark, t.read("page_store"), additions_path)
    additions_path = additions_path or output_dir(spark, "page_store_additions")
    parsed, found = find_saved_pages(t, RUN_START)
    sinks.append_pages(found, f"{additions_path}/saved-{uuid.uuid4().hex[:12]}")
    run = CrawlRun(spark, data_dir, disc=Discovery(spark, data_dir, store=t.page_store, pages=parsed))
    run.write(out_dir or output_dir(spark, "crawl_with_saved_pages"))

    keys = ["site_id", "url"]
    built = run.checked.select(
        "site_id", F.col("product_url").alias("url"), "title", "price_gbp", "fetched_at", F.array_join("violations", ";").alias("_codes")
    )
    failed = run.failures.where(F.col("stage").isin("fetch", "parse")).select(*keys, F.col("reason").alias("_failure"))
    rows = run.detail.select(*keys, "source_page", F.col("f").isNotNull().alias("_has_page"))
    rows = rows.join(found.select("url", "page_from"), "url", "left").join(built, keys, "left").join(failed, keys, "left")
    return rows.select(
        *keys,
        "source_page",
        F.when(F.col("_has_page"), F.coalesce("page_from", F.lit("store"))).alias("page_from"),
        F.when(F.col("_failure").isNotNull(), "failed").when(F.col("_codes") != "", "invalid").otherwise("valid").alias("outcome"),
        F.coalesce("_failure", F.nullif("_codes", F.lit(""))).alias("reason"),
        "title",
        "price_gbp",
        "fetched_at",
    )
