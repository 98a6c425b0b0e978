"""Jobs that discover listing pages, product links and the frontier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.columns import canonical_url, price_first_number
from crawlframe.operators import discovery as d
from crawlframe.operators import fetchlog
from crawlframe.operators.pages import CRAWL_FIELDS, parsed_pages, stored_pages
from crawlframe.session import output_dir, stash
from crawlframe.sources.sinks import write_json
from crawlframe.sources.tables import CrawlTables, tables

LOOKUP_RUN_START = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
SCHEDULE_START = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)


class Discovery:
    """Shared discovery state of one dataset: parsed pages, listings and links.

    The parsed pages are a written table because the pagination walk, the link
    extraction and the detail lookups all read them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: DataFrame | None = None,
        pages: DataFrame | None = None,
        before: Discovery | None = None,
    ):
        """``pages``, when given, are the already parsed pages of ``store``.

        ``before`` is the discovery of the same dataset when the store had fewer pages: its listing chains are
        continued, and only listing pages that are new since then are searched for links.
        """
        self.t: CrawlTables = tables(spark, data_dir)
        if pages is None:
            pages = stored_pages(self.t, CRAWL_FIELDS) if store is None else stash(parsed_pages(store, CRAWL_FIELDS, templates=self.t.templates), "parsed_pages")
        self.store = self.t.page_store if store is None else store
        self.pages = pages
        self.before = before
        self._walk = None
        self._listings = None
        self._items = None
        self._frontier = None

    @property
    def walk(self) -> DataFrame:
        if self._walk is None:
            if self.before is None:
                walk = d.follow_pagination(self.t.start_pages, self.t.sites, self.pages)
            else:
                walk = d.continue_pagination(self.before.walk, self.t.start_pages, self.t.sites, self.pages)
            self._walk = stash(walk, "walk")
        return self._walk

    @property
    def fixed(self) -> DataFrame:
        return d.select_fixed_listings(self.t.start_pages, self.t.sites, self.pages)

    @property
    def listings(self) -> DataFrame:
        if self._listings is None:
            fixed = self.fixed.select(
                "site_id", "start_ord", F.lit(1).alias("depth"), "url", F.col("found").alias("stored")
            )
            self._listings = stash(self.walk.unionByName(fixed), "listings")
        return self._listings

    @property
    def item_rows(self) -> DataFrame:
        """Every item anchor of every stored listing page, resolved or not."""
        if self._items is None:
            listings = self.listings.where("stored")
            if self.before is not None:
                searched = self.before.listings.where("stored")
                listings = listings.join(searched, ["site_id", "start_ord", "depth", "url"], "left_anti")
            found = stash(d.item_link_rows(listings, self.pages), "item_links")
            self._items = found if self.before is None else self.before.item_rows.unionByName(found)
        return self._items

    @property
    def link_rows(self) -> DataFrame:
        """Resolved item links of every stored listing page."""
        return self.item_rows.where(F.col("url").isNotNull()).drop("href")

    @property
    def frontier_exact(self) -> DataFrame:
        return d.dedupe_links_exact(self.link_rows)

    @property
    def crawl_frontier(self) -> DataFrame:
        if self._frontier is None:
            frontier = d.crawl_frontier(self.link_rows, self.t.url_additions, self.t.start_pages, self.t.sites)
            self._frontier = stash(frontier, "frontier")
        return self._frontier

    @property
    def unstored_listings(self) -> DataFrame:
        return self.listings.where(~F.col("stored")).select("site_id", "url")


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages walked by next links from every follow-next start page, up to each site's cap."""
    return Discovery(spark, data_dir).walk


def full_pagination_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing chains followed with no page cap until each one ends."""
    run = Discovery(spark, data_dir)
    return d.follow_pagination(run.t.start_pages, run.t.sites, run.pages, capped=False)


def pagination_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each start page's chain went and why it stopped."""
    run = Discovery(spark, data_dir)
    starts = d.distinct_start_pages(run.t.start_pages, run.t.sites, ("a", "c"))
    return d.chain_report(run.walk, starts, run.pages)


def select_fixed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-list sites' start pages used as listing pages; unstored ones are recorded."""
    return Discovery(spark, data_dir).fixed


def dedupe_links_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link per exact URL per site; the first source page and position win."""
    return Discovery(spark, data_dir).frontier_exact


def dedupe_links_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link per canonical URL per site: the last spelling, the first source page."""
    return d.dedupe_links_canonical(Discovery(spark, data_dir).link_rows).select(
        "site_id", "canonical_url", "url", "source_page"
    )


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages, links and unique URLs per site."""
    run = Discovery(spark, data_dir)
    return d.discovery_summary(run.t.sites, run.listings, run.link_rows)


def order_by_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's deduplicated links ranked by where they were first found."""
    return d.rank_by_discovery(Discovery(spark, data_dir).frontier_exact)


def add_extra_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator-supplied URLs appended to each site's frontier."""
    run = Discovery(spark, data_dir)
    return d.add_extra_urls(run.frontier_exact, run.t.url_additions, run.t.start_pages)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's product URLs, deduplicated the way its profile requires.

    Listing pages that are not stored are written to the failure files.
    """
    run = Discovery(spark, data_dir)
    missing = run.unstored_listings.select("site_id", "url", F.lit("listing").alias("stage"), F.lit("not_stored").alias("reason"))
    write_json(missing, f"{output_dir(spark, 'crawl_frontier')}/failures")
    return run.crawl_frontier


def cross_listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product URLs linked from more than one listing page of a site."""
    rows = Discovery(spark, data_dir).link_rows
    return (
        rows.groupBy("site_id", "url")
        .agg(
            F.count_distinct("source_page").alias("listing_pages"),
            F.count("*").alias("links"),
            F.min(F.struct(*d.ORDER, "source_page")).alias("first"),
        )
        .where(F.col("listing_pages") >= 2)
        .select("site_id", "url", "listing_pages", "links", F.col("first.source_page").alias("first_source"))
    )


def lookup_pages(spark: SparkSession, data_dir: str, run_start: dt.datetime = LOOKUP_RUN_START) -> DataFrame:
    """The stored page of every frontier URL, with cache hits and missing pages marked."""
    run = Discovery(spark, data_dir)
    times = run.pages.select("url", "fetched_at")
    joined = run.frontier_exact.select("site_id", "url", "source_page").join(times, "url", "left")
    missing = F.col("fetched_at").isNull()
    return joined.select(
        "site_id",
        "url",
        "source_page",
        "fetched_at",
        F.coalesce(F.col("fetched_at") < F.lit(run_start), F.lit(False)).alias("cache_hit"),
        F.when(missing, "failed").otherwise("stored").alias("outcome"),
        F.when(missing, "fetch").alias("stage"),
        F.when(missing, "not_fetched").alias("reason"),
    )


def pending(run: Discovery) -> DataFrame:
    """Frontier and unstored listing URLs with no stored page, with their kind."""
    detail = run.frontier_exact.select("site_id", "url", F.lit("detail").alias("kind"))
    listing = run.unstored_listings.select("site_id", "url", F.lit("listing").alias("kind"))
    wanted = detail.unionByName(listing).groupBy("site_id", "url").agg(F.max("kind").alias("kind"))  # listing wins
    return wanted.join(run.pages.select("url"), "url", "left_anti").select("site_id", "url", "kind")


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier URLs that still need a request because no page is stored for them."""
    return pending(Discovery(spark, data_dir))


def space_requests(spark: SparkSession, data_dir: str, start: dt.datetime = SCHEDULE_START) -> DataFrame:
    """A not-before time for every pending URL, keeping each host's requests apart."""
    run = Discovery(spark, data_dir)
    return fetchlog.space_requests(pending(run), run.t.sites, F.lit(start))


# Sites below this many distinct URLs are counted exactly; larger ones by sketch.
EXACT_BELOW = 1000
SKETCH_RSD = 0.01


def approx_unique_urls_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct link URLs per site: a HyperLogLog++ sketch for large sites, exact for small ones.

    The sketch pass aggregates map-side, so large sites never shuffle their URL
    sets; only sites whose estimate is near or below the exact threshold are
    recounted exactly.
    """
    run = Discovery(spark, data_dir)
    rows = run.link_rows  # read from the written link table; both passes re-read it
    sketch = rows.groupBy("site_id").agg(
        F.count("*").alias("links"), F.approx_count_distinct("url", SKETCH_RSD).alias("approx")
    )
    small = sketch.where(F.col("approx") < EXACT_BELOW * 1.1).select("site_id")
    exact = (
        rows.join(small, "site_id", "left_semi").groupBy("site_id").agg(F.count_distinct("url").alias("exact"))
    )
    return (
        run.t.sites.select("site_id")
        .join(sketch, "site_id", "left")
        .join(exact, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("exact", "approx", F.lit(0)).cast("bigint").alias("approx_unique_urls"),
            F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        )
    )


def listing_yield_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and listing depth: stored listing pages read, links found and URLs first found there.

    A URL is new at the depth of its first link, the same link that exact
    deduplication keeps, so a site's new URLs over all depths add up to its
    unique URLs. A depth that keeps adding links but no new URLs is a sign
    that the site's page cap can come down.
    """
    run = Discovery(spark, data_dir)
    keys = ["site_id", "depth"]
    pages_at = run.listings.where("stored").groupBy(*keys).agg(F.count("*").alias("listing_pages"))
    links_at = run.link_rows.groupBy(*keys).agg(F.count("*").alias("links"))
    new_at = run.frontier_exact.groupBy(*keys).agg(F.count("*").alias("new_urls"))
    joined = pages_at.join(links_at, keys, "full").join(new_at, keys, "full")
    return joined.select(
        "site_id",
        F.col("depth").cast("int").alias("depth"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listing_pages", "links", "new_urls")],
    )


def host_schedule_span(spark: SparkSession, data_dir: str, start: dt.datetime = SCHEDULE_START) -> DataFrame:
    """Per host: how many requests are pending and when the last may go out under the host's gap.

    The same schedule as ``space_requests``: slot n of a host goes out at
    ``start + (n - 1) * gap``. Here only the count per host is needed, so the
    rows aggregate map-side and no host's URLs are ever ranked in one place.
    """
    run = Discovery(spark, data_dir)
    hosted = fetchlog.with_host(pending(run), run.t.sites)
    per_host = hosted.groupBy("host").agg(
        F.count("*").alias("pending"), F.max("min_gap_s").alias("min_gap_s")
    )
    span_us = F.round((F.col("pending") - 1) * F.col("min_gap_s") * 1e6).cast("bigint")
    begin = F.lit(start).cast("timestamp")
    return per_host.select(
        "host",
        "pending",
        "min_gap_s",
        begin.alias("first_request"),
        F.timestamp_micros(F.unix_micros(begin) + span_us).alias("last_request"),
        (span_us / 1e6).alias("span_s"),
    )


def lost_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listing pages that no site's crawl reaches, why, and how many products are lost with them.

    ``cap`` means that only a site's page cap hides the page; ``no_path`` that no chain of stored pages leads to it.
    """
    run = Discovery(spark, data_dir)
    lost = run.pages.where(F.size("f.item_hrefs") > 0).join(run.listings.select("url"), "url", "left_anti")
    closure = d.follow_pagination(run.t.start_pages, run.t.sites, run.pages, capped=False)
    capped = closure.select("url", F.lit("cap").alias("cause")).distinct()
    known = run.crawl_frontier.select(canonical_url("url").alias("product"), F.lit(True).alias("known")).distinct()
    products = lost.select("url", F.explode("f.item_urls").alias("product")).where("product is not null")
    counts = (
        products.select("url", canonical_url("product").alias("product"))
        .distinct()
        .join(known, "product", "left")
        .groupBy("url")
        .agg(F.count("*").alias("products"), F.count_if(F.col("known").isNull()).alias("lost_products"))
    )
    return lost.select("url").join(capped, "url", "left").join(counts, "url", "left").select(
        "url",
        F.coalesce("cause", F.lit("no_path")).alias("cause"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("products", "lost_products")],
    )


def check_listed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the price that a shop's listing pages show for a product is the one on the product's own page.

    The most recently fetched listing page counts. Different prices point to an out-of-date copy of one of the two pages;
    ``no_page`` marks products whose own page was never stored.
    """
    run = Discovery(spark, data_dir)
    shown = stored_pages(run.t, ["item_urls", "item_price_texts"]).select(
        "url", "fetched_at", F.posexplode(F.arrays_zip("f.item_urls", "f.item_price_texts")).alias("pos", "item")
    )
    latest_first = [-F.col(c) for c in d.ORDER]
    listed = (
        run.listings.where("stored")
        .join(shown.where("item.item_urls is not null"), "url")
        .groupBy("site_id", canonical_url("item.item_urls").alias("canonical_url"))
        .agg(F.max_by(F.struct("url", "item.item_price_texts", "fetched_at"), F.struct("fetched_at", *latest_first)).alias("l"))
    )
    page = F.struct("fetched_at", F.when(F.col("f.has_container"), F.col("f.price_text")).alias("price_text"))
    products = (
        stored_pages(run.t, ["has_container", "price_text"])
        .groupBy(canonical_url("url").alias("canonical_url"))
        .agg(F.min_by(page, F.struct("fetched_at", "url")).alias("p"))
    )
    listing_price, product_price = F.col("listing_price"), F.col("product_price")
    status = (
        F.when(F.col("p").isNull(), "no_page")
        .when(listing_price.isNull() | product_price.isNull(), "no_price")
        .otherwise(F.when(listing_price == product_price, "same").otherwise("different"))
    )
    prices = {"listing_price": price_first_number("l.item_price_texts"), "product_price": price_first_number("p.price_text")}
    return listed.join(products, "canonical_url", "left").withColumns(prices).select(
        "site_id",
        "canonical_url",
        F.col("l.url").alias("listing_url"),
        "listing_price",
        F.col("l.fetched_at").alias("listed_at"),
        "product_price",
        F.col("p.fetched_at").alias("fetched_at"),
        status.alias("status"),
    )


def stale_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages last fetched before every stored product page they link to: candidates for a new fetch."""
    run = Discovery(spark, data_dir)
    fetched = run.store.where(F.length("html") > 0).groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    listed = run.listings.where("stored").select("site_id", "url").distinct()
    items = run.pages.select("url", F.explode(F.array_distinct("f.item_urls")).alias("item"))
    times = fetched.select(F.col("url").alias("item"), F.col("fetched_at").alias("item_at"))
    linked = items.join(times, "item").groupBy("url").agg(F.min("item_at").alias("oldest_product_at"), F.count("*").alias("linked_pages"))
    return (
        listed.join(fetched, "url")
        .join(linked, "url")
        .where("fetched_at < oldest_product_at")
        .select("site_id", "url", "fetched_at", "oldest_product_at", "linked_pages")
    )
