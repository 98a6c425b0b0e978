"""The full extraction run for every site at once.

    sites + start_pages + page_store ──► listings ──► links ──► frontier
    responses ──► outcomes ──► response pages ─┐
    frontier + stored pages ◄──────────────────┘──► records (per profile) ──► rules
        ├─► valid records ──► JSON lines (+ optional CSV)
        ├─► rejects ──► JSON lines
        ├─► failures (listing, link, fetch, parse) ──► JSON lines
        └─► one run report per site, written after the data

Every site runs under its own profile; all sites share the same jobs, so a
run over one site or ten thousand has the same plan.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.columns import iso_utc_z
from crawlframe.operators import discovery as d
from crawlframe.operators import fetchlog, records
from crawlframe.operators.pages import CRAWL_FIELDS, parsed_pages
from crawlframe.operators.rules import check_by_rules
from crawlframe.plans.discovery import Discovery
from crawlframe.profiles import PROFILES
from crawlframe.session import output_dir, stash
from crawlframe.sources import sinks

RUN_START = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)

VALID_COLUMNS = ["site_id"] + records.RECORD_FIELDS
FAILURE_COLUMNS = ["site_id", "url", "stage", "reason"]


class CrawlRun:
    """One run over every site of a dataset; DataFrames are built lazily."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_start: dt.datetime = RUN_START, disc: Discovery | None = None
    ):
        """``disc``, when given, is the discovery state to run on, with pages of its own."""
        self.spark = spark
        self.run_start = run_start
        self.disc = disc or Discovery(spark, data_dir)
        self.t = self.disc.t
        self.outcomes = fetchlog.resolve_attempts(self.t.responses, self.t.sites)
        self._detail = None
        self._checked = None
        self._failures = None

    # --- pages -----------------------------------------------------------

    @property
    def response_pages(self) -> DataFrame:
        """Parsed pages from the winning 200 responses of URLs the store lacks."""
        fetched = fetchlog.responses_to_pages(self.t.responses, self.outcomes)
        fresh = fetched.join(self.disc.pages.select("url"), "url", "left_anti")
        return parsed_pages(fresh.select("url", "html", "fetched_at"), CRAWL_FIELDS, source="response", templates=self.t.templates)

    @property
    def all_pages(self) -> DataFrame:
        """A page per URL: the stored page, else the page from the fetch log.

        Only the parse fields that records need are kept, so the join with the
        frontier shuffles and stores no link lists.
        """
        both = self.disc.pages.withColumn("source", F.lit("store")).unionByName(self.response_pages)
        return both.select("url", "fetched_at", "source", records.record_parse(F.col("f")).alias("f"))

    @property
    def frontier(self) -> DataFrame:
        return self.disc.crawl_frontier

    @property
    def detail(self) -> DataFrame:
        """Every frontier URL with its profile and its page (null when there is none)."""
        if self._detail is None:
            profiles = self.t.sites.select("site_id", "profile")
            self._detail = stash(
                self.frontier.join(profiles, "site_id").join(self.all_pages, "url", "left"), "detail"
            )
        return self._detail

    # --- records ---------------------------------------------------------

    @property
    def parse_failed(self) -> F.Column:
        return (F.col("profile") == "a") & ~F.col("f.has_container")

    @property
    def checked(self) -> DataFrame:
        """Records of every frontier URL with a page and no parse failure, with violations."""
        if self._checked is None:
            rows = self.detail.where(F.col("f").isNotNull() & ~self.parse_failed)
            built = records.records_for_profiles(
                rows.select("site_id", "profile", "url", "source_page", "fetched_at", "f")
            )
            # Records are small next to the pages they come from; every sink reads them.
            self._checked = stash(built.drop("has_container"), "checked_records")
        return self._checked

    @property
    def valid(self) -> DataFrame:
        return self.checked.where(F.size("violations") == 0).select(*VALID_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.checked.where(F.size("violations") > 0).select(
            "site_id", F.col("product_url").alias("url"), F.array_join("violations", ";").alias("reason")
        )

    # --- failures --------------------------------------------------------

    @property
    def failures(self) -> DataFrame:
        """Listing, link, fetch and parse failures; a URL failing twice appears twice."""
        if self._failures is None:
            self._failures = stash(self._build_failures(), "failures")
        return self._failures

    def _build_failures(self) -> DataFrame:
        listing = self.disc.unstored_listings.select(
            "site_id", "url", F.lit("listing").alias("stage"), F.lit("not_stored").alias("reason")
        )
        link = (
            self.disc.item_rows.where(F.col("url").isNull())
            .select("site_id", F.col("href").alias("url"), F.lit("link").alias("stage"), F.lit("bad_href").alias("reason"))
        )
        outcome = self.outcomes.select("url", F.col("outcome").alias("_outcome"))
        fetch = (
            self.detail.where(F.col("f").isNull())
            .join(outcome, "url", "left")
            .select(
                "site_id",
                "url",
                F.lit("fetch").alias("stage"),
                F.coalesce("_outcome", F.lit("not_fetched")).alias("reason"),
            )
        )
        parse = self.detail.where(F.col("f").isNotNull() & self.parse_failed).select(
            "site_id", "url", F.lit("parse").alias("stage"), F.lit("missing_container").alias("reason")
        )
        return listing.unionByName(link).unionByName(fetch).unionByName(parse)

    # --- report ----------------------------------------------------------

    def counters(self) -> DataFrame:
        """Per-site counters of the run (no clock values)."""
        start = F.lit(self.run_start)
        listings = (
            self.disc.listings.where("stored")
            .join(self.disc.pages.select("url", "fetched_at"), "url", "left")
            .groupBy("site_id")
            .agg(
                F.count("*").alias("listing_pages"),
                F.count_if(F.col("fetched_at") < start).alias("_listing_hits"),
            )
        )
        details = self.detail.groupBy("site_id").agg(
            F.count_if(F.col("f").isNotNull()).alias("_detail_loaded"),
            F.count_if(F.col("source") == "response").alias("_from_log"),
            F.count_if(F.col("f").isNull()).alias("_fetch_failed"),
            F.count_if((F.col("source") == "store") & (F.col("fetched_at") < start)).alias("_detail_hits"),
        )
        valid = self.valid.groupBy("site_id").agg(F.count("*").alias("valid_records"))
        invalid = self.rejects.groupBy("site_id").agg(F.count("*").alias("invalid_records"))
        failed = self.failures.groupBy("site_id").agg(F.count("*").alias("failed_pages"))

        def z(c: str):
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

        joined = self.t.sites.select("site_id", "host", "profile", "user_agent")
        for part in (listings, details, valid, invalid, failed):
            joined = joined.join(part, "site_id", "left")
        counted = joined.select(
            "site_id",
            "profile",
            "host",
            "user_agent",
            z("listing_pages").alias("listing_pages"),
            (z("listing_pages") + z("_detail_loaded")).alias("pages_loaded"),
            (z("_from_log") + z("_fetch_failed")).alias("cache_misses"),
            (z("_listing_hits") + z("_detail_hits")).alias("cache_hits"),
            z("valid_records").alias("valid_records"),
            z("invalid_records").alias("invalid_records"),
            z("failed_pages").alias("failed_pages"),
        )
        pages_fetched = F.col("listing_pages")
        for name, profile in PROFILES.items():
            pages_fetched = F.when(F.col("profile") == name, F.col(profile.pages_fetched)).otherwise(pages_fetched)
        return counted.withColumn("pages_fetched", pages_fetched)

    def report(self, counters: DataFrame, started: dt.datetime, finished: dt.datetime) -> DataFrame:
        """The run report rows: counters plus the run's own times, target and user agent."""
        seconds = (finished - started).total_seconds()
        duration = F.lit(seconds)
        for name, profile in PROFILES.items():
            duration = F.when(F.col("profile") == name, F.round(F.lit(seconds), profile.duration_decimals)).otherwise(
                duration
            )
        return counters.select(
            "site_id",
            iso_utc_z(F.lit(started)).alias("start_time"),
            iso_utc_z(F.lit(finished)).alias("finished_at"),
            duration.cast("double").alias("duration_seconds"),
            "pages_fetched",
            "cache_hits",
            "valid_records",
            "invalid_records",
            "failed_pages",
            "listing_pages",
            "pages_loaded",
            "cache_misses",
            F.concat(F.lit("https://"), F.col("host")).alias("target"),
            "user_agent",
        )

    # --- sinks -----------------------------------------------------------

    def write(self, out_dir: str, csv: bool = False) -> dict[str, str]:
        """Writes records, optional CSV, rejects and failures, then the report.

        Returns the folder of each output.
        """
        started = dt.datetime.now(dt.timezone.utc)
        wall = time.monotonic()
        paths = {
            "records": f"{out_dir}/records",
            "rejects": f"{out_dir}/errors",
            "failures": f"{out_dir}/failures",
            "report": f"{out_dir}/run_report",
        }
        sinks.write_records_json(self.valid, paths["records"])
        if csv:
            paths["csv"] = f"{out_dir}/records_csv"
            sinks.write_records_csv(self.valid, paths["csv"])
        sinks.write_json(self.rejects, paths["rejects"])
        sinks.write_json(self.failures, paths["failures"])
        counters = stash(self.counters(), "run_counters")
        finished = started + dt.timedelta(seconds=time.monotonic() - wall)
        sinks.write_json(self.report(counters, started, finished).coalesce(1), paths["report"])
        return paths


def _run(spark: SparkSession, data_dir: str, csv: bool = False) -> tuple[CrawlRun, dict[str, str]]:
    run = CrawlRun(spark, data_dir)
    return run, run.write(output_dir(spark, "crawl"), csv=csv)


def crawl_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full run for every site; returns its valid records after writing all outputs."""
    run, _ = _run(spark, data_dir, csv=True)
    return run.valid


def crawl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of the full run, with their violation codes."""
    run = CrawlRun(spark, data_dir)
    sinks.write_json(run.rejects, output_dir(spark, "rejects"))
    return run.rejects


def crawl_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed page of the full run: listing, link, fetch and parse stages."""
    run = CrawlRun(spark, data_dir)
    sinks.write_json(run.failures, output_dir(spark, "failures"))
    return run.failures


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run report per site, read back from the report written after the data."""
    _, paths = _run(spark, data_dir)
    return spark.read.json(paths["report"]).select(
        F.col("site_id").cast("bigint"),
        "start_time",
        "finished_at",
        F.col("duration_seconds").cast("double"),
        *[F.col(c).cast("bigint") for c in (
            "pages_fetched", "cache_hits", "valid_records", "invalid_records", "failed_pages",
            "listing_pages", "pages_loaded", "cache_misses",
        )],
        "target",
        "user_agent",
    )


def failure_summary(spark: SparkSession, data_dir: str, listed: int = 100) -> DataFrame:
    """Per site: failure count, run status and the first failed URLs in code-point order."""
    run = CrawlRun(spark, data_dir)
    fails = run.failures
    counts = fails.groupBy("site_id").agg(F.count("*").alias("failed_count"))
    # Only the first ``listed`` distinct URLs of a site are gathered. The
    # row-number filter is planned as a group limit that also runs before the
    # shuffle, so a site with many failures never ships them all to one task.
    ranked = (
        fails.select("site_id", "url")
        .where(F.col("url").isNotNull())
        .distinct()
        .withColumn("_r", F.row_number().over(Window.partitionBy("site_id").orderBy("url")))
        .where(F.col("_r") <= listed)
        .groupBy("site_id")
        .agg(F.array_sort(F.collect_list("url")).alias("failed_urls"))
    )
    return (
        run.t.sites.select("site_id")
        .join(counts, "site_id", "left")
        .join(ranked, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count"),
            (F.coalesce("failed_count", F.lit(0)) == 0).alias("ok"),
            F.coalesce("failed_urls", F.array().cast("array<string>")).alias("failed_urls"),
        )
    )


def rejection_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per site and violation code."""
    rejects = CrawlRun(spark, data_dir).rejects
    return (
        rejects.select("site_id", F.explode(F.split("reason", ";")).alias("code"))
        .groupBy("site_id", "code")
        .agg(F.count("*").alias("rejects"))
    )


def orphan_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored product pages that no site's frontier links to any more."""
    run = Discovery(spark, data_dir)
    products = run.pages.where(F.col("f.has_container")).select("url", "fetched_at")
    linked = run.crawl_frontier.select("url")
    return products.join(linked, "url", "left_anti").select(
        "url", F.lower(F.regexp_extract("url", r"//([^/]*)", 1)).alias("host"), "fetched_at"
    )


def resume_pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a stopped run: the URLs still to request and the attempt each resumes at."""
    run = CrawlRun(spark, data_dir)
    wanted = (
        run.frontier.select("site_id", "url")
        .unionByName(run.disc.unstored_listings)
        .distinct()
    )
    stored = run.t.page_store.select("url").distinct()
    outcomes = run.outcomes.select("url", "outcome", "attempts_used")
    return (
        wanted.join(stored, "url", "left_anti")
        .join(outcomes, "url", "left")
        .where(F.col("outcome").isNull() | (F.col("outcome") == "retry"))
        .select(
            "site_id",
            "url",
            F.when(F.col("outcome").isNull(), F.lit(1))
            .otherwise(F.coalesce("attempts_used", F.lit(0)) + 1)
            .cast("int")
            .alias("next_attempt"),
        )
    )


def compare_shops(valid: DataFrame) -> DataFrame:
    """Products that at least two sites sell, matched by title without regard to case and spacing.

    A site's price is its lowest. Of equally cheap records the one of the smallest site and URL is named.
    """
    key = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    offer = F.struct("price_gbp", "site_id", "product_url")
    shops = valid.withColumn("title_key", key).where("title_key != ''").groupBy("title_key", "site_id").agg(F.min(offer).alias("best"))
    return (
        shops.groupBy("title_key")
        .agg(F.count("*").alias("shops"), F.max("best.price_gbp").alias("highest_price"), F.min("best").alias("best"))
        .where("shops >= 2")
        .select(
            "title_key",
            "shops",
            F.col("best.price_gbp").alias("lowest_price"),
            "highest_price",
            F.col("best.site_id").alias("cheapest_site_id"),
            F.col("best.product_url").alias("cheapest_url"),
        )
    )


def compare_prices_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that several shops sell in this run, and which shop is cheapest."""
    return compare_shops(CrawlRun(spark, data_dir).valid)


# The rules of ``crawl_with_own_rules`` unless the caller has others: site (null for all), field, kind and argument.
OWN_RULES = [
    (None, "title", "max_length", "100"),
    (None, "product_url", "starts_with", "https://"),
    (None, "rating_text", "one_of", "One/Two/Three/Four/Five"),
    (None, "description", "required", None),
    (1, "price_gbp", "between", "1 and 100"),
]


def crawl_with_own_rules(spark: SparkSession, data_dir: str, rules: list[tuple] | None = None, out_dir: str | None = None) -> DataFrame:
    """The full run's valid records checked by the caller's own rules as well; kept and rejected ones go to separate files."""
    rows = [(n, *rule) for n, rule in enumerate(OWN_RULES if rules is None else rules)]
    table = spark.createDataFrame(rows, "rule int, site_id long, field string, kind string, argument string")
    checked = stash(check_by_rules(CrawlRun(spark, data_dir).valid, table), "own_rules")
    out_dir, clean = out_dir or output_dir(spark, "crawl_with_own_rules"), F.size("violations") == 0
    reason = F.when(~clean, F.array_join("violations", ";")).alias("reason")
    sinks.write_records_json(checked.where(clean), f"{out_dir}/records")
    sinks.write_json(checked.where(~clean).select("site_id", "product_url", reason), f"{out_dir}/errors")
    return checked.select("site_id", "product_url", F.when(clean, "valid").otherwise("invalid").alias("outcome"), reason)
