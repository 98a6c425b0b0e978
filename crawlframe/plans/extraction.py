"""Jobs over the stored pages alone: fields, links, prices and rule checks.

Each job takes a Spark session and the folder holding the crawl tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.columns import (
    PRICE_RULES,
    canonical_url,
    host_of,
    iso_utc_offset,
    iso_utc_z,
    page_cache_key,
    price_first_number,
    price_strip,
    price_two_decimals,
)
from crawlframe.functions.udfs import resolve_url
from crawlframe.operators import discovery, records
from crawlframe.operators.pages import every_copy, spread_for_parsing, stored_pages
from crawlframe.operators.templates import read_template_fields
from crawlframe.profiles import PROFILES
from crawlframe.session import output_dir, stash
from crawlframe.sources import sinks
from crawlframe.sources.tables import tables


def _pages(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Every stored page with the named parse fields, by default those that records are built from."""
    return stored_pages(tables(spark, data_dir), list(fields or records.PARSE_FIELDS_FOR_RECORDS))


def raw_records(pages: DataFrame) -> DataFrame:
    """Default-spec fields per page; all five null when there is no container."""
    f = F.col("f")
    has = f["has_container"]
    fields = records.record_fields(f, PROFILES["a"])
    return pages.select(
        "url",
        "fetched_at",
        has.alias("has_container"),
        *[F.when(has, fields[k]).alias(k) for k in ("title", "price_text", "availability_text", "rating_text", "description")],
    )


def extract_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product fields of every stored page under the default spec, with a container flag."""
    return raw_records(_pages(spark, data_dir)).drop("fetched_at")


def extract_element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ``h1`` text inside the first product container, and page-wide."""
    return _pages(spark, data_dir, "title", "first_h1").select(
        "url", F.col("f.title").alias("scoped_text"), F.col("f.first_h1").alias("page_text")
    )


def extract_sibling_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first later sibling ``p`` of the description anchor (a div, or any tag)."""
    return _pages(spark, data_dir, "description_div", "description_any").select(
        "url",
        F.col("f.description_div").alias("anchor_div_text"),
        F.col("f.description_any").alias("anchor_any_text"),
    )


def extract_rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating word read both ways from the container's first star-rating paragraph."""
    tokens = F.col("f.rating_tokens")
    return (
        _pages(spark, data_dir, "has_container", "rating_tokens")
        .where(F.col("f.has_container"))
        .select(
            "url",
            F.get(tokens, 1).alias("second_token"),
            F.get(F.array_remove(tokens, F.lit("star-rating")), 0).alias("first_other"),
        )
    )


def item_links(pages: DataFrame) -> DataFrame:
    """``page_url, pos, href, url`` for every item anchor of every page."""
    return pages.select(
        F.col("url").alias("page_url"),
        F.posexplode(F.arrays_zip(F.col("f.item_hrefs").alias("href"), F.col("f.item_urls").alias("url"))).alias(
            "pos0", "item"
        ),
    ).select(
        "page_url",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("item.href").alias("href"),
        F.col("item.url").alias("url"),
    )


def extract_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product link of every stored page, in page order, resolved to absolute URLs."""
    return item_links(_pages(spark, data_dir, "item_hrefs", "item_urls"))


def next_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one next-page link per stored page, resolved against the page URL."""
    return discovery.next_page_edges(_pages(spark, data_dir, "next_found", "next_href", "next_url"))


# The fields of ``extract_fields_by_spec`` unless the caller has others: table, field, path and what to take.
FIELDS_BY_TABLE = [
    ("page_store", "name", "div.product_main h1", "text"),
    ("page_store", "upc", "table.table td", "text"),
    ("page_store", "description", "div#product_description ~ p", "text"),
    ("page_store", "link", "h3 a", "href"),
    ("pages", "name", "article h1", "text"),
    ("pages", "ad", "div.ad", "text"),
    ("pages", "link", "nav li a", "href"),
]


def extract_fields_by_spec(spark: SparkSession, data_dir: str, specs: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """One row per value that each table's own template finds on its pages, all in one pass."""
    t = tables(spark, data_dir)
    table = spark.createDataFrame(FIELDS_BY_TABLE if specs is None else specs, "source_table string, field string, path string, take string")
    stored = t.page_store.where(F.length("html") > 0).select(
        F.lit("page_store").alias("source_table"), F.col("url").alias("page"), "html", F.struct("fetched_at", F.xxhash64("html")).alias("_order")
    )
    raw = t.read("pages").select(F.lit("pages").alias("source_table"), F.col("page_id").cast("string").alias("page"), "html")
    found = read_template_fields(spread_for_parsing(stored.unionByName(raw, allowMissingColumns=True)), table, "source_table")
    # A stored URL's page is its earliest; the other table has one row for each page.
    chosen = found.groupBy("source_table", "page").agg(F.coalesce(F.min_by("values", "_order"), F.first("values")).alias("values"))
    return chosen.select("source_table", "page", F.explode("values").alias("v")).select("source_table", "page", "v.field", "v.pos", "v.value")


def split_malformed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without a product container become failed pages (stage 'parse'), written to the failure files."""
    has = F.col("f.has_container")
    pages = _pages(spark, data_dir, "has_container").select(
        "url",
        F.when(has, "parse_ok").otherwise("failed").alias("outcome"),
        F.when(~has, "parse").alias("stage"),
        F.when(~has, "missing_container").alias("reason"),
    )
    split = stash(pages, "split_pages")
    sinks.write_json(split.where("outcome = 'failed'").drop("outcome"), f"{output_dir(spark, 'split_malformed_pages')}/failures")
    return split


WATCHED_FIELDS = ["title", "price_text", "availability_text", "rating_text", "description"]


def watch_template_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field was found on the product pages that a shop served on a day; a sudden fall means a new template.

    ``change`` compares the share with that of the last day before on which pages were fetched. Pages without a fetch time
    belong to no day and are left out, and so are listing pages.
    """
    t = tables(spark, data_dir)
    products = raw_records(every_copy(t.page_store, t.templates).where("fetched_at is not null and not f.is_listing"))
    by_day = products.groupBy(host_of("url").alias("host"), F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("pages"), F.count_if("has_container").alias("container"), *[F.count(c).alias(c) for c in WATCHED_FIELDS]
    )
    fields = ["container", *WATCHED_FIELDS]
    long = by_day.unpivot(["host", "day", "pages"], fields, "field", "found").withColumn("share", F.col("found") / F.col("pages"))
    before = F.lag("share").over(Window.partitionBy("host", "field").orderBy("day"))
    return long.select("host", "day", "field", "pages", "found", "share", (F.col("share") - before).alias("change"))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor href made absolute against the URL of its page.

    The shared page parse lists raw hrefs only; resolution runs here, once
    per distinct (page, href), so the other jobs do not pay for it.
    """
    pages = _pages(spark, data_dir, "anchor_hrefs")
    anchors = (
        pages.select(F.col("url").alias("base"), F.explode("f.anchor_hrefs").alias("href"))
        .dropDuplicates(["base", "href"])
    )
    return anchors.select("base", "href", resolve_url("base", "href").alias("url"))


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known URL with its canonical form (no fragment, no trailing slashes)."""
    t = tables(spark, data_dir)
    urls = (
        t.page_store.select("url")
        .unionByName(t.url_additions.select("url"))
        .unionByName(t.responses.select("url"))
        .distinct()
    )
    return urls.select("url", canonical_url("url").alias("canonical_url"))


def page_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache file path of each stored page under its site's naming scheme."""
    t = tables(spark, data_dir)
    urls = t.page_store.select("url").distinct().withColumn("host", host_of("url"))
    return urls.join(t.sites.select("site_id", "host", "profile"), "host").select(
        "site_id", "url", page_cache_key("url", "host", "profile").alias("path")
    )


def stamp_fetched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored fetch time as ISO-8601 UTC text, with 'Z' and with '+00:00'."""
    t = tables(spark, data_dir)
    return (
        t.page_store.select("url", "fetched_at")
        .distinct()
        .select(
            "url",
            "fetched_at",
            iso_utc_z("fetched_at").alias("stamped_z"),
            iso_utc_offset("fetched_at").alias("stamped_offset"),
        )
    )


def store_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs stored more than once, and whether their copies differ."""
    store = tables(spark, data_dir).page_store
    return (
        store.groupBy("url")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.xxhash64("html"), F.sha2("html", 256)).alias("distinct_contents"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("conflict", F.col("distinct_contents") > 1)
    )


def _distinct_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir, "has_container", "price_text")
    return pages.select(F.when(F.col("f.has_container"), F.col("f.price_text")).alias("price_text")).distinct()


def clean_prices_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text to pounds by the first number-like run (the default rule)."""
    texts = _distinct_price_texts(spark, data_dir)
    return texts.select("price_text", price_first_number("price_text").alias("price_gbp"))


def clean_prices_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text to pounds by deleting everything but digits, '.' and '-'."""
    texts = _distinct_price_texts(spark, data_dir)
    return texts.select("price_text", price_strip("price_text").alias("price_gbp"))


def clean_prices_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text to pounds by the first 'digits.dd' match."""
    texts = _distinct_price_texts(spark, data_dir)
    return texts.select("price_text", price_two_decimals("price_text").alias("price_gbp"))


def validate_https_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct resolved product link checked for an absolute https URL."""
    urls = item_links(_pages(spark, data_dir, "item_hrefs", "item_urls")).where(F.col("url").isNotNull()).select("url").distinct()
    ok = F.col("url").startswith("https://")
    return urls.select("url", ok.alias("ok"), F.when(~ok, F.lit("product_url:https_url")).alias("violation"))


def page_records(pages: DataFrame) -> DataFrame:
    """Default-profile records of pages with a container, keyed by their own URL."""
    return records.build_records(
        pages.where(F.col("f.has_container")).withColumn("source_page", F.col("url")),
        PROFILES["a"],
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing non-description fields of each page's record, all listed."""
    checked = records.check_records(page_records(_pages(spark, data_dir)), replace(PROFILES["a"], rules=("required",)))
    return checked.select("url", "violations")


def validate_non_empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or empty fields under the strict rule sets."""
    strict = replace(PROFILES["a"], rules=("required", "non_empty"))
    checked = records.check_records(page_records(_pages(spark, data_dir)), strict)
    return checked.select("url", "violations")


def validate_non_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip-style prices below zero are flagged; zero passes."""
    texts = _distinct_price_texts(spark, data_dir).where(F.col("price_text").isNotNull())
    price = price_strip("price_text")
    return texts.select("price_text", price.alias("price_gbp")).select(
        "price_text",
        "price_gbp",
        F.when(F.col("price_gbp").isNull(), "price_gbp:required")
        .when(F.col("price_gbp") < 0, "price_gbp:at_least_0")
        .alias("violation"),
    )


def split_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record sent to the record or the reject files under the default rules, with a reason."""
    checked = stash(records.check_records(page_records(_pages(spark, data_dir)), PROFILES["a"]), "split_records")
    clean, out = F.size("violations") == 0, output_dir(spark, "split_valid_records")
    sinks.write_records_json(checked.where(clean), f"{out}/records")
    sinks.write_json(checked.where(~clean).select("url", F.array_join("violations", ";").alias("reason")), f"{out}/errors")
    return checked.select(
        "url",
        F.when(F.size("violations") == 0, "valid").otherwise("invalid").alias("outcome"),
        F.when(F.size("violations") > 0, F.array_join("violations", ";")).alias("reason"),
    )


DISAGREEMENT_FIELDS = ["title", "price_text", "price_gbp", "availability_text", "rating_text", "description", "fetched_at"]


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record fields on which the three presets disagree, per stored product page."""
    rows = _pages(spark, data_dir).where(F.col("f.has_container"))
    # The three presets share one parse: their fields are projected side by side.
    cols = []
    for name, profile in PROFILES.items():
        fields = records.record_fields(F.col("f"), profile)
        price = PRICE_RULES[profile.price_rule](fields["price_text"])
        stamp = iso_utc_z("fetched_at") if profile.time_style == "z" else iso_utc_offset("fetched_at")
        values = {**fields, "price_gbp": price, "fetched_at": stamp}
        for k in DISAGREEMENT_FIELDS:
            v = values[k]
            text = F.when(v.isNotNull(), v.cast("string")) if k != "price_gbp" else _double_text(v)
            cols.append(text.alias(f"{k}__{name}"))
    wide = rows.select("url", *cols)
    long = wide.select(
        "url",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("field"),
                        F.col(f"{k}__a").alias("value_a"),
                        F.col(f"{k}__b").alias("value_b"),
                        F.col(f"{k}__c").alias("value_c"),
                    )
                    for k in DISAGREEMENT_FIELDS
                ]
            )
        ).alias("d"),
    ).select("url", "d.*")
    same = F.col("value_a").eqNullSafe(F.col("value_b")) & F.col("value_b").eqNullSafe(F.col("value_c"))
    return long.where(~same)


def _double_text(v):
    """Shortest round-trip decimal text of a double (``1299.0``, ``0.5``, ``5.999``).

    Spark's own text switches to exponent form below 1e-3 and from 1e7 on;
    plain decimal text is kept up to 1e16 and down to 1e-4. In between, the
    exact decimal of the shortest form is printed with trailing zeros cut.
    """
    size = F.abs(v)
    plain = F.regexp_replace(F.regexp_replace(v.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    exponent_free = ((size >= 1e7) & (size < 1e16)) | ((size >= 1e-4) & (size < 1e-3))
    return F.when(v.isNull(), F.lit(None)).when(exponent_free, plain).otherwise(v.cast("string"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# for the page-store jobs that need no HTML parsing; the tests compare with it.

CANONICAL_URLS_SQL = """
WITH urls AS (
    SELECT url FROM page_store UNION SELECT url FROM url_additions UNION SELECT url FROM responses
),
cut AS (SELECT url, split_part(url, '#', 1) AS c FROM urls)
SELECT url, CASE WHEN rtrim(c, '/') = '' THEN c ELSE rtrim(c, '/') END AS canonical_url FROM cut
"""

STAMPED_FETCH_TIMES_SQL = """
SELECT DISTINCT url, fetched_at,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || 'Z' AS stamped_z,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS stamped_offset
FROM page_store
"""

STORE_DUPLICATE_CONFLICTS_SQL = """
SELECT url, count(*) AS copies, count(DISTINCT html) AS distinct_contents,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT html) > 1 AS conflict
FROM page_store
GROUP BY url
HAVING count(*) >= 2
"""
