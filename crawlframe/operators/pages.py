"""Choosing one page per URL and parsing it once.

A URL's page is its earliest non-empty stored row. Rows with the same URL and
time are copies, so any of them may stand for the URL.

Pages are parsed *before* the per-URL choice: the parse is a narrow,
per-row step, so the shuffle that picks the earliest copy carries the small
extracted fields instead of whole HTML documents.

Parsing is the dear part of every job that reads pages, so its results are kept as a table that grows with the store:
a job parses only pages that no job before it has parsed.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.udfs import PAGE_FEATURES, parse_page
from crawlframe.operators.records import PARSE_FIELDS_FOR_RECORDS
from crawlframe.operators.templates import with_shop_template
from crawlframe.session import dataset_dir, stash
from crawlframe.sources.tables import CrawlTables

PARSE_PARTITIONS_CONF = "crawlframe.parse.partitions"
# What a crawl needs of each page: its record, its product links and its next page.
CRAWL_FIELDS = [*PARSE_FIELDS_FOR_RECORDS, "item_hrefs", "item_urls", "next_url"]


def _narrow(fields: list[str], struct: str = "f") -> F.Column:
    return F.struct(*[F.col(f"{struct}.{name}").alias(name) for name in fields])


def _time() -> F.Column:
    """The fetch time as a number; imported pages may have none."""
    return F.coalesce(F.unix_micros("fetched_at"), F.lit(0))


def _parse(store: DataFrame, fields: list[str], templates: DataFrame | None) -> DataFrame:
    """One row per URL: ``fetched_at`` and ``f`` of its page, null if all its rows are empty, and the ``times`` of all rows."""
    parsed = with_shop_template(spread_for_parsing(store), templates).select(
        "url",
        "fetched_at",
        F.when(F.length("html") > 0, F.struct("fetched_at", F.xxhash64("html"))).alias("_order"),
        parse_page("url", "html", "template").alias("f"),
    )
    chosen = parsed.withColumn("f", _narrow(fields)).groupBy("url")
    return chosen.agg(F.min_by(F.struct("fetched_at", "f"), "_order").alias("p"), F.collect_set(_time()).alias("times")).select(
        "url", "p.fetched_at", "p.f", "times"
    )


def parsed_pages(store: DataFrame, fields: list[str], source: str | None = None, templates: DataFrame | None = None) -> DataFrame:
    """One row per URL with its page's time and parsed features.

    Columns: ``url, fetched_at, f`` (struct of the named ``fields`` of ``PAGE_FEATURES``; only these are
    shuffled) and, when ``source`` is given, a literal ``source`` column.
    """
    parsed = _parse(store.where(F.length("html") > 0), fields, templates).drop("times")
    return parsed if source is None else parsed.withColumn("source", F.lit(source))


def stored_pages(t: CrawlTables, fields: list[str]) -> DataFrame:
    """The parsed pages of the store, as ``parsed_pages`` gives them; only pages that are new since the last job are parsed.

    Stored rows never change, so a URL and a time name a page. To find new ones, only these two columns are read.
    """
    spark = t.spark
    version = "" if t.templates is None else str(t.templates.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
    names = [f.name for f in PAGE_FEATURES.fields]
    # A table with fewer fields, written by an earlier release, is not read.
    folder = dataset_dir(spark, f"parsed_pages{version}-{zlib.crc32(' '.join(names).encode()):08x}", t.folder)
    try:
        known = spark.read.parquet(f"{folder}/first")
    except AnalysisException:  # no job has parsed this store yet
        _parse(t.page_store, names, t.templates).write.mode("overwrite").parquet(f"{folder}/first")
        known = spark.read.parquet(f"{folder}/first")
    else:
        later = _later_batches(t, folder, known)
        seen = (known if later is None else known.unionByName(later)).select("url", F.explode("times").alias("time"))
        store = t.page_store.withColumn("time", _time())
        fresh = stash(store.select("url", "time").join(seen, ["url", "time"], "left_anti").distinct(), "new_pages")
        if not fresh.isEmpty():
            rows = store.join(fresh, ["url", "time"], "left_semi").drop("time")
            _parse(rows, names, t.templates).write.parquet(f"{folder}/later/{uuid.uuid4().hex}")
    later = _later_batches(t, folder, known)
    if later is not None:
        earliest = F.min_by(F.struct("fetched_at", "f"), F.when(F.col("f").isNotNull(), F.struct("fetched_at")))
        known = known.unionByName(later).groupBy("url").agg(earliest.alias("p")).select("url", "p.fetched_at", "p.f")
    return known.where("f is not null").select("url", "fetched_at", _narrow(fields).alias("f"))


def _later_batches(t: CrawlTables, folder: str, like: DataFrame) -> DataFrame | None:
    try:
        return t.spark.read.schema(like.schema).option("recursiveFileLookup", True).parquet(f"{folder}/later")
    except AnalysisException:  # nothing was added yet
        return None


def every_copy(store: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """``url, fetched_at, f`` of every non-empty stored row, later copies of a URL included. Exact repeats count once.

    Repeats are told by a hash after the parse, so no page is shuffled.
    """
    rows = with_shop_template(spread_for_parsing(store.where(F.length("html") > 0)), templates)
    parsed = rows.select("url", "fetched_at", F.xxhash64("html").alias("_page"), parse_page("url", "html", "template").alias("f"))
    narrow = _narrow([*PARSE_FIELDS_FOR_RECORDS, "is_listing"])
    return parsed.withColumn("f", narrow).dropDuplicates(["url", "fetched_at", "_page"]).drop("_page")


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Deal pages out to ``crawlframe.parse.partitions`` tasks before the parse, by default as many as a shuffle has.

    Pages compress so well that one file split holds hundreds of thousands of them, which a single task would parse.
    """
    conf = pages.sparkSession.conf
    return pages.repartition(int(conf.get(PARSE_PARTITIONS_CONF, None) or conf.get("spark.sql.shuffle.partitions")))
