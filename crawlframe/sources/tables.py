"""Readers for the crawl tables, one parquet dataset each under a folder.

Readers only select and type columns; Catalyst pushes later filters and
projections into the parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import prepare, store_additions_dir
from crawlframe.sources.sinks import read_page_store

TABLE_COLUMNS = {
    "sites": ["site_id", "host", "profile", "max_pages", "min_gap_s", "retry_on", "user_agent"],
    "start_pages": ["site_id", "start_ord", "url"],
    "page_store": ["url", "html", "fetched_at"],
    "responses": ["url", "attempt", "requested_at", "status", "body"],
    "cache_files": ["path", "content"],
    "templates": ["host", "field", "path", "take"],
    "url_additions": ["site_id", "url", "added_at"],
    "record_history": [
        "product_url", "title", "price_text", "price_gbp", "availability_text", "rating_text",
        "description", "source_page", "fetched_at", "run_started_at",
    ],
}


class CrawlTables:
    """Lazily read tables of one crawl dataset folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*TABLE_COLUMNS[name]) if name in TABLE_COLUMNS else df

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("sites").withColumn("host", F.lower("host"))

    @cached_property
    def start_pages(self) -> DataFrame:
        return self.read("start_pages")

    @cached_property
    def page_store(self) -> DataFrame:
        """The stored pages, with those that earlier jobs added (see ``session.store_additions_dir``)."""
        return read_page_store(self.spark, self.read("page_store"), store_additions_dir(self.spark))

    @cached_property
    def templates(self) -> DataFrame | None:
        """Where shops with a template of their own keep their fields; this table may be absent."""
        try:
            return self.read("templates")
        except AnalysisException:
            return None

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @cached_property
    def cache_files(self) -> DataFrame:
        return self.read("cache_files")

    @cached_property
    def url_additions(self) -> DataFrame:
        return self.read("url_additions")

    @cached_property
    def record_history(self) -> DataFrame:
        return self.read("record_history")


def tables(spark: SparkSession, folder: str) -> CrawlTables:
    return CrawlTables(spark, folder)
