"""Sinks: records as JSON lines and CSV, rejects, failures, run reports, pages.

Writers overwrite their folder, so running a job twice leaves one copy of the
output. Page stores are appended to, never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.operators.records import RECORD_FIELDS

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "price_gbp" else T.StringType()) for f in RECORD_FIELDS]
)
# The writer quotes values that start with its comment sign, so it gets one that no page text holds.
NO_COMMENT = "\u0001"
CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def sorted_records(records: DataFrame) -> DataFrame:
    """The nine record columns in order, range-partitioned and sorted by product URL."""
    return records.select(*RECORD_FIELDS).orderBy("product_url")


def write_records_json(records: DataFrame, path: str) -> None:
    """JSON lines in field order; a null description is written as ``null``."""
    sorted_records(records).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_records_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(path)


def write_records_csv(records: DataFrame, path: str) -> None:
    """CSV with a header; values quoted only when they hold a comma, quote or line
    break (quotes doubled); never trimmed; null is an empty field; LF line ends."""
    (
        sorted_records(records)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("comment", NO_COMMENT)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV read back as text, every column a string.

    Null and empty text are the same in the file. Only a description may be null, so an empty field of any other
    column reads as an empty text.
    """
    rows = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return rows.fillna("", [c for c in rows.columns if c not in ("description", "price_gbp")])


def write_json(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with JSON lines, even when ``df`` is empty."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def append_pages(pages: DataFrame, store_path: str) -> None:
    """Adds page rows (``url, html, fetched_at``) to a parquet page store."""
    pages.select("url", "html", F.col("fetched_at").cast("timestamp")).write.mode("append").parquet(store_path)


def read_page_store(spark: SparkSession, base: DataFrame, additions_path: str | None) -> DataFrame:
    """A page store made of a base table plus an append-only additions folder."""
    if not additions_path:
        return base
    try:
        extra = spark.read.schema(PAGE_SCHEMA).option("recursiveFileLookup", True).parquet(additions_path)
    except AnalysisException:  # the additions folder does not exist yet
        return base
    return base.select("url", "html", "fetched_at").unionByName(extra)
