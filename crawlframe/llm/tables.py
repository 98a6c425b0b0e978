"""Readers and small helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import prepare

# Texts can be long, so few rows travel to Python at once.
ROWS_PER_BATCH = "256"


def ready(spark: SparkSession) -> SparkSession:
    """The session, set up for stages that send whole texts to Python."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return ready(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``: a split that never changes between runs."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor
