"""Ranks and predecessors within large groups equal the plain window results."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlframe.operators.ranking import previous_within, rank_within


def skewed(spark):
    # One group holds most rows, as one large shop does.
    return spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 10).alias("g"),
        ((F.col("id") * 7919) % 5000).alias("o"),
    )


def test_rank_within_matches_row_number(spark):
    df = skewed(spark)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    got = rank_within(df, ["g"], ["o"])
    assert got.exceptAll(want.select(*got.columns)).isEmpty()
    assert want.select(*got.columns).exceptAll(got).isEmpty()


def test_previous_within_matches_lag(spark):
    df = skewed(spark).withColumn("v", F.col("o") * 3)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("o")))
    got = previous_within(df, ["g"], ["o"], "v", "prev")
    assert got.exceptAll(want.select(*got.columns)).isEmpty()
    assert want.select(*got.columns).exceptAll(got).isEmpty()
