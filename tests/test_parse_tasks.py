"""How pages are dealt out to the Python workers that parse them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from crawlframe.operators.pages import spread_for_parsing
from crawlframe.session import prepare


def test_pages_of_a_single_file_are_parsed_by_several_tasks(spark, tmp_path):
    spark.range(500).coalesce(1).write.parquet(str(tmp_path / "pages"))
    spread = spread_for_parsing(spark.read.parquet(str(tmp_path / "pages")))
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    assert spread.count() == 500


def test_few_pages_travel_to_python_at_once(spark):
    @F.pandas_udf("int")
    def rows_at_once(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    prepare(spark)
    assert spark.range(0, 5000, 1, 1).select(rows_at_once("id").alias("n")).agg(F.max("n")).first()[0] <= 1024
