"""Intermediate tables leave nothing else on disk."""

from __future__ import annotations

import time
from pathlib import Path

from crawlframe.session import FREE_SHUFFLES_CONF, stash


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(path) for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    setting = spark.conf.get(FREE_SHUFFLES_CONF, None)
    counted = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    before = shuffle_files(spark)
    table = stash(counted, "counted")
    deadline = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert {r.k: r["count"] for r in table.collect()} == {k: 1000 // 7 + (k < 1000 % 7) for k in range(7)}
    assert spark.conf.get(FREE_SHUFFLES_CONF, None) == setting
