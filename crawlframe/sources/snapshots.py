"""Versions of a set of tables, each written in full before readers turn to it.

A version is a folder of its own. It counts once a small file that names it exists, and that file is made last, in one
step. A job that dies while writing leaves the version before it readable, and never half of a new one. Of two jobs that
write the same version number at once, the second one fails. Old versions stay until their folders are deleted by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    """The Hadoop path of ``path``, and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[str]:
    """The finished versions, oldest first: a number and the name of the folder."""
    path, files = _folder(spark, f"{root}/finished")
    return sorted(status.getPath().getName() for status in files.listStatus(path) if status.isFile()) if files.exists(path) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest finished version, with a ``<name>.parquet`` for each table; None before the first."""
    done = [name for name in _versions(spark, root) if name[0] != "."]
    if not done:
        return None
    path, files = _folder(spark, f"{root}/finished/{done[-1]}")
    stream = files.open(path)
    try:
        return f"{root}/{bytes(stream.readAllBytes()).decode()}"
    finally:
        stream.close()


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write all ``tables`` as the next version of ``root`` and return its folder. They may read the current version."""
    done = [name for name in _versions(spark, root) if name[0] != "."]
    name = f"version-{uuid.uuid4().hex[:12]}"
    for table, rows in tables.items():
        rows.write.parquet(f"{root}/{name}/{table}.parquet")
    path, files = _folder(spark, f"{root}/finished/{int(done[-1]) + 1 if done else 1:09d}")
    stream = files.create(path, False)
    stream.write(bytearray(name.encode()))
    stream.close()
    return f"{root}/{name}"
