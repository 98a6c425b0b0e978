"""Spark session settings the engine relies on, and where it may write."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC times (ISO rendering), AQE for runtime
# re-planning of joins and skewed partitions, and modest Arrow batches because
# one row can hold a whole web page.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "crawlframe.work.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "crawlframe", **conf: str) -> SparkSession:
    """A session with the engine's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make an existing session ready: UTC, few pages at a time to Python, a checkpoint folder, the package on workers."""
    for name in ("spark.sql.session.timeZone", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        spark.conf.set(name, SESSION_DEFAULTS[name])
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where the session names none, a local session gets a scratch folder; a cluster must name one, as
    each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="crawlframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root for job outputs when the caller names none: ``crawlframe.work.dir``,
    else a folder inside the shared checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    return checkpoint_dir(spark).rstrip("/") + "/crawlframe-output"


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder for the outputs of the job ``name``.

    With ``crawlframe.work.dir`` set it is the same in every run, so a repeated run overwrites its outputs and
    later jobs find them. Otherwise each run gets a folder of its own.
    """
    own = "" if spark.conf.get(WORK_DIR_CONF, None) else f"-{uuid.uuid4().hex[:12]}"
    return f"{work_dir(spark).rstrip('/')}/{name}{own}"


def store_additions_dir(spark: SparkSession) -> str | None:
    """Where jobs add pages to the store and later jobs look for them; none unless ``crawlframe.work.dir`` is set."""
    return output_dir(spark, "page_store_additions") if spark.conf.get(WORK_DIR_CONF, None) else None


def dataset_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder for what jobs on ``data_dir`` share, such as parsed pages.

    With ``crawlframe.work.dir`` set it outlives the application; otherwise only this application's jobs share it.
    """
    if spark.conf.get(WORK_DIR_CONF, None):
        return output_dir(spark, name)
    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{spark.sparkContext.applicationId} {data_dir}").hex[:12]
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{own}"
    if path not in _stashed(spark):
        _stashed(spark).append(path)
    return path


_SHIPPED_FLAG = "_crawlframe_shipped"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per SparkContext."""
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_FLAG, False):
        return
    package_root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(package_root))
                    zf.write(full, arc)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="crawlframe-pkg-"), "crawlframe.zip")
    with open(zip_path, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(zip_path)
    setattr(sc, _SHIPPED_FLAG, True)


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The returned DataFrame starts from files: later plans built on it stay
    small, and a lost executor re-reads the table instead of recomputing it.
    The shuffle files behind the table go as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    with _freed_shuffles(spark):
        df.write.parquet(path)
    _stashed(spark).append(path)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.parquet(path)


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files at their end. Otherwise these stay until the driver happens to collect its garbage."""
    before = spark.conf.get(FREE_SHUFFLES_CONF, None)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_CONF)
        else:
            spark.conf.set(FREE_SHUFFLES_CONF, before)


# The tables written within the innermost ``passing_tables`` of a thread.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession, *keep: str) -> Iterator[None]:
    """Deletes, at its end, the tables that ``stash`` wrote inside, but for those with a name in ``keep``.

    Nothing that is read later may depend on the deleted ones. Tables of other threads stay.
    """
    outer, inner = _passing.get(), []
    token = _passing.set(inner)
    try:
        yield
    finally:
        _passing.reset(token)
        kept = [path for path in inner if path.rsplit("/", 1)[1].rsplit("-", 1)[0] in keep]
        if outer is not None:
            outer.extend(kept)
        gone = set(inner) - set(kept)
        _delete(spark, gone)
        _stashed(spark)[:] = [path for path in _stashed(spark) if path not in gone]


def _stashed(spark: SparkSession) -> list[str]:
    """The intermediate tables written in this Spark application."""
    return spark.sparkContext.__dict__.setdefault("_crawlframe_stashed", [])


def drop_stashed(spark: SparkSession) -> int:
    """Delete the intermediate tables of all jobs run so far, and return their number.

    DataFrames that jobs returned may still read them, so call this once their rows are written or collected.
    """
    paths = _stashed(spark)
    _delete(spark, paths)
    dropped = len(paths)
    paths.clear()
    return dropped


def _delete(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
