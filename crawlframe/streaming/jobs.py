"""Continuous versions of the fetch-log and extraction jobs.

Each job reads a table as a file stream, keeps per-key state in Structured
Streaming (aggregations with checkpointed state), and writes every micro-batch
with ``foreachBatch`` into a folder named by the batch id. A replayed batch
after a restart overwrites its own folder, so a stop and restart neither loses
nor repeats rows. The returned DataFrame is the job's final result, read back
from what the stream wrote.

The stream runs with ``trigger(availableNow=True)``: it processes everything
present when it starts, in micro-batches, then stops.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.columns import host_of
from crawlframe.functions.udfs import parse_page
from crawlframe.operators import fetchlog, history, records
from crawlframe.operators.pages import spread_for_parsing
from crawlframe.plans.extraction import page_records
from crawlframe.profiles import PROFILES
from crawlframe.session import output_dir, passing_tables, prepare, stash, store_additions_dir
from crawlframe.sources import sinks
from crawlframe.sources.tables import tables
from crawlframe.streaming.gaps import gap_changes
from crawlframe.streaming.trouble import MARKS, is_troubled, stretch_marks, stretches

LATE_ROWS = "1 hour"
WINDOW = "10 minutes"
# Each micro-batch has a fixed cost, so its size is bounded in bytes: many small files are read together, by all cores.
BATCH_BYTES = 256 * 2**20
# What the attempts of one micro-batch say of a URL.
OUTCOME_PARTS = "url string, d struct<attempt int, status int, label string>, last struct<attempt int, status int>, highest int"


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A crawl table read as a file stream with its stored schema.

    The file stream source lists a folder, and a table may be one parquet file
    or a folder of part files; a one-name glob (``{name.parquet}``) covers both.
    """
    t = tables(spark, data_dir)
    schema = t.read(name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{t.folder}/{{{name}.parquet}}")
    )


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(folder: str):
    """foreachBatch body writing each micro-batch to ``folder/batch_id=N`` (replays overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Column metadata is dropped: an event-time watermark mark written into
        # the files would make later batch reads treat the column as event time.
        plain = batch.select(*[F.col(c).alias(c, metadata={}) for c in batch.columns])
        plain.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder}/batch_id={batch_id}"
        )

    return write


def _latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType | str | None = None) -> DataFrame:
    """The last written row of every key across all batch folders of ``folder``."""
    try:
        changes = spark.read.parquet(folder)
    except AnalysisException:  # nothing was written
        return spark.createDataFrame([], schema) if schema is not None else None
    cols = [c for c in changes.columns if c not in keys and c not in ("_batch", "batch_id")]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), "_batch").alias("r"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


# --- fetch outcomes ---------------------------------------------------------


def _outcome_state(attempts: DataFrame, sites: DataFrame, priced: bool = False) -> DataFrame:
    """Per-URL aggregate of the attempts seen so far.

    With ``priced``, attempts carry their page's parse ``f``, and the deciding one keeps the price found there.

    Every aggregate is insensitive to arrival order and to repeated rows, so
    the state after the whole log equals the batch result.
    """
    last_allowed = fetchlog.RETRY_BUDGET + 1
    labelled = fetchlog.with_host(attempts, sites).withColumn(
        "label", fetchlog.label_attempt(F.col("status"), F.col("policy"))
    )
    if priced:
        labelled = labelled.withColumn("price", records.page_price(F.col("f"), F.col("profile")))
    counted = F.col("attempt") <= last_allowed
    deciding = F.when(counted & (F.col("label") != "retryable"), F.col("attempt"))
    return labelled.groupBy("url").agg(
        F.min_by(F.struct("attempt", "status", "label", "requested_at", *(["price"] if priced else [])), deciding).alias("d"),
        F.max_by(F.struct("attempt", "status"), F.when(counted, F.col("attempt"))).alias("last"),
        F.max(F.when(counted, F.col("attempt"))).alias("highest"),
        F.max("requested_at").alias("seen_until"),
    )


def _outcome_columns(state: DataFrame) -> DataFrame:
    last_allowed = fetchlog.RETRY_BUDGET + 1
    return state.select(
        "url",
        F.coalesce(F.col("d.label"), F.when(F.col("highest") >= last_allowed, "exhausted").otherwise("retry")).alias(
            "outcome"
        ),
        F.coalesce(F.col("d.attempt"), F.col("last.attempt")).cast("int").alias("attempts_used"),
        F.when(F.col("d").isNotNull(), F.col("d.status")).otherwise(F.col("last.status")).alias("last_status"),
    )


def stream_fetch_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each URL's fetch outcome, kept up to date as attempts arrive in the log.

    The stream keeps no state, however long it runs. Every micro-batch writes what its own attempts say of their URLs, and
    ``fetch_outcomes_so_far`` puts these parts together, so attempts may come late by any time, in any order and repeatedly.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_fetch_outcomes")
    t = tables(spark, data_dir)
    write = _batch_writer(f"{out_dir}/attempts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write(_outcome_state(batch, t.sites), batch_id)

    _run(read_stream(spark, data_dir, "responses").drop("body").writeStream.foreachBatch(on_batch), f"{out_dir}/checkpoint")
    return fetch_outcomes_so_far(spark, out_dir)


def fetch_outcomes_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outcomes that the stream writing to ``out_dir`` has found until now: the earliest deciding attempt of each URL counts."""
    parts = spark.read.schema(OUTCOME_PARTS).option("recursiveFileLookup", True).parquet(f"{out_dir}/attempts")
    return _outcome_columns(
        parts.groupBy("url").agg(
            F.min_by("d", "d.attempt").alias("d"), F.max_by("last", "last.attempt").alias("last"), F.max("highest").alias("highest")
        )
    )


# --- ingesting the log into the store ------------------------------------------


def stream_ingest_fetch_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each URL's winning page once, as soon as its outcome is final.

    A URL decided 'ok' at attempt k is final once the stream's event time has
    moved more than the allowed lateness past attempt k's request time: every
    earlier attempt has then arrived. Decided URLs wait in a small pending
    table until then; the rest of the pending table is flushed when the input
    ends. Stored URLs are never replaced. Neither the state nor the pending table
    holds a body: those of final attempts are looked up in the log.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_ingest_fetch_log")
    t = tables(spark, data_dir)
    # Other jobs add pages to the same folder; this stream's part of it is named for its own output folder.
    all_additions = store_additions_dir(spark) or f"{out_dir}/page_store_additions"
    additions = f"{all_additions}/stream-{uuid.uuid5(uuid.NAMESPACE_URL, out_dir).hex[:12]}"
    pending_root = f"{out_dir}/pending"
    lateness_us = 3600 * 1_000_000
    state = _outcome_state(read_stream(spark, data_dir, "responses").drop("body"), t.sites)

    def pending_of(batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        try:
            return spark.read.parquet(f"{pending_root}/batch_id={batch_id}")
        except AnalysisException:
            return None

    def store_rows(rows: DataFrame, name: str) -> None:
        # A repeated batch overwrites its own folder, so what that folder holds does not count as stored.
        store = t.read("page_store").select("url")
        added = _read_additions(spark, all_additions)
        if added is not None:
            own = F.col("_metadata.file_path").contains(f"{additions.rsplit('/', 1)[1]}/{name}/")
            store = store.union(added.where(~own).select("url"))
        won = rows.join(store, "url", "left_anti").select("url", F.lit("ok").alias("outcome"), F.col("d.attempt").alias("attempts_used"))
        # The log is listed anew, as it may have grown since the stream began.
        log = tables(spark, data_dir).responses
        fresh = fetchlog.responses_to_pages(log, won).select("url", "html", "fetched_at")
        with passing_tables(spark):
            stash(fresh, "fresh-pages").write.mode("overwrite").parquet(f"{additions}/{name}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark):
            # Written down, as each use of the batch would run its part of the stream again.
            add_outcomes(stash(batch.select("url", "d", "seen_until"), "outcomes"), batch_id)

    def add_outcomes(updated: DataFrame, batch_id: int) -> None:
        previous = pending_of(batch_id - 1)
        if previous is not None:
            kept = previous.join(updated.select("url"), "url", "left_anti")
            candidates = kept.unionByName(updated.where(F.col("d.label") == "ok"))
            seen = previous.agg(F.max("seen_until")).first()[0]
        else:
            candidates = updated.where(F.col("d.label") == "ok")
            seen = None
        batch_seen = updated.agg(F.max("seen_until")).first()[0]
        horizon = max([s for s in (seen, batch_seen) if s is not None], default=None)
        candidates = candidates.withColumn("seen_until", F.lit(horizon).cast("timestamp"))
        candidates = stash(candidates, "candidates")
        final = F.unix_micros("d.requested_at") <= F.unix_micros("seen_until") - lateness_us
        store_rows(candidates.where(final), f"batch_id={batch_id}")
        candidates.where(~final).write.mode("overwrite").parquet(f"{pending_root}/batch_id={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(on_batch)
    _run(writer, f"{out_dir}/checkpoint")
    # End of input: nothing later can arrive, so every pending decision is final.
    last = _last_batch_id(spark, pending_root)
    remaining = pending_of(last) if last is not None else None
    if remaining is not None:
        store_rows(remaining, f"after_batch={last}")
    return spark.read.schema(sinks.PAGE_SCHEMA).option("recursiveFileLookup", True).parquet(additions)


def _read_additions(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(sinks.PAGE_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
    except AnalysisException:  # nothing was stored yet
        return None


def _last_batch_id(spark: SparkSession, root: str) -> int | None:
    try:
        ids = spark.read.parquet(root).select(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None
    return ids


# --- prices --------------------------------------------------------------------


def stream_price_watch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products whose fetched page has another price than the last one recorded before the fetch.

    Each response is parsed as it arrives and only its price stays in the state. Every micro-batch writes a row for each
    URL decided in it, with null prices where there is nothing to compare, so that a late attempt that changes a
    URL's outcome also takes back what was reported for it.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_price_watch")
    t = tables(spark, data_dir)
    html = F.coalesce(F.make_valid_utf8(F.col("body").cast("string")), F.lit(""))
    parsed = spread_for_parsing(read_stream(spark, data_dir, "responses")).withColumn("f", parse_page("url", html)).drop("body")
    state = _outcome_state(parsed, t.sites, priced=True)
    write = _batch_writer(f"{out_dir}/reports")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decided = batch.where(F.col("d").isNotNull()).select(
            "url", F.col("d.requested_at").alias("fetched_at"), F.when(F.col("d.label") == "ok", F.col("d.price")).alias("new_price")
        )
        write(history.last_price_before(decided, t.record_history), batch_id)

    _run(state.writeStream.outputMode("update").foreachBatch(on_batch), f"{out_dir}/checkpoint")
    latest = _latest_per_key(spark, f"{out_dir}/reports", ["url"])
    return latest.where(F.col("old_price") != F.col("new_price")).select(
        "url", "fetched_at", "recorded_at", "old_price", "new_price", (F.col("new_price") - F.col("old_price")).alias("change")
    )


# --- request gaps and host windows ----------------------------------------------


def stream_request_gap_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request spacing audited on the log as it arrives, repeated rows ignored.

    Each micro-batch writes the gaps of its new requests and those that they correct (see ``streaming.gaps``). The result is
    the last gap written for each request.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_request_gap_audit")
    found = {}
    for key in ("host", "url"):
        attempts = read_stream(spark, data_dir, "responses").select("url", "attempt", "requested_at").withWatermark("requested_at", LATE_ROWS)
        attempts = attempts.withColumns({"host": host_of("url"), "us": F.unix_micros("requested_at")})
        writer = gap_changes(attempts, key).writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out_dir}/{key}_gaps"))
        _run(writer, f"{out_dir}/{key}_checkpoint")
        latest = _latest_per_key(spark, f"{out_dir}/{key}_gaps", ["url", "attempt"])
        found[key] = latest.withColumn(f"{key}_gap_s", F.col("gap_us") / 1e6).drop("gap_us")
    gaps = found["host"].join(found["url"].drop("us"), ["url", "attempt"], "left")
    return fetchlog.flag_gaps(fetchlog.with_host(gaps, tables(spark, data_dir).sites).withColumns({"requested_at": F.timestamp_micros("us"), "retry_gap_s": F.col("url_gap_s")}))


def stream_host_trouble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stretches of at least three successive requests that a host refused or failed, so that the crawler backs off.

    Every micro-batch writes what it changes; ``host_trouble_so_far`` reads the stretches at any time while the stream runs.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_host_trouble")
    attempts = read_stream(spark, data_dir, "responses").select(
        host_of("url").alias("host"), "url", "attempt", "requested_at", F.unix_micros("requested_at").alias("us"), is_troubled(F.col("status")).alias("troubled")
    )
    marks = stretch_marks(attempts.withWatermark("requested_at", LATE_ROWS))
    _run(marks.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out_dir}/marks")), f"{out_dir}/checkpoint")
    return host_trouble_so_far(spark, out_dir)


def host_trouble_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stretches that the stream writing to ``out_dir`` has found until now."""
    return stretches(_latest_per_key(spark, f"{out_dir}/marks", ["url", "attempt"], MARKS))


def stream_host_request_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests, successes, failures and throttling per host in ten-minute windows."""
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_host_request_windows")
    attempts = (
        read_stream(spark, data_dir, "responses")
        .drop("body")
        .withWatermark("requested_at", LATE_ROWS)
        .dropDuplicatesWithinWatermark(["url", "attempt"])
        .withColumn("host", host_of("url"))
    )
    counts = attempts.groupBy("host", F.window("requested_at", WINDOW).alias("w")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").isNull() | (F.col("status") >= 500)).alias("failures"),
        F.count_if(F.col("status") == 429).alias("throttled"),
    ).select("host", F.col("w.start").alias("window_start"), "requests", "ok", "failures", "throttled")
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out_dir}/changes"))
    _run(writer, f"{out_dir}/checkpoint")
    return _latest_per_key(spark, f"{out_dir}/changes", ["host", "window_start"])


# --- extraction ---------------------------------------------------------------


def stream_extract_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records extracted and checked as pages land in the store.

    The earliest copy of a URL wins even when it arrives after a later one:
    the stream keeps, per URL, the parsed page with the smallest fetch time,
    and every micro-batch re-emits the URLs whose winner changed to the valid
    and invalid sinks.
    """
    prepare(spark)
    out_dir = out_dir or output_dir(spark, "stream_extract_records")
    pages = spread_for_parsing(read_stream(spark, data_dir, "page_store").where(F.length("html") > 0))
    parsed = pages.select(
        "url", "fetched_at", F.xxhash64("html").alias("_h"), parse_page("url", "html").alias("f")
    ).withColumn("f", records.record_parse(F.col("f")))  # the state keeps no link lists
    winners = parsed.groupBy("url").agg(
        F.min_by(F.struct("fetched_at", "f"), F.struct("fetched_at", "_h")).alias("p")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(spark):
            # Written down, as each use of the batch would parse its pages again.
            write_records(stash(batch.select("url", "p.fetched_at", "p.f"), "earliest-pages"), batch_id)

    def write_records(rows: DataFrame, batch_id: int) -> None:
        checked = records.check_records(page_records(rows), PROFILES["a"]).select(
            "url",
            F.when(F.size("violations") == 0, "valid").otherwise("invalid").alias("outcome"),
            F.when(F.size("violations") > 0, F.array_join("violations", ";")).alias("reason"),
            "title",
            "price_text",
        ).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        checked = stash(checked, "checked-records")
        for outcome in ("valid", "invalid"):
            checked.where(F.col("outcome") == outcome).write.mode("overwrite").parquet(
                f"{out_dir}/{outcome}/batch_id={batch_id}"
            )
        # Pages that lost their container to an earlier copy leave both sinks.
        rows.select("url").join(checked.select("url"), "url", "left_anti").withColumn(
            "_batch", F.lit(batch_id).cast("bigint")
        ).write.mode("overwrite").parquet(f"{out_dir}/dropped/batch_id={batch_id}")

    writer = winners.writeStream.outputMode("update").foreachBatch(on_batch)
    _run(writer, f"{out_dir}/checkpoint")
    frames = []
    for outcome in ("valid", "invalid"):
        try:
            frames.append(spark.read.parquet(f"{out_dir}/{outcome}").drop("batch_id"))
        except AnalysisException:
            pass
    both = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    latest = both.groupBy("url").agg(
        F.max_by(F.struct("outcome", "reason", "title", "price_text", "_batch"), "_batch").alias("r")
    )
    try:
        dropped = spark.read.parquet(f"{out_dir}/dropped").groupBy("url").agg(F.max("_batch").alias("_dropped"))
        latest = latest.join(dropped, "url", "left").where(
            F.col("_dropped").isNull() | (F.col("r._batch") > F.col("_dropped"))
        )
    except AnalysisException:
        pass
    return latest.select("url", "r.outcome", "r.reason", "r.title", "r.price_text")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# for the host windows: the stream's final result equals this batch query.

HOST_REQUEST_WINDOWS_SQL = """
WITH attempts AS (
    SELECT DISTINCT ON (url, attempt) url, attempt, requested_at, status FROM responses
)
SELECT lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host,
       to_timestamp(floor(epoch(requested_at) / 600) * 600) AS window_start,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NULL OR status >= 500) AS failures,
       count(*) FILTER (WHERE status = 429) AS throttled
FROM attempts
GROUP BY 1, 2
"""

# The stretches of trouble, likewise.

HOST_TROUBLE_SQL = """
WITH attempts AS (
    SELECT DISTINCT ON (url, attempt) url, attempt, requested_at,
           lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host,
           coalesce(status IN (403, 429) OR status >= 500, true) AS troubled
    FROM responses
),
placed AS (
    SELECT *, count(*) FILTER (WHERE NOT troubled) OVER w AS healthy_before, lead(requested_at) OVER w AS next_at
    FROM attempts WINDOW w AS (PARTITION BY host ORDER BY requested_at, url, attempt)
)
SELECT host, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
       count(DISTINCT url) AS urls, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS recovered_at
FROM placed
WHERE troubled
GROUP BY host, healthy_before
HAVING count(*) >= 3
"""
