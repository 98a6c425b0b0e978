"""Each streaming job's final result equals its batch job over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_result
from crawlframe.plans import extraction, fetching
from crawlframe.streaming import jobs


def _same(a, b):
    assert a.exceptAll(b).isEmpty(), a.exceptAll(b).limit(5).collect()
    assert b.exceptAll(a).isEmpty(), b.exceptAll(a).limit(5).collect()


@pytest.fixture(params=["mid", "odd"])
def data(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def test_fetch_outcomes_stream_equals_batch(spark, data):
    _same(jobs.stream_fetch_outcomes(spark, data), fetching.resolve_fetch_attempts(spark, data))


def test_gap_audit_stream_equals_batch(spark, data):
    # Compared through collected rows: Spark's exceptAll fails to bind a
    # column of this windowed plan (subtract and plain reads are fine).
    streamed = jobs.stream_request_gap_audit(spark, data)
    assert_same_rows(streamed, fetching.audit_request_gaps(spark, data).toPandas())


def test_host_windows_stream_matches_sql(spark, data):
    assert_same_rows(jobs.stream_host_request_windows(spark, data), duckdb_result(data, jobs.HOST_REQUEST_WINDOWS_SQL))


def test_host_trouble_stream_matches_sql(spark, data):
    assert_same_rows(jobs.stream_host_trouble(spark, data), duckdb_result(data, jobs.HOST_TROUBLE_SQL))


def test_extract_stream_equals_batch(spark, data):
    streamed = jobs.stream_extract_records(spark, data)
    split = extraction.split_valid_records(spark, data)
    raw = extraction.extract_raw_records(spark, data).select("url", "title", "price_text")
    _same(streamed, split.join(raw, "url").select(*streamed.columns))


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_fetch_outcomes,
        jobs.stream_ingest_fetch_log,
        jobs.stream_price_watch,
        jobs.stream_request_gap_audit,
        jobs.stream_host_request_windows,
        jobs.stream_host_trouble,
        jobs.stream_extract_records,
    ],
    ids=lambda job: job.__name__,
)
def test_restarts_and_new_files_give_the_result_of_one_run(spark, sf_small, tmp_path, job):
    """The table arrives in three files; the stream is stopped after two, started again, and once more with nothing new."""
    name = "page_store" if job is jobs.stream_extract_records else "responses"
    for file in os.listdir(sf_small):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(sf_small, file), tmp_path / file)
    whole = pq.read_table(os.path.join(sf_small, f"{name}.parquet"))
    folder = tmp_path / f"{name}.parquet"
    folder.mkdir()
    size = -(-len(whole) // 3)
    for part in range(3):
        pq.write_table(whole.slice(part * size, size), folder / f"part-{part}.parquet")
        if part:
            streamed = job(spark, str(tmp_path), str(tmp_path / "out"))
    streamed = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(streamed, job(spark, sf_small).toPandas())


def test_small_files_are_read_together(spark, tmp_path):
    spark.range(40).repartition(20).write.parquet(str(tmp_path / "numbers.parquet"))

    def batches(**size: int) -> list[int]:
        sizes = []
        stream = jobs.read_stream(spark, str(tmp_path), "numbers", **size)
        stream.writeStream.trigger(availableNow=True).foreachBatch(lambda rows, _: sizes.append(rows.count())).start().awaitTermination()
        return sizes

    assert batches() == [40]
    small = batches(batch_bytes=1000)
    assert len(small) > 1 and sum(small) == 40
