"""The ISO-8601 check on fetch-time texts, and parsing zoned texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlframe.functions.columns import is_iso_datetime, iso_utc_offset, iso_utc_z, parse_iso_timestamp

ACCEPTED = [
    "2026-03-01",
    "2026-03-01T10:00",
    "2026-03-01 10:00:05",
    "2026-03-01T10:00:05Z",
    "2026-03-01T10:00:05.123456+00:00",
    "2026-03-01T23:59:59-05:30",
    "2024-02-29T00:00:00Z",
]
REJECTED = ["20260301", "2026-W09-1", "2026-02-30T00:00:00Z", "2026-3-1", "", "2026-03-01T24:00:00Z", "2026-03-01T10"]


def test_iso_check(spark):
    rows = [(t, True) for t in ACCEPTED] + [(t, False) for t in REJECTED] + [(None, False)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    for r in df.select("t", "want", is_iso_datetime(F.col("t")).alias("got")).collect():
        assert r.got == r.want, r


def test_zoned_parse_and_stamps(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:05.5+01:00",), ("2026-03-01T10:00:05",)], "t string")
    out = df.select(parse_iso_timestamp(F.col("t")).alias("ts")).select(
        iso_utc_z("ts").alias("z"), iso_utc_offset("ts").alias("o")
    ).collect()
    assert out[0].z == "2026-03-01T09:00:05.500000Z" and out[0].o == "2026-03-01T09:00:05.500000+00:00"
    assert out[1].z is None  # no zone: not parsed
