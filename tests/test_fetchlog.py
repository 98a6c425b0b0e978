"""Fetch outcomes and request gaps on a small log built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from crawlframe.operators import fetchlog

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_resolve_attempts(spark):
    sites = spark.createDataFrame(
        [(1, "a.example", "a", None, None, None, "ua"), (2, "b.example", "b", None, 1.0, None, "ua")],
        "site_id bigint, host string, profile string, max_pages int, min_gap_s double, retry_on string, user_agent string",
    )
    log = spark.createDataFrame(
        [
            ("https://a.example/ok", 1, at(0), 500, None),
            ("https://a.example/ok", 2, at(2), 200, b"<p>hi</p>"),
            ("https://a.example/ok", 2, at(2), 200, b"<p>hi</p>"),  # logged twice
            ("https://a.example/429", 1, at(3), 429, None),  # retried under 'any'
            ("https://b.example/429", 1, at(4), 429, None),  # permanent under 'transient'
            ("https://a.example/gone", 1, at(5), 404, None),
            ("https://a.example/tries", 1, at(6), None, None),
            ("https://a.example/tries", 2, at(8), 503, None),
            ("https://a.example/tries", 3, at(9), 200, b"late"),  # beyond the budget
            ("https://a.example/only3", 3, at(10), 200, b"x"),
            ("https://c.example/unknown", 1, at(11), 429, None),  # unknown host: 'any'
        ],
        "url string, attempt int, requested_at timestamp, status int, body binary",
    )
    got = {r.url: (r.outcome, r.attempts_used, r.last_status) for r in fetchlog.resolve_attempts(log, sites).collect()}
    assert got == {
        "https://a.example/ok": ("ok", 2, 200),
        "https://a.example/429": ("retry", 1, 429),
        "https://b.example/429": ("permanent", 1, 429),
        "https://a.example/gone": ("permanent", 1, 404),
        "https://a.example/tries": ("exhausted", 2, 503),
        "https://a.example/only3": ("retry", None, None),
        "https://c.example/unknown": ("retry", 1, 429),
    }
    pages = fetchlog.responses_to_pages(log, fetchlog.resolve_attempts(log, sites)).collect()
    assert [(p.url, p.attempt, p.html) for p in pages] == [("https://a.example/ok", 2, "<p>hi</p>")]


def test_invalid_utf8_body_is_replaced(spark):
    sites = spark.createDataFrame([(1, "a.example", "a")], "site_id bigint, host string, profile string").selectExpr(
        "*", "cast(null as int) max_pages", "cast(null as double) min_gap_s", "cast(null as string) retry_on"
    )
    log = spark.createDataFrame(
        [("https://a.example/x", 1, at(0), 200, b"ok \xff\xfe end")],
        "url string, attempt int, requested_at timestamp, status int, body binary",
    )
    page = fetchlog.responses_to_pages(log, fetchlog.resolve_attempts(log, sites)).first()
    assert page.html.startswith("ok ") and page.html.endswith(" end") and "�" in page.html
