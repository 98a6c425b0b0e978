"""Request spacing audited while the log arrives, with state for each host and each URL.

A request's gap is known as soon as it arrives, but a late row may still come between two requests. So a host's state
holds the requests that are young enough for that, and the last one before them. A new row gives its own gap and corrects
that of the request after it. What has grown too old leaves the state with the next rows or, on a quiet host, by a timer.
A host is asked at most once per gap, which bounds how many requests an hour's lateness can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

GAPS = "url string, attempt int, us long, gap_us long"
STATE = "urls array<string>, attempts array<int>, times array<long>"


def _requests(state: GroupState) -> list[tuple[int, str, int]]:
    """The requests in a state, as time, URL and attempt."""
    if not state.exists:
        return []
    urls, attempts, times = state.get
    return list(zip(times, urls, attempts))


def _keep(state: GroupState, requests: list[tuple[int, str, int]]) -> None:
    times, urls, attempts = zip(*requests)
    state.update((list(urls), list(attempts), list(times)))


def _gaps(requests: list[tuple[int, str, int]], new: set[tuple[int, str, int]]) -> pd.DataFrame:
    """The gap of each new request, and of each that follows one, to the request before it."""
    rows = [
        (url, attempt, at, at - before[0] if before else None)
        for before, (at, url, attempt) in zip([None, *requests], requests)
        if (at, url, attempt) in new or before in new
    ]
    return pd.DataFrame(rows, columns=["url", "attempt", "us", "gap_us"]).astype({"gap_us": "Int64"})


def host_gaps(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New and corrected gaps between one host's requests, in order of time, URL and attempt."""
    known = _requests(state)
    arrived = {(us, url, attempt) for rows in batches for us, url, attempt in zip(rows["us"], rows["url"], rows["attempt"])}
    seen = {request[1:] for request in known}
    new = {}
    for request in sorted(arrived):
        if request[1:] not in seen:
            new.setdefault(request[1:], request)
    requests = sorted([*known, *new.values()])
    if new:
        yield _gaps(requests, set(new.values()))
    # Nothing can come before the watermark any more, so of the older requests only the last can be a predecessor.
    settled = state.getCurrentWatermarkMs() * 1000
    old = sum(at < settled for at, *_ in requests)
    requests = requests[max(old - 1, 0) :]
    _keep(state, requests)
    if len(requests) > 1:
        state.setTimeoutTimestamp(max(requests[-1][0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def url_gaps(attempts: DataFrame) -> DataFrame:
    """The gaps between the attempts of each URL with new ones, in order of attempt. A retry may come at any time, so they stay.

    A URL has few attempts but there are very many URLs, so no Python runs for each of them.
    """
    seen = attempts.groupBy("url").agg(F.sort_array(F.collect_set(F.struct("attempt", "us"))).alias("seen"))
    # Of rows that repeat an attempt the earliest counts.
    new = F.filter("seen", lambda x, i: (i == 0) | (x["attempt"] != F.get("seen", i - 1)["attempt"]))
    requests = seen.select("url", new.alias("requests"))
    pairs = F.transform("requests", lambda x, i: F.struct(x.alias("now"), F.get("requests", i - 1).alias("before")))
    return requests.select("url", F.inline(pairs)).select("url", "now.attempt", "now.us", (F.col("now.us") - F.col("before.us")).alias("gap_us"))


def gap_changes(attempts: DataFrame, key: str) -> DataFrame:
    """``url, attempt, us, gap_us`` for each request whose gap is new or has changed, within ``host`` or ``url``.

    ``attempts`` is a stream with ``us``, the request time in microseconds, and a watermark on ``requested_at``.
    """
    if key == "url":
        return url_gaps(attempts)
    return attempts.groupBy(key).applyInPandasWithState(host_gaps, GAPS, STATE, "update", GroupStateTimeout.EventTimeTimeout)
