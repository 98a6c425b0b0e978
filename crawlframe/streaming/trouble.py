"""Stretches of requests that a host refused or failed, found while the log arrives.

Each troubled request is marked with the stretch that it belongs to, and the request after a stretch with the one that it
ends. A late row can split, join or lengthen stretches, but only among requests that are younger than the allowed lateness. So a
host's state holds these, and the name of the stretch that was open before them; a long outage does not make it grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FEWEST_REQUESTS = 3
MARKS = "url string, attempt int, host string, us long, troubled boolean, stretch string"
STATE = "us array<long>, urls array<string>, attempts array<int>, troubled array<boolean>, stretch string"


def is_troubled(status: Column) -> Column:
    """True for time-outs, refusals and server errors."""
    return F.coalesce(status.isin(403, 429) | (status >= 500), F.lit(True))


def mark_requests(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New and changed marks of one host's requests, in order of time, URL and attempt."""
    *known, stretch = state.get if state.exists else ([], [], [], [], None)
    recent = list(zip(*known))
    seen = {request[1:3] for request in recent}
    new = {}
    for request in sorted({r for rows in batches for r in zip(rows["us"], rows["url"], rows["attempt"], rows["troubled"])}):
        if request[1:3] not in seen:
            new.setdefault(request[1:3], request)
    first_new = min(new.values(), default=None)
    settled = state.getCurrentWatermarkMs() * 1000
    marks, kept, open_before = [], [], stretch
    for request in sorted([*recent, *new.values()]):
        us, url, attempt, troubled = request
        mark = stretch = stretch or (f"{us} {attempt} {url}" if troubled else None)
        if not troubled:
            stretch = None
        # What comes before the first new request keeps its mark; a new one without a mark needs no row.
        if new and request >= first_new and (mark or request[1:3] in seen):
            marks.append((url, attempt, key[0], us, troubled, mark))
        if us < settled:
            open_before = stretch
        else:
            kept.append(request)
    if marks:
        yield pd.DataFrame(marks, columns=["url", "attempt", "host", "us", "troubled", "stretch"])
    state.update((*([list(column) for column in zip(*kept)] or [[], [], [], []]), open_before))
    if kept:
        state.setTimeoutTimestamp(max(kept[-1][0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def stretch_marks(attempts: DataFrame) -> DataFrame:
    """The marks of a stream of ``host, url, attempt, us, troubled`` that has a watermark."""
    return attempts.groupBy("host").applyInPandasWithState(mark_requests, MARKS, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def stretches(marks: DataFrame) -> DataFrame:
    """The stretches that the last mark of each request tells of."""
    bad = F.col("troubled")
    found = marks.where("stretch is not null").groupBy("host", "stretch").agg(
        F.timestamp_micros(F.min(F.when(bad, F.col("us")))).alias("first_at"),
        F.timestamp_micros(F.max(F.when(bad, F.col("us")))).alias("last_at"),
        F.count_if(bad).alias("requests"),
        F.count_distinct(F.when(bad, F.col("url"))).alias("urls"),
        F.timestamp_micros(F.min(F.when(~bad, F.col("us")))).alias("recovered_at"),
    )
    return found.where(F.col("requests") >= FEWEST_REQUESTS).drop("stretch")
