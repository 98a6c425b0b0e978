"""The state behind the streaming gap audit, fed with late and repeated requests made up for the test."""

from __future__ import annotations

import random

import pandas as pd

from crawlframe.streaming.gaps import gap_changes, host_gaps


class State:
    """Stands in for Spark's state of one key."""

    def __init__(self):
        self.exists, self.get, self.watermark, self.timer = False, None, 0, None

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, ms):
        assert ms > self.watermark
        self.timer = ms


def test_late_requests_correct_the_next_gap_and_old_ones_leave():
    rng = random.Random(6)
    for _ in range(200):
        late = 20_000
        requests = [(rng.randrange(200) * 1_000_000, f"u{i % 7}", i // 7) for i in range(30)]
        arrival = sorted(requests, key=lambda r: r[0] + rng.randrange(late * 1000))
        arrival += arrival[-2:]
        state, gaps, newest = State(), {}, 0
        for at in range(0, len(arrival), 5):
            part = arrival[at : at + 5]
            rows = pd.DataFrame([(u, a, t) for t, u, a in part], columns=["url", "attempt", "us"])
            for out in host_gaps(("h",), iter([rows]), state):
                gaps |= {(r.url, r.attempt): None if pd.isna(r.gap_us) else r.gap_us for r in out.itertuples()}
            newest = max(newest, *(t for t, *_ in part))
            state.watermark = max(0, newest // 1000 - late)
        requests.sort()
        assert gaps == {r[1:]: r[0] - before[0] if before else None for before, r in zip([None, *requests], requests)}
        state.watermark = 10**9
        assert list(host_gaps(("h",), iter([]), state)) == [] and len(state.get[0]) == 1


def test_gaps_between_attempts_take_no_python_for_each_url(spark):
    rows = [("a", 2, 5_000), ("a", 1, 1_000), ("a", 2, 5_000), ("a", 4, 4_000), ("b", 1, 7_000)]
    gaps = gap_changes(spark.createDataFrame(rows, "url string, attempt int, us long"), "url")
    assert sorted(tuple(row) for row in gaps.collect()) == [("a", 1, 1_000, None), ("a", 2, 5_000, 4_000), ("a", 4, 4_000, -1_000), ("b", 1, 7_000, None)]
    assert "Pandas" not in gaps._jdf.queryExecution().toString()
