"""The state behind the host trouble stream, fed with late and repeated requests made up for the test."""

from __future__ import annotations

import random

import pandas as pd

from crawlframe.streaming.trouble import mark_requests
from test_gap_state import State


def test_late_requests_split_and_join_stretches():
    rng = random.Random(3)
    for _ in range(200):
        late = 20_000
        requests = [(rng.randrange(200) * 1_000_000, f"u{i % 7}", i // 7, rng.random() < 0.7) for i in range(40)]
        arrival = sorted(requests, key=lambda r: r[0] + rng.randrange(late * 1000))
        arrival += arrival[-2:]
        state, marks, newest = State(), {}, 0
        for at in range(0, len(arrival), 5):
            part = arrival[at : at + 5]
            rows = pd.DataFrame([r for r in part], columns=["us", "url", "attempt", "troubled"])
            for out in mark_requests(("h",), iter([rows]), state):
                marks |= {(r.us, r.url, r.attempt): r.stretch for r in out.itertuples()}
            newest = max(newest, *(r[0] for r in part))
            state.watermark = max(0, newest // 1000 - late)
        expected, stretch = {}, None
        for us, url, attempt, troubled in sorted(requests):
            stretch = stretch or (f"{us} {attempt} {url}" if troubled else None)
            if stretch:
                expected[us, url, attempt] = stretch
            stretch = stretch if troubled else None
        assert {request: mark for request, mark in marks.items() if mark} == expected
        state.watermark = 10**9
        assert list(mark_requests(("h",), iter([]), state)) == [] and state.get[:4] == ([], [], [], [])
