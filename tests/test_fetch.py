"""Parallel fetching of request windows with a made-up fetch function (no network in tests)."""

import datetime as dt
import time
from email.utils import format_datetime

import pandas as pd
from panelfeed.sources.http import Pace, fetch_all, waiting_time


def _fake_fetch(url, timeout):
    # Made up for the test: fails once per URL family, then answers with a tiny document.
    if "T00:00&end_date" in url and "baseline" not in url:
        raise OSError("made-up connection reset")
    if url.endswith("time_trunc=day") and "T13:00&" in url:
        return 503, ""
    return 200, '{"included": []}'


class Clock:
    """A made-up clock: sleeping moves it on."""

    def __init__(self, start):
        self.time = start

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds


def test_parallel_tasks_keep_one_request_rate():
    # A made-up year of hourly requests over 16 tasks that start at odd times; some answers ask for a pause.
    rate, tasks, sent, pauses = 5.0, 16, [], []
    for task in range(tasks):
        clock = Clock(1000 + task * 0.37)
        busy = iter(range(10_000))

        def get(url, timeout):
            sent.append(clock.time)
            if next(busy) % 50 == 7:
                pauses.append((task, clock.time))
                return 429, "", 30.0
            clock.time += 0.05 * (task % 5)
            return 200, "{}"

        urls = pd.DataFrame({"zone": "Z", "poll_end": pd.Timestamp(0), "role": "current", "url": [str(i) for i in range(8760 // tasks)]})
        pace = Pace(rate, task, tasks, clock.now, clock.sleep)
        before = len(sent)
        got = pd.concat(fetch_all([urls], get, 1.0, 2, 1.0, pace))
        assert set(got["status"]) == {200} and len(got) == len(urls)
        own = sent[before:]
        assert all(min(t for t in own if t > at) >= at + 30 for p, at in pauses if p == task)
    sent.sort()
    assert min(b - a for a, b in zip(sent, sent[1:])) > 0.999 / rate
    assert sent[-1] - sent[0] < 1.5 * 8760 / rate


def test_waiting_time():
    assert [waiting_time(v) for v in (None, "", "12", "soon", "Wed, 21 Oct 2015 07:28:00 GMT")] == [0, 0, 12, 0, 0]
    assert 3000 < waiting_time(format_datetime(dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1))) <= 3600
