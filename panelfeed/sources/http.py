"""Fetching API documents for request windows, in parallel Spark tasks.

Each request row is fetched inside a ``mapInPandas`` task; the number of
partitions bounds the number of concurrent connections, so a multi-year
backfill spreads over the cluster while a live run stays small. A request rate
holds for all tasks together: time is cut into slots of one request each, and
every task has slots of its own, so they need not talk to each other. The fetch
function is injectable (for other transports, and for tests).
"""

from __future__ import annotations

import datetime as dt
import math
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("zone string, poll_end timestamp, role string, url string, status int, body string, "
                "error string, attempts int, fetched_at timestamp")

BUSY = (429, 500, 502, 503, 504)

#: Gets a URL and a timeout; returns status, body and, if the server names one, the seconds to wait before the next request.
Fetcher = Callable[[str, float], tuple]


def waiting_time(value: str | None) -> float:
    """Seconds that a ``Retry-After`` header asks for, given as a number or as a date; 0 without one."""
    if not value:
        return 0.0
    if value.strip().isdigit():
        return float(value)
    try:
        until = parsedate_to_datetime(value)
    except ValueError:
        return 0.0
    until = until if until.tzinfo else until.replace(tzinfo=dt.timezone.utc)
    return max((until - dt.datetime.now(dt.timezone.utc)).total_seconds(), 0.0)


def http_get(url: str, timeout: float) -> tuple[int, str, float]:
    """GET ``url``; returns (status, body text, seconds to wait). HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), 0.0
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), waiting_time(err.headers.get("Retry-After"))


class Pace:
    """Lets one of ``tasks`` parallel tasks send in its own slots of a common ``rate`` (requests a second, or None)."""

    def __init__(self, rate: float | None, task: int, tasks: int, now=time.time, sleep=time.sleep):
        self.rate, self.task, self.tasks, self.now, self.sleep = rate, task, tasks, now, sleep
        self.free = 0

    def wait(self, seconds: float = 0.0) -> None:
        """Sleep ``seconds``, then until the task's next slot."""
        if seconds:
            self.sleep(seconds)
        if self.rate:
            slot = max(math.ceil(self.now() * self.rate), self.free)
            slot += (self.task - slot) % self.tasks
            self.free = slot + 1
            self.sleep(max(slot / self.rate - self.now(), 0.0))


def fetch_all(batches, fetcher: Fetcher, timeout: float, retries: int, backoff: float, pace: Pace):
    """Fetch every request of a task, one after the other."""
    pause = 0.0
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            status, body, error, attempts = None, None, None, 0
            for attempt in range(retries + 1):
                attempts = attempt + 1
                pace.wait(pause)
                pause = 0.0
                try:
                    status, body, *named = fetcher(r.url, timeout)
                    error = None
                    if status not in BUSY:
                        break
                    pause = named[0] if named else 0.0
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                if attempt < retries:
                    pause = max(pause, backoff * (2 ** attempt))
            out.append({"zone": r.zone, "poll_end": r.poll_end, "role": r.role, "url": r.url,
                        "status": status, "body": body, "error": error, "attempts": attempts,
                        "fetched_at": dt.datetime.now(dt.timezone.utc)})
        yield pd.DataFrame(out, columns=["zone", "poll_end", "role", "url", "status", "body", "error",
                                         "attempts", "fetched_at"])


def fetch_windows(requests: DataFrame, fetcher: Fetcher | None = None, concurrency: int | None = None,
                  timeout: float = 30.0, retries: int = 2, backoff: float = 1.0, rate: float | None = None) -> DataFrame:
    """Fetch the document of every request row (zone, poll_end, role, url).

    Transient failures (HTTP 429/5xx, network errors) are retried with
    exponential backoff; the last outcome is kept with its status, body and
    error text, so failed windows stay visible instead of stopping the run.
    ``concurrency`` repartitions the requests to that many parallel tasks.
    All tasks together send at most ``rate`` requests a second (8 tasks if ``concurrency`` is not
    given), and a task pauses for the time that a busy server names. The result is
    computed by every action on it: write it before using it twice.
    """
    reqs = requests.select("zone", "poll_end", "role", "url")
    tasks = concurrency or (8 if rate else None)
    if tasks:
        reqs = reqs.repartition(tasks, "zone", "poll_end")

    def run(batches):
        own = Pace(rate, TaskContext.get().partitionId() % tasks if tasks else 0, tasks or 1)
        yield from fetch_all(batches, fetcher or http_get, timeout, retries, backoff, own)

    return reqs.mapInPandas(run, FETCH_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
