"""Counts kept as streaming state against a plain replay of the same events."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from feedkeeper.plans import queries
from feedkeeper.session import new_job_folder
from feedkeeper.streaming import trend_log
from feedkeeper.streaming.trend_log import EVENTS, TrendLog
from tests.conftest import data_dir, spark_rows


def logged(events):
    """(run, series, bucket, count) whenever a run changes a count."""
    total, out = Counter(), set()
    for place in sorted({e[0] for e in events}):
        changed = set()
        for _, run, at, late_hour, late_day in (e for e in events if e[0] == place):
            for series, start, late in (("hourly", at.replace(minute=0), late_hour), ("daily", at.replace(hour=0, minute=0), late_day)):
                if not late:
                    total[series, start] += 1
                    changed.add((run, series, start))
        out |= {(run, series, start, total[series, start]) for run, series, start in changed}
    return out


def test_counts_survive_stops_and_repeat_nothing(spark, monkeypatch):
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 9)
    events = [
        (p, 900 - p, start + dt.timedelta(minutes=rng.randrange(4000)), rng.random() < 0.2, rng.random() < 0.1)
        for p in range(12)
        for _ in range(rng.randrange(40))
    ]
    log = TrendLog(spark, new_job_folder(spark, "trend-log"))
    assert log.read().count() == 0
    for name, first, end in (("a", 0, 1), ("b", 1, 7), ("c", 7, 12)):
        log.land(name, spark.createDataFrame([e for e in events if first <= e[0] < end], EVENTS))
        if name == "b":  # a worker that fails in the middle of a trigger
            with monkeypatch.context() as m:
                m.setattr(trend_log, "_add_runs", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    log.advance()
        log.advance()
        TrendLog(spark, log.root).advance()
        rows = spark_rows(log.read())
        assert len(rows) == len(set(rows)) and set(rows) == logged([e for e in events if e[0] < end])


def test_last_counts_equal_a_replay_of_the_job_history(spark):
    base = data_dir("odd")
    log = queries.stream_trend_state(spark, base).collect()
    late = {(r["order_id"], r["created_time"]): r for r in queries.watermark_late_data(spark, base).collect()}
    want = Counter()
    for r in queries.extract_version_events(spark, base).collect():
        flags = late.get((r["order_id"], r["created_time"]))
        if not (flags and flags["late_hourly"]):
            want["hourly", r["order_date"].replace(minute=0, second=0, microsecond=0)] += 1
        if not (flags and flags["late_daily"]):
            want["daily", r["order_date"].replace(hour=0, minute=0, second=0, microsecond=0)] += 1
    last = Counter()
    for r in log:
        last[r["series"], r["bucket_start"]] = max(last[r["series"], r["bucket_start"]], r["order_count"])
    assert last == want
