"""Watermarked streaming trends, run by run, on events the test builds.

Three runs share one checkpoint, as three triggered runs of the job would. The expected
counts follow Spark's rule: a window is dropped for a late event when it ended at or before
the watermark (greatest order time seen in earlier batches minus 2 hours).
"""

from __future__ import annotations

import datetime as dt
import os

from feedkeeper.session import new_job_folder
from feedkeeper.streaming.trends import StreamingTrend

D1 = dt.datetime(2026, 3, 9)
D2 = dt.datetime(2026, 3, 10)


def write_run(spark, root, run, times):
    rows = [(f"ORD-{run}-{i}", "CUST-1", "Item", 1, 1.0, t, t, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(
        rows,
        "order_id string, customer_id string, item_name string, quantity bigint, unit_price double, "
        "order_date timestamp, created_time timestamp, event_ts timestamp",
    )
    df.write.mode("overwrite").parquet(os.path.join(root, f"run={run}"))


def table(trend):
    return {r["bucket_start"]: r["order_count"] for r in trend.read().collect()}


def test_watermark_trace(spark):
    root = new_job_folder(spark, "events")
    out = new_job_folder(spark, "trends")
    hourly = StreamingTrend(spark, root, os.path.join(out, "h_update"), "1 hour", "update")
    daily = StreamingTrend(spark, root, os.path.join(out, "d_update"), "1 day", "update")
    hourly_append = StreamingTrend(spark, root, os.path.join(out, "h_append"), "1 hour", "append")
    runs = [
        [D2.replace(hour=12, minute=10), D1.replace(hour=3)],
        [D2.replace(hour=9, minute=30), D2.replace(hour=10, minute=5), D1.replace(hour=5)],
        [D2.replace(hour=12, minute=20)],
    ]
    for i, times in enumerate(runs, start=1):
        write_run(spark, root, i, times)
        for t in (hourly, daily, hourly_append):
            t.run_once()
    h = table(hourly)
    assert h == {D1.replace(hour=3): 1, D2.replace(hour=10): 1, D2.replace(hour=12): 2}
    d = table(daily)
    assert d == {D1: 1, D2: 4}
    # Only windows that ended at or before the final watermark (D2 12:20 - 2 h) are appended;
    # D2 10:00-11:00 is still open.
    a = table(hourly_append)
    assert a == {D1.replace(hour=3): 1}
