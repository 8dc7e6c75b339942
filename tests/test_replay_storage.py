"""Run-by-run outputs over made-up orders: what they store on the way, and orders with many submissions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from feedkeeper.plans import queries
from feedkeeper.plans.replay import Replay
from tests.conftest import assert_same_rows, spark_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _text(hours: float) -> str:
    return (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Two thousand orders of one to four versions that partly land out of order, and one order of 40."""
    folder, lines, files = str(tmp_path_factory.mktemp("feed")), [], []
    versions = [(f"ORD-{n}", k) for n in range(2000) for k in range(1 + n % 4)] + [("ORD-busy", k) for k in range(40)]
    for n, (order, k) in enumerate(versions):
        path = f"/landing/{n}.json"
        fields = {
            "order_id": order, "customer_id": f"CUST-{n % 50}", "item_name": f"Item {n % 7}", "quantity": 1 + k // 2, "unit_price": 2.5,
            "order_date": _text(1), "created_time": _text(1 + k),
        }
        lines.append((path, json.dumps(fields)))
        files.append((path, START + dt.timedelta(hours=2 + (k * 7 + n) % 11, minutes=n % 60), "api"))
    runs = [(h, START + dt.timedelta(hours=h), "failed" if h == 5 else "succeeded", h == 8) for h in range(1, 15)]
    for name, rows, schema in (
        ("order_lines", lines, "file_path string, payload string"),
        ("order_files", files, "file_path string, landed_at timestamp, channel string"),
        ("job_runs", runs, "run_id long, started_at timestamp, outcome string, full_refresh boolean"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _stored(spark) -> int:
    """Bytes below the folder for checkpoints."""
    top = (spark.sparkContext.getCheckpointDir() or "").removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) for f in names)


@pytest.mark.parametrize(
    "query",
    ["history_change_feed", "replay_job_runs", "stream_version_events", "history_reconciliation", "update_order_history", "daily_kpi_series"],
)
def test_less_is_stored_than_was_landed(spark, base, query):
    landed = spark.read.parquet(os.path.join(base, "order_lines.parquet")).selectExpr("sum(length(payload))").first()[0]
    before = _stored(spark)
    getattr(queries, query)(spark, base).collect()
    assert _stored(spark) - before < landed


@pytest.mark.parametrize("output", ["change_feed", "stream_events", "run_report"])
def test_busy_orders_are_judged_like_all_others(spark, base, output):
    """Whether versions are listed per order or spread over tasks makes no difference."""
    listed, spread = (spark_rows(getattr(Replay(spark, base, listed=n), output)) for n in (1000, 2))
    assert listed
    assert_same_rows(spread, listed, output)


def test_rebuilt_history_stores_busy_orders_only(spark, base):
    """Versions of all other orders follow from one shuffle and are not written."""
    landed = spark.read.parquet(os.path.join(base, "order_lines.parquet")).selectExpr("sum(length(payload))").first()[0]
    before = _stored(spark)
    rows = spark_rows(Replay(spark, base).rebuilt_history)
    assert _stored(spark) - before < landed / 20
    assert_same_rows(spark_rows(Replay(spark, base, listed=2).rebuilt_history), rows, "rebuilt_history")
    assert_same_rows(spark_rows(Replay(spark, base).final_history_from_changes), rows, "rebuilt_history")


def test_append_mode_finds_the_events_once(spark, base, monkeypatch):
    calls, find = [], queries._batch_events
    monkeypatch.setattr(queries, "_batch_events", lambda *args: calls.append(args) or find(*args))
    assert queries.hourly_trend_append_mode(spark, base).columns == ["hour", "order_count"]
    assert len(calls) == 1
