"""What the history queries store on the way, over made-up orders with long notes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from feedkeeper.plans import queries

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Five hundred orders of three versions, the last one a return to the first; the notes are invented filler."""
    folder, lines, files = str(tmp_path_factory.mktemp("feed")), [], []
    for n in range(1500):
        path = f"/landing/{n}.json"
        fields = {
            "order_id": f"ORD-{n // 3}", "customer_id": f"CUST-{n // 3}", "item_name": "Lamp", "quantity": 1 + n % 3 % 2, "unit_price": 2.5,
            "order_date": "2026-03-02T00:00:00Z", "created_time": f"2026-03-02T0{n % 3}:00:00Z", "notes": f"{n} " * 1000,
        }
        lines.append((path, json.dumps(fields)))
        files.append((path, START + dt.timedelta(hours=4 + n % 3), "api"))
    for name, rows, schema in (
        ("order_lines", lines, "file_path string, payload string"),
        ("order_files", files, "file_path string, landed_at timestamp, channel string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _stored(spark) -> int:
    top = (spark.sparkContext.getCheckpointDir() or "").removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) for f in names)


@pytest.mark.parametrize("query, rows", [("scd2_tracked_columns", 1500), ("order_state_as_of", 500)])
def test_notes_are_not_stored_again(spark, base, query, rows):
    landed = spark.read.parquet(os.path.join(base, "order_lines.parquet")).selectExpr("sum(length(payload))").first()[0]
    before = _stored(spark)
    assert len(getattr(queries, query)(spark, base).collect()) == rows
    assert _stored(spark) - before < landed / 2
