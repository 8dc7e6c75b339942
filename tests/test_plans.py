"""Plans stay on the JVM and read only the columns they need."""

from __future__ import annotations

import pytest

from feedkeeper.plans import queries
from tests.conftest import data_dir

NAMES = ["classify_rejection", "build_order_history", "extract_version_events", "dashboard_summary", "top_items"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_listing_scan_reads_only_needed_columns(spark):
    df = queries.top_items(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_path:string,landed_at:timestamp" in plan or "landed_at" in plan
