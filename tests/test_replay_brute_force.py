"""Run-by-run outputs against a one-run-at-a-time model of the job history."""

from __future__ import annotations

import pytest

from feedkeeper.plans import queries
from tests import brute_force
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    base = data_dir(request.param)
    return base, brute_force.replay(base)


def test_change_feed(spark, case):
    base, (_, changes, _, _) = case
    got = spark_rows(queries.history_change_feed(spark, base))
    assert_same_rows(got, changes, "history_change_feed")


def test_stream_events(spark, case):
    base, (_, _, events, _) = case
    got = spark_rows(queries.stream_version_events(spark, base))
    assert_same_rows(got, events, "stream_version_events")


def test_run_reports(spark, case):
    base, (reports, _, _, _) = case
    got = spark_rows(queries.replay_job_runs(spark, base))
    assert_same_rows(got, reports, "replay_job_runs")


def test_final_history(spark, case):
    base, (_, _, _, final) = case
    df = queries.update_order_history(spark, base).select("order_id", "valid_from", "valid_to")
    assert_same_rows(spark_rows(df), final, "update_order_history")


def test_reconciliation_is_empty(spark, case):
    base, _ = case
    assert queries.history_reconciliation(spark, base).count() == 0
