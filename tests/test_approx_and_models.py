"""Approximate reports against exact answers, and properties of the volume models."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedkeeper.plans import queries
from feedkeeper.plans.feed import Feed
from tests.conftest import data_dir


def test_distinct_customers_within_error(spark):
    base = data_dir("sf0.01")
    got = {r["day"]: r["customers"] for r in queries.approx_distinct_customers_daily(spark, base).collect()}
    ev = Feed(spark, base).events
    exact = {
        r["day"]: r["n"]
        for r in ev.groupBy(F.to_date("order_date").alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    ok = 0
    for d, n in exact.items():
        if n <= 100:
            assert got[d] == n
        ok += abs(got[d] - n) <= 0.05 * n
    assert ok >= 0.95 * len(exact)


def test_quantiles_are_amounts_with_right_rank(spark):
    base = data_dir("sf0.01")
    got = queries.approx_order_value_quantiles(spark, base).collect()
    v = Feed(spark, base).versions.where("is_event").select("channel", (F.col("quantity") * F.col("unit_price")).alias("a"))
    amounts = {}
    for r in v.collect():
        amounts.setdefault(r["channel"], []).append(r["a"])
    for r in got:
        xs = sorted(amounts[r["channel"]])
        assert r["events"] == len(xs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            share = sum(1 for x in xs if x <= r[col]) / len(xs)
            assert r[col] in xs and abs(share - q) <= 0.01 + 1 / len(xs)


def test_top_items_match_exact_counts(spark):
    base = data_dir("sf0.01")
    got = queries.approx_top_items(spark, base).collect()
    counts = Counter(r["item_name"] for r in Feed(spark, base).events.select("item_name").collect())
    n = sum(counts.values())
    exact = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [r["item_rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["est_events"] - counts[r["item_name"]]) <= 0.001 * n
    assert {k for k, _ in exact[:10]} <= {r["item_name"] for r in got}


def test_anomaly_hours_cover_the_span(spark):
    base = data_dir("sf0.001")
    df = queries.volume_anomaly_flags(spark, base)
    hourly = queries.hourly_trend(spark, base)
    assert df.agg(F.sum("events")).first()[0] == hourly.agg(F.sum("order_count")).first()[0]
    assert df.where("events > 0").count() == hourly.count()


def test_forecast_one_row_per_item(spark):
    base = data_dir("sf0.001")
    df = queries.next_day_volume_forecast(spark, base)
    items = Feed(spark, base).events.select("item_name").distinct().count()
    assert df.count() == items
    assert df.where("forecast_events < 0").count() == 0
