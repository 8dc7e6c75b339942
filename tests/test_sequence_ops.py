"""Chunked sequence operators against whole-key windows and brute force, on built rows with
one hot key spread over many chunks, a burst inside one second, and null values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from feedkeeper.operators.availability import nearest_available
from feedkeeper.operators.sequence import count_before, fill_forward, min_after, with_neighbours, with_neighbours_ranged

T0 = dt.datetime(2026, 3, 1)


def rows():
    rnd = random.Random(7)
    out = []
    for i in range(600):  # hot key over days, then a burst within one second
        t = T0 + dt.timedelta(minutes=7 * i) if i < 500 else T0 + dt.timedelta(days=5, microseconds=i)
        out.append(("hot", t, rnd.choice([1, 2, None]), rnd.randint(1, 9)))
    for k in range(40):
        for j in range(rnd.randint(1, 4)):
            out.append((f"k{k}", T0 + dt.timedelta(hours=rnd.randint(0, 200), seconds=j), rnd.choice([3, None]), rnd.randint(1, 9)))
    seen, uniq = set(), []
    for r in out:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            uniq.append(r)
    return uniq


def frame(spark):
    return spark.createDataFrame(rows(), "k string, t timestamp, v int, a int")


def expected_neighbours(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.select("k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"), F.lead("t").over(w).alias("nt"))


def test_neighbours_both_ways(spark):
    df = frame(spark)
    want = sorted(expected_neighbours(df).collect())
    for out in (
        with_neighbours(df, "k", "t", ["v", "t"], ["t"], slice_seconds=3600),
        with_neighbours_ranged(df, "k", "t", ["v", "t"], ["t"], chunks=7),
    ):
        got = sorted(out.select("k", "t", F.col("prev.v").alias("pv"), F.col("prev.t").alias("pt"), F.col("next.t").alias("nt")).collect())
        assert got == want


def test_fill_forward_and_min_after(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("t")
    want_ff = sorted(df.select("k", "t", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("x")).collect())
    got_ff = sorted(fill_forward(df, "k", "t", "v", "x", slice_seconds=3600).select("k", "t", "x").collect())
    assert got_ff == want_ff
    want_ma = sorted(df.select("k", "t", F.min("a").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("x")).collect())
    got_ma = sorted(min_after(df, "k", "t", "a", "x", slice_seconds=3600).select("k", "t", "x").collect())
    assert got_ma == want_ma


def test_min_after_never_looks_ahead_to_the_end(spark, capsys):
    """A window frame that ends at the last row is read anew for every row."""
    min_after(frame(spark), "k", "t", "a", "x").explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_count_before(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, t timestamp, v int, a int").withColumn("at", F.date_trunc("day", "t"))
    got = {(r["k"], r["t"]): r["n"] for r in count_before(df, ["k"], F.col("at"), F.col("a") > 4, "n").collect()}
    assert got == {(k, t): sum(k2 == k and t2.date() < t.date() and a2 > 4 for k2, t2, _, a2 in data) for k, t, _, a in data}


def test_nearest_available(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, t timestamp, v int, a int")
    got_prev = {(r["k"], r["t"]): r["x"] for r in nearest_available(df, ["k"], "t", "a", "x", "prev", lags=3).collect()}
    got_next = {(r["k"], r["t"]): r["x"] for r in nearest_available(df, ["k"], "t", "a", "x", "next", lags=3).collect()}
    for k, t, _, a in data:
        same = [(t2, a2) for k2, t2, _, a2 in data if k2 == k]
        before = [t2 for t2, a2 in same if t2 < t and a2 <= a]
        after = [t2 for t2, a2 in same if t2 > t and a2 <= a]
        assert got_prev[(k, t)] == (max(before) if before else None)
        assert got_next[(k, t)] == (min(after) if after else None)


def test_nearest_available_at_probes(spark):
    from feedkeeper.operators.availability import nearest_available_at

    data = rows()
    df = spark.createDataFrame(data, "k string, t timestamp, v int, a int")
    rnd = random.Random(3)
    probes = [(k, t, rnd.randint(1, 9)) for k, t, _, _ in data[::5]]
    pdf = spark.createDataFrame(probes, "k string, t timestamp, at int")
    for direction in ("prev", "next"):
        got = {(r["k"], r["t"], r["at"]): r["x"] for r in nearest_available_at(pdf, df, ["k"], "t", "a", "at", "x", direction).collect()}
        for k, t, at in probes:
            same = [(t2, a2) for k2, t2, _, a2 in data if k2 == k and a2 <= at]
            c = [t2 for t2, _ in same if (t2 < t if direction == "prev" else t2 > t)]
            want = (max(c) if direction == "prev" else min(c)) if c else None
            assert got[(k, t, at)] == want
