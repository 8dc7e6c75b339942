"""Volume models over the event history: hour-of-week anomalies and next-day item forecasts.

Both work on counts already reduced to one row per hour or per (item, day), so their windows
and grids are bounded by the time span and the item list, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hourly_counts_with_gaps(events: DataFrame, ts: str = "order_date") -> DataFrame:
    """Events per UTC hour of ``ts`` over the whole span, zero-filled."""
    per = events.groupBy(F.date_trunc("hour", ts).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    span = per.agg(F.min("hour").alias("_a"), F.max("hour").alias("_b"))
    # Day by day, then hour by hour: one stray date far in the past makes no huge array.
    days = span.select("_a", "_b", F.explode(F.sequence(F.to_date("_a"), F.to_date("_b"))).alias("day"))
    hours = F.sequence(F.lit(0), F.lit(23))
    grid = days.select("_a", "_b", "day", F.explode(hours).alias("h")).select(
        "_a", "_b", F.timestamp_add("HOUR", F.col("h"), F.col("day").cast("timestamp")).alias("hour")
    )
    grid = grid.where(F.col("hour").between(F.col("_a"), F.col("_b"))).select("hour")
    return grid.join(per, "hour", "left").fillna(0, ["events"])


def volume_anomalies(events: DataFrame, threshold: float = 3.0, min_weeks: int = 2) -> DataFrame:
    """Per hour: events, the mean and spread learned for its hour of the week from the other
    weeks (leave-one-out), a z-score, and a flag when it lies beyond ``threshold`` spreads.

    Hours of the week with fewer than ``min_weeks`` other observations are not flagged.
    """
    h = hourly_counts_with_gaps(events).withColumn(
        "hour_of_week", ((F.dayofweek("hour") - 1) * 24 + F.hour("hour")).cast("int")
    )
    how = h.groupBy("hour_of_week").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("events").alias("_s"), F.sum(F.col("events") * F.col("events")).alias("_ss")
    )
    j = h.join(how, "hour_of_week")
    n = F.when(F.col("_n") > 1, F.col("_n") - 1)  # null, as all that follows, without other weeks
    s = F.col("_s") - F.col("events")
    ss = F.col("_ss") - F.col("events") * F.col("events")
    mean = s / n
    var = F.greatest(ss / n - mean * mean, F.lit(0.0))
    std = F.sqrt(var * n / F.greatest(n - 1, F.lit(1)))
    z = (F.col("events") - mean) / F.greatest(std, F.lit(1.0))
    return j.select(
        "hour",
        "hour_of_week",
        F.col("events").cast("long").alias("events"),
        F.when(n > 0, mean).alias("expected"),
        F.when(n > 0, std).alias("spread"),
        F.when(n > 0, z).alias("z_score"),
        F.coalesce((n >= min_weeks) & (F.abs(z) > threshold), F.lit(False)).alias("is_anomaly"),
    )


def next_day_forecast(events: DataFrame, window_days: int = 7, alpha: float = 0.5) -> DataFrame:
    """Per item: the next day's event count, blending the item's mean over the last
    ``window_days`` days with its count on the same weekday a week earlier (``alpha`` weight
    on the mean). Days without events count as zero.
    """
    per = events.groupBy("item_name", F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    last_day = per.agg(F.max("day")).first()[0]
    target = F.date_add(F.lit(last_day), 1)
    week_ago = F.date_sub(target, 7)
    on = lambda day: F.coalesce(F.sum(F.when(F.col("day") == day, F.col("events"))), F.lit(0))
    recent = F.sum(F.when(F.col("day") > F.date_sub(F.lit(last_day), window_days), F.col("events")))
    mean = per.groupBy("item_name").agg(
        (F.coalesce(recent, F.lit(0)) / F.lit(float(window_days))).alias("recent_mean"),
        on(F.lit(last_day)).alias("last_day_events"),
        F.when(F.min("day") <= week_ago, on(week_ago)).alias("same_weekday_last_week"),
    )
    blend = F.lit(alpha) * F.col("recent_mean") + F.lit(1 - alpha) * F.coalesce(
        F.col("same_weekday_last_week").cast("double"), F.col("recent_mean")
    )
    return mean.select(
        "item_name",
        target.alias("forecast_day"),
        F.round(blend, 3).alias("forecast_events"),
        F.round("recent_mean", 3).alias("recent_mean"),
        F.coalesce(F.col("last_day_events"), F.lit(0)).cast("long").alias("last_day_events"),
        F.coalesce(F.col("same_weekday_last_week"), F.lit(0)).cast("long").alias("same_weekday_last_week"),
    )
