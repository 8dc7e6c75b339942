"""Event counts per tumbling UTC hour and day of order time, and watermark lateness.

Bucketing is a grouping on a truncated timestamp, so counts combine map-side and a hot
hour costs no more than any other. Empty buckets are absent, never zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper import constants as C


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hourly(events: DataFrame, ts: str = "order_date") -> DataFrame:
    return events.groupBy(hour_start(F.col(ts)).alias("hour")).agg(F.count(F.lit(1)).alias("order_count"))


def daily(events: DataFrame, ts: str = "order_date") -> DataFrame:
    return events.groupBy(F.to_date(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias("order_count"))


def last_24h(hourly_df: DataFrame, as_of: Column) -> DataFrame:
    """Hours that start at or after as_of minus 24 hours; the hour straddling the edge is dropped whole."""
    return hourly_df.where(F.col("hour") >= as_of - F.expr("INTERVAL 24 HOURS"))


def late_flags(ts: Column, watermark: Column) -> dict[str, Column]:
    """An event is late for a window size when its window ends at or before the watermark.

    Spark's streaming aggregation drops by window end, not by row time, so an event can be
    late for its hour and still count for its day.
    """
    hour_end = hour_start(ts) + F.expr("INTERVAL 1 HOUR")
    day_end = F.to_date(ts).cast("timestamp") + F.expr("INTERVAL 1 DAY")
    return {
        "late_hourly": F.coalesce(hour_end <= watermark, F.lit(False)),
        "late_daily": F.coalesce(day_end <= watermark, F.lit(False)),
    }


def watermark_delay() -> Column:
    return F.expr(f"INTERVAL {C.WATERMARK_SECONDS} SECONDS")
