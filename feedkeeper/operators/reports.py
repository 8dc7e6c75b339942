"""Dashboard figures, leaderboards and ordered series.

Scalar figures are conditional aggregates that combine map-side, so each is one pass that
reduces to a single row before any shuffle. Leaderboards aggregate first and take the top
rows with one ordered limit over the (small) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.session import materialize


def amount_double() -> Column:
    """The amount an event carries: quantity times unit_price."""
    return F.col("quantity") * F.col("unit_price")


def rounded_rate(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 4 decimals; 0.0 when den is 0.

    The counts divide as decimal(20,0), whose quotient keeps 18 decimals, so rounding to 4
    happens once, on the exact quotient (a wider operand type would cut the quotient to 6
    decimals first and round twice).
    """
    return F.when(den == 0, F.lit(0.0)).otherwise(
        F.round(num.cast("decimal(20,0)") / den.cast("decimal(20,0)"), 4).cast("double")
    )


def dashboard_summary(events: DataFrame, rejected: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """One row of headline figures.

    The three inputs are tagged and unioned into one narrow frame and reduced by a single
    aggregate, so there is no join and every branch combines map-side.
    """
    since = as_of - F.expr("INTERVAL 24 HOURS")
    ev = events.select(
        F.lit(1).alias("_src"),
        (F.col("event_ts") >= since).alias("_recent"),
        amount_double().alias("_amount"),
        F.lit(None).cast("boolean").alias("_current"),
    )
    rj = rejected.select(
        F.lit(2).alias("_src"),
        (F.col("rejected_at") >= since).alias("_recent"),
        F.lit(None).cast("double").alias("_amount"),
        F.lit(None).cast("boolean").alias("_current"),
    )
    hi = history.select(
        F.lit(3).alias("_src"),
        F.lit(None).cast("boolean").alias("_recent"),
        F.lit(None).cast("double").alias("_amount"),
        F.col("is_current").alias("_current"),
    )
    u = ev.unionByName(rj).unionByName(hi)
    src = F.col("_src")
    return u.agg(
        F.count_if(src == 1).alias("order_count_cumulative"),
        F.count_if((src == 1) & F.col("_recent")).alias("order_count_rolling_24h"),
        F.sum(F.when(src == 1, F.col("_amount"))).alias("total_amount_cumulative"),
        F.avg(F.when(src == 1, F.col("_amount"))).alias("avg_order_value_cumulative"),
        F.count_if(src == 2).alias("rejection_count_cumulative"),
        F.count_if((src == 2) & F.col("_recent")).alias("rejection_count_rolling_24h"),
        F.count_if((src == 3) & F.col("_current")).alias("active_rows"),
        F.count_if((src == 3) & ~F.col("_current")).alias("superseded_rows"),
    ).withColumn("computed_at", as_of)


def rejection_rates(summary: DataFrame) -> DataFrame:
    r, e = F.col("rejection_count_cumulative"), F.col("order_count_cumulative")
    r24, e24 = F.col("rejection_count_rolling_24h"), F.col("order_count_rolling_24h")
    return summary.select(
        "rejection_count_cumulative",
        "order_count_cumulative",
        rounded_rate(r, r + e).alias("rejection_rate_cumulative"),
        "rejection_count_rolling_24h",
        "order_count_rolling_24h",
        rounded_rate(r24, r24 + e24).alias("rejection_rate_rolling_24h"),
    )


def top_n(agg: DataFrame, measure: str, tie: str, n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending then ``tie`` ascending, ranked 1..n.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top ``n`` and only
    those reach one task, so the global rank runs over at most ``n`` rows per task.
    """
    top = agg.orderBy(F.col(measure).desc(), F.col(tie).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col(tie).asc())
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_items(current: DataFrame, n: int = C.TOP_ITEMS) -> DataFrame:
    counts = current.groupBy("item_name").agg(F.count(F.lit(1)).alias("order_count"))
    return top_n(counts, "order_count", "item_name", n, "item_rank").select(
        "item_rank", "item_name", "order_count"
    )


def top_items_by_quantity(current: DataFrame, n: int = C.TOP_ITEMS) -> DataFrame:
    sums = current.groupBy("item_name").agg(
        F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("order_count")
    )
    return top_n(sums, "total_quantity", "item_name", n, "item_rank").select(
        "item_rank", "item_name", "total_quantity", "order_count"
    )


def ordered_series(hourly_24h: DataFrame, daily: DataFrame, spark) -> DataFrame:
    """Both trends as one row per series: an array of (label, count) sorted by bucket.

    The buckets per series are bounded by the time span (hours in a day, days in the feed),
    not by the data, so collecting them into one array is safe.
    """
    h = hourly_24h.select(
        F.lit("hourly_volume_24h").alias("series"),
        F.col("hour").alias("_b"),
        F.date_format("hour", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("label"),
        F.col("order_count").alias("count"),
    )
    d = daily.select(
        F.lit("daily_volume_all_time").alias("series"),
        F.col("day").cast("timestamp").alias("_b"),
        F.date_format("day", "yyyy-MM-dd").alias("label"),
        F.col("order_count").alias("count"),
    )
    names = spark.createDataFrame([("hourly_volume_24h",), ("daily_volume_all_time",)], "series string")
    pts = h.unionByName(d).groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("_b", "label", "count"))).alias("_pts")
    )
    return names.join(pts, "series", "left").select(
        "series",
        F.coalesce(
            F.transform("_pts", lambda p: F.struct(p["label"].alias("label"), p["count"].alias("count"))),
            F.array().cast("array<struct<label:string,count:bigint>>"),
        ).alias("points"),
    )


def price_changes(versions: DataFrame) -> DataFrame:
    """Per item, the amendments that raised or cut the unit price of an order, and by how much in all."""
    by = F.col("unit_price") - F.col("prev_unit_price")
    changed = versions.where(F.col("unit_price") != F.col("prev_unit_price")).withColumn("_by", by)
    return changed.groupBy("item_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("_by") > 0).alias("raises"),
        F.count_if(F.col("_by") < 0).alias("cuts"),
        F.sum(F.greatest("_by", F.lit(0.0))).alias("raised_by"),
        F.sum(F.greatest(-F.col("_by"), F.lit(0.0))).alias("cut_by"),
    )


def retention(current: DataFrame) -> DataFrame:
    """Customers by the week of their first order, and how many of them order in each week after it.

    A customer is reduced to the set of weeks with an order, which the time span bounds however
    many orders there are.
    """
    weeks = current.groupBy("customer_id").agg(
        F.collect_set(F.to_date(F.date_trunc("week", F.col("order_date")))).alias("_weeks")
    )
    active = weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week"))
    later = (F.date_diff("_week", "cohort_week") / 7).cast("int")
    per = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active"))
    # Everyone is active in their own first week, so that week's count is the size of the cohort.
    size = F.first("active").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return per.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def bought_together(current: DataFrame, n: int = C.RECOMMENDED_ITEMS, block: int = 1000) -> DataFrame:
    """For every item, the ``n`` others that most of its customers also ordered; ties by name.

    Items are paired within a customer. One with many items is cut into blocks of about ``block``
    items, each paired with all of the customer's items in a task of its own.
    """
    owned = materialize(current.select("customer_id", "item_name").distinct())
    sizes = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_items")).where("_items > 1")
    sized = owned.join(sizes, "customer_id").withColumn("_blocks", F.ceil(F.col("_items") / block))
    one = sized.select("customer_id", "item_name", F.pmod(F.xxhash64("item_name"), "_blocks").alias("_block"))
    other = sized.select(
        "customer_id",
        F.col("item_name").alias("other_item"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"),
    )
    pairs = one.join(other, ["customer_id", "_block"]).where(F.col("item_name") < F.col("other_item"))
    counted = pairs.groupBy("item_name", "other_item").agg(F.count(F.lit(1)).alias("customers"))
    sides = F.array(
        F.struct("item_name", "other_item"),
        F.struct(F.col("other_item").alias("item_name"), F.col("item_name").alias("other_item")),
    )
    best = Window.partitionBy("item_name").orderBy(F.desc("customers"), "other_item")
    return (
        counted.select("customers", F.inline(sides))
        .withColumn("item_rank", F.row_number().over(best))
        .where(F.col("item_rank") <= n)
        .select("item_name", "item_rank", "other_item", "customers")
    )
