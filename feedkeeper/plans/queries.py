"""Named jobs over a folder of feed tables, each returning a DataFrame.

Every job takes ``(spark, base_dir)`` and optional parameters with the feed's defaults. They
read ``order_lines``, ``order_files`` and, for run-by-run jobs, ``job_runs`` from
``base_dir``, and are planned as a whole by Catalyst.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.functions import json_fields as J
from feedkeeper.functions.rules import expectation_predicates
from feedkeeper.operators import history as H
from feedkeeper.operators import reports as RP
from feedkeeper.operators import submissions as S
from feedkeeper.operators import trends as T
from feedkeeper.plans.feed import Feed
from feedkeeper.session import materialize, new_job_folder
from feedkeeper.streaming.trend_log import TrendLog

AsOf = datetime | str


def _feed(spark: SparkSession, base_dir: str, as_of: AsOf, reuse: bool = False) -> Feed:
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return Feed(spark, base_dir, as_of, reuse=reuse)


# ---------------------------------------------------------------- validation


def classify_rejection(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Every submission with the first rule it fails, in fixed order, or null when accepted."""
    f = _feed(spark, base_dir, as_of)
    return f.submissions.select("file_path", "payload", "landed_at", "order_id", "rejection_reason")


def submission_rule_flags(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Each of the four rules judged alone for every submission."""
    f = _feed(spark, base_dir, as_of)
    return S.with_rule_flags(f.parsed, f.clock).select(
        "file_path", "payload", "required_ok", "quantity_ok", "amount_ok", "date_ok"
    )


def malformed_lines(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Non-blank lines that are not one complete JSON object."""
    f = _feed(spark, base_dir, as_of)
    return f.parsed.where(~F.col("is_object")).select(
        "file_path", "landed_at", "payload", F.char_length("payload").cast("long").alias("length")
    )


def rejections_by_reason_daily(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Quarantined submissions per landing day and reason, with their share of the day."""
    f = _feed(spark, base_dir, as_of)
    per = f.submissions.groupBy(F.to_date("landed_at").alias("day"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("day")
    return (
        per.withColumn("_day_total", F.sum("n").over(w))
        .where(F.col("rejection_reason").isNotNull())
        .select(
            "day",
            "rejection_reason",
            F.col("n").alias("rejected"),
            (F.col("n") / F.col("_day_total")).alias("share"),
        )
    )


# ---------------------------------------------------------------- history


def build_order_history(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Type-2 history: one row per order version with validity bounds and a current flag."""
    return _feed(spark, base_dir, as_of).history


def current_orders(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """The open-ended version of every order."""
    return _feed(spark, base_dir, as_of).current.select(
        *C.ORDER_FIELDS, "source_file", "valid_from"
    )


def extract_version_events(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Versions that are new or changed against the version just before them."""
    return _feed(spark, base_dir, as_of).events


def scd2_tracked_columns(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """History that opens a version only when a tracked column changes."""
    return H.tracked_versions(_feed(spark, base_dir, as_of).versions)


def link_predecessor(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Every version paired with the version just before it (nulls for a first version)."""
    v = _feed(spark, base_dir, as_of).versions
    return v.select(
        "order_id",
        "valid_from",
        F.col("prev_created_time").alias("prior_valid_from"),
        F.col("prev_quantity").alias("prior_quantity"),
        F.col("prev_unit_price").alias("prior_unit_price"),
        F.col("prev_item_name").alias("prior_item_name"),
        F.col("is_event").alias("changed"),
    )


def order_state_as_of(
    spark: SparkSession,
    base_dir: str,
    at: AsOf = datetime.fromisoformat("2026-03-20T12:00:00+00:00"),
    as_of: AsOf = C.DEFAULT_AS_OF,
) -> DataFrame:
    """Every order as it stood at sequence time ``at``: the version whose bounds contain it."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at.replace("Z", "+00:00"))
    t = F.lit(at).cast("timestamp")
    h = _feed(spark, base_dir, as_of).history
    return h.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        *C.ORDER_FIELDS, "valid_from"
    )


def identical_resubmissions(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per order with repeats: versions, events, repeats and the first repeat's sequence time."""
    v = _feed(spark, base_dir, as_of).versions
    per = v.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_event").alias("events"),
        F.min(F.when(~F.col("is_event"), F.col("created_time"))).alias("first_repeat"),
    )
    return per.where(F.col("versions") > F.col("events")).select(
        "order_id", "versions", "events", (F.col("versions") - F.col("events")).alias("repeats"), "first_repeat"
    )


def sequence_tie_conflicts(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """(order, sequence time) pairs shared by several accepted submissions, and the one kept."""
    st = _feed(spark, base_dir, as_of).staged
    g = st.groupBy("order_id", "created_time").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(F.struct(*C.TRACKED_COLUMNS)).alias("distinct_values"),
        F.max_by(F.struct("file_path", "quantity"), H.tie_rank()).alias("_kept"),
    )
    return g.where(F.col("submissions") >= 2).select(
        "order_id",
        "created_time",
        "submissions",
        "distinct_values",
        F.col("_kept.file_path").alias("kept_file"),
        F.col("_kept.quantity").alias("kept_quantity"),
    )


def version_count_distribution(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Orders by (history rows, events)."""
    v = _feed(spark, base_dir, as_of).versions
    per = v.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("is_event").alias("events")
    )
    return per.groupBy("versions", "events").agg(F.count(F.lit(1)).alias("orders"))


def amendment_latency(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per order with several events: time from first to last event, and the number of changes."""
    ev = _feed(spark, base_dir, as_of).events
    per = ev.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_time").alias("first_created"),
        F.max("created_time").alias("last_created"),
        F.max_by("order_date", "created_time").alias("order_date"),
    )
    span = F.floor((F.unix_micros("last_created") - F.unix_micros("first_created")) / F.lit(1_000_000))
    return per.where(F.col("_n") >= 2).select(
        "order_id",
        (F.col("_n") - 1).alias("changes"),
        "first_created",
        "last_created",
        span.cast("long").alias("span_seconds"),
        "order_date",
    )


# ---------------------------------------------------------------- trends and reports


def hourly_trend(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Events per UTC hour of order time, all time."""
    return T.hourly(_feed(spark, base_dir, as_of).events)


def daily_trend(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Events per UTC day of order time, all time."""
    return T.daily(_feed(spark, base_dir, as_of).events)


def hourly_trend_24h(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Hourly buckets that start within the last 24 hours."""
    f = _feed(spark, base_dir, as_of)
    return T.last_24h(T.hourly(f.events), f.clock)


def dashboard_summary(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """One row of headline figures."""
    f = _feed(spark, base_dir, as_of, reuse=True)
    return RP.dashboard_summary(f.events, f.rejected, f.history, f.clock)


def rejection_rates(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Rejections over rejections plus events, all time and last 24 hours."""
    return RP.rejection_rates(dashboard_summary(spark, base_dir, as_of))


def top_items(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """The five items with the most current orders."""
    return RP.top_items(_feed(spark, base_dir, as_of).current)


def top_items_by_quantity(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """The five items with the greatest quantity over current orders."""
    return RP.top_items_by_quantity(_feed(spark, base_dir, as_of).current)


def ordered_series(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Both trends as ordered arrays of labelled buckets."""
    f = _feed(spark, base_dir, as_of, reuse=True)
    ev = f.events
    return RP.ordered_series(T.last_24h(T.hourly(ev), f.clock), T.daily(ev), spark)


def item_daily_revenue(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per item and order day: events and the amount they carry."""
    ev = _feed(spark, base_dir, as_of).events
    return ev.groupBy("item_name", F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(RP.amount_double()).alias("amount")
    )


def coupon_usage(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Current orders and their value per coupon code (null included)."""
    cur = _feed(spark, base_dir, as_of).current
    return cur.groupBy("coupon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(RP.amount_double()).alias("value"),
        F.min("created_time").alias("first_seen"),
    )


def top_items_daily(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per order day, the three items with the most events."""
    ev = _feed(spark, base_dir, as_of).events
    per = ev.groupBy(F.to_date("order_date").alias("day"), "item_name").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("item_name").asc())
    return (
        per.withColumn("item_rank", F.row_number().over(w).cast("int"))
        .where(F.col("item_rank") <= C.TOP_ITEMS_PER_DAY)
        .select("day", "item_rank", "item_name", "events")
    )


def item_price_changes(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per item, how many amendments raised or cut the unit price, and by how much."""
    return RP.price_changes(_feed(spark, base_dir, as_of).versions)


def customer_retention(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """How many customers of each first-order week order again in the weeks after."""
    return RP.retention(_feed(spark, base_dir, as_of).current)


def items_bought_together(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """For every item, the five other items that most of its customers also ordered."""
    return RP.bought_together(_feed(spark, base_dir, as_of).current)


# ---------------------------------------------------------------- run by run


def _replay(spark: SparkSession, base_dir: str):
    from feedkeeper.plans.replay import Replay

    return Replay(spark, base_dir)


def update_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after the last run, as the run-by-run changes leave it."""
    return _replay(spark, base_dir).final_history_from_changes


def history_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, inserted, updated and deleted history rows."""
    return _replay(spark, base_dir).change_feed.select(
        "run_id", "change_type", "order_id", "valid_from", "valid_to", "quantity", "unit_price"
    )


def history_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the history folded from run-by-run changes and a full rebuild."""
    rp = _replay(spark, base_dir)
    left = rp.final_history_from_changes
    right = rp.rebuilt_history
    key = ["order_id", "valid_from"]
    others = [c for c in H.HISTORY_COLUMNS if c not in key]
    j = left.alias("l").join(right.alias("r"), key, "full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    side = (
        F.when(F.col("r.is_current").isNull(), F.lit("incremental_only"))
        .when(F.col("l.is_current").isNull(), F.lit("rebuild_only"))
        .when(~same, F.lit("different"))
    )
    return j.select(*key, side.alias("side")).where(F.col("side").isNotNull())


def stream_version_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events emitted run by run, each version judged once when it is inserted."""
    return _replay(spark, base_dir).stream_events.select(
        *C.ORDER_FIELDS, "run_id", "event_ts"
    )


def replay_job_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each succeeded run processed and emitted."""
    return _replay(spark, base_dir).run_report.drop("idx", "epoch")


def _batch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version events with the run whose batch applies their file, and the watermark before it."""
    rp = _replay(spark, base_dir)
    f = Feed(spark, base_dir)
    ev = f.versions.where("is_event").select(
        "order_id", "created_time", "order_date", F.col("source_file").alias("file_path")
    )
    ev = ev.join(rp.files.select("file_path", "run_idx"), "file_path")
    per_run = ev.groupBy("run_idx").agg(F.max("order_date").alias("_max_od"))
    runs = rp.runs.select(F.col("idx").alias("run_idx"), "run_id")
    w = Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, -1)
    marks = runs.join(per_run, "run_idx", "left").withColumn(
        "watermark", F.max("_max_od").over(w) - T.watermark_delay()
    )
    return ev.join(marks.select("run_idx", "run_id", "watermark"), "run_idx").withColumns(
        T.late_flags(F.col("order_date"), F.col("watermark"))
    )


def watermark_late_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events a 2-hour watermark drops from the hourly or daily trend, run by run."""
    ev = _batch_events(spark, base_dir)
    return ev.where(F.col("late_hourly") | F.col("late_daily")).select(
        "order_id", "created_time", "order_date", "run_id", "watermark", "late_hourly", "late_daily"
    )


def _trend_log(spark: SparkSession, base_dir: str, triggers: int = 3, events: DataFrame | None = None) -> TrendLog:
    """Streaming state of the hourly and daily counts after the whole job history.

    The stream is stopped and started again between ``triggers`` stretches of runs. ``events`` are
    those of ``_batch_events``, if the caller has written them already.
    """
    events = (materialize(_batch_events(spark, base_dir)) if events is None else events).withColumnRenamed("run_idx", "run_place")
    runs = _replay(spark, base_dir).runs.count()
    log = TrendLog(spark, new_job_folder(spark, "trend-log"))
    for n in range(triggers):
        log.land(f"stretch-{n}", events.where(F.least(F.floor(F.col("run_place") * triggers / runs), F.lit(triggers - 1)) == n))
        log.advance()
    return log


def stream_trend_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hourly and daily count that a run changed, as the streaming state logged it."""
    return _trend_log(spark, base_dir).read()


def hourly_trend_update_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts in the streaming state after the last run, with a 2-hour watermark."""
    return _trend_log(spark, base_dir).latest("hourly").withColumnRenamed("bucket_start", "hour")


def daily_trend_update_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts in the streaming state after the last run, with a 2-hour watermark."""
    return _trend_log(spark, base_dir).latest("daily").select(F.to_date("bucket_start").alias("day"), "order_count")


def hourly_trend_append_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of the streaming state, once the final watermark has passed each hour's end.

    The final watermark is one value (the greatest order time among events of every batch
    before the last run, minus the delay); it is read as a scalar and used as a filter. The events
    are found once, for it and for the counts.
    """
    ev = materialize(_batch_events(spark, base_dir))
    rp = _replay(spark, base_dir)
    last_idx = rp.runs.agg(F.max("idx")).first()[0]
    newest = ev.where(F.col("run_idx") < F.lit(last_idx)).agg(F.max("order_date")).first()[0]
    hourly = _trend_log(spark, base_dir, events=ev).latest("hourly").withColumnRenamed("bucket_start", "hour")
    if newest is None:
        return hourly.where(F.lit(False))
    mark = F.lit(newest).cast("timestamp") - T.watermark_delay()
    return hourly.where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= mark)


def run_metrics_history(spark: SparkSession, base_dir: str, latest: int = 20) -> DataFrame:
    """Per-run expectation counts over each run's batch, for the latest succeeded runs."""
    rp = _replay(spark, base_dir)
    own = rp.runs.select(F.col("idx").alias("eff_idx"), "epoch")
    subs = rp.submissions.join(own, ["eff_idx", "epoch"])
    preds = expectation_predicates(F.col("as_of"))
    per = subs.groupBy(F.col("eff_idx").alias("idx")).agg(
        F.count(F.lit(1)).alias("rows_in_batch"),
        *[F.count_if(F.coalesce(p, F.lit(True))).alias(n) for n, p in preds.items()],
    )
    top = rp.runs.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("started_at").desc(), F.col("run_id").desc())))
    top = top.where(F.col("_rank") <= latest).select("idx", "run_id", "started_at")
    j = top.join(per, "idx", "left").fillna(0, ["rows_in_batch", *preds])
    rows = F.array(*[F.struct(F.lit(n).alias("expectation"), F.col(n).cast("long").alias("passed")) for n in preds])
    return j.select("run_id", "started_at", F.col("rows_in_batch").cast("long").alias("rows_in_batch"), F.inline(rows)).select(
        "run_id", "started_at", "rows_in_batch", "expectation", "passed", (F.col("rows_in_batch") - F.col("passed")).alias("failed")
    )


def ingest_latency_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per succeeded run: files waiting, the oldest wait, and failed runs just before it."""
    rp = _replay(spark, base_dir)
    per = rp.files.groupBy(F.col("run_idx").alias("idx")).agg(
        F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("_first")
    )
    j = rp.runs.join(per, "idx", "left")
    wait = F.floor((F.unix_micros("started_at") - F.unix_micros("_first")) / F.lit(1_000_000)).cast("long")
    return j.select(
        "run_id",
        "started_at",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        wait.alias("max_wait_seconds"),
        F.col("failed_before").cast("long").alias("failed_before"),
    )


def tables_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedkeeper.sources import tables

    return tables.order_lines(spark, base_dir)


# ---------------------------------------------------------------- approximate and modelled

TRACKED_ITEMS = 16_384


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Distinct customers with an event per order day, by a HyperLogLog sketch of 16,384 registers:
    exact for small days, a relative standard error below 1% for large ones."""
    ev = _feed(spark, base_dir, as_of).events.select(F.to_date("order_date").alias("day"), "customer_id")
    return ev.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Median, 90th and 99th percentile of event amounts per channel (Greenwald-Khanna summary,
    rank error at most 1/10000), with the exact event count."""
    v = _feed(spark, base_dir, as_of).versions.where("is_event")
    q = v.groupBy("channel").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(RP.amount_double(), [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return q.select("channel", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_items(spark: SparkSession, base_dir: str, n: int = 20, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """The items with most events, from a frequent-items sketch of fixed size (``TRACKED_ITEMS``
    counters); counts are exact while there are no more items than that."""
    ev = _feed(spark, base_dir, as_of).events
    found = ev.agg(F.expr(f"approx_top_k(item_name, {10 * n}, {TRACKED_ITEMS})").alias("top")).select(F.explode("top").alias("x"))
    counts = found.select(F.col("x.item").alias("item_name"), F.col("x.count").alias("est_events"))
    return RP.top_n(counts, "est_events", "item_name", n, "item_rank").select("item_rank", "item_name", "est_events")


def volume_anomaly_flags(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Hours of order time whose event count is far from what its hour of the week usually sees."""
    from feedkeeper.operators.forecast import volume_anomalies

    return volume_anomalies(_feed(spark, base_dir, as_of).events)


def next_day_volume_forecast(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Next day's event count per item from its daily history."""
    from feedkeeper.operators.forecast import next_day_forecast

    return next_day_forecast(_feed(spark, base_dir, as_of).events)


def daily_kpi_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures as they stood at the end of each landing day.

    Each day is treated as a run at the following midnight that rebuilds from every file
    landed before it, which is exactly the replay of a full refresh; the day calendar is
    derived from the listing.
    """
    from feedkeeper.plans.replay import Replay
    from feedkeeper.sources import tables

    files = tables.order_files(spark, base_dir)
    days = files.agg(F.to_date(F.min("landed_at")).alias("_a"), F.to_date(F.max("landed_at")).alias("_b")).select(
        F.explode(F.sequence("_a", "_b")).alias("day")
    )
    runs = days.select(
        F.row_number().over(Window.orderBy("day")).cast("long").alias("run_id"),
        F.date_add("day", 1).cast("timestamp").alias("started_at"),
        F.lit("succeeded").alias("outcome"),
        F.lit(True).alias("full_refresh"),
        "day",
    )
    rp = Replay(spark, base_dir, job_runs=runs.drop("day"), before_start=True)
    rep = rp.run_report
    keys = rp.judged_keys.select("epoch", "order_id", "is_event", "v.quantity", "v.unit_price")
    orders = keys.groupBy("epoch", "order_id").agg(F.sum(F.when(F.col("is_event"), RP.amount_double())).alias("_amount"))
    state = orders.groupBy("epoch").agg(F.sum("_amount").alias("amount_cumulative"), F.count(F.lit(1)).alias("active_rows"))
    out = rep.join(state, "epoch", "left").join(runs.select("run_id", "day"), "run_id")
    r, e = F.col("rejected"), F.col("events")
    return out.select(
        "day",
        F.col("events").alias("events_cumulative"),
        "amount_cumulative",
        F.col("rejected").alias("rejections_cumulative"),
        RP.rounded_rate(r, r + e).alias("rejection_rate"),
        F.coalesce(F.col("active_rows"), F.lit(0)).cast("long").alias("active_rows"),
    )


# ---------------------------------------------------------------- single operators


def _rule(spark: SparkSession, base_dir: str, flag: str, as_of: AsOf) -> DataFrame:
    f = _feed(spark, base_dir, as_of)
    return S.with_rule_flags(f.parsed, f.clock).select("file_path", "payload", F.col(flag).alias("passed"))


def check_required_fields(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per submission: are the six required fields present, non-null and not exactly ""?"""
    return _rule(spark, base_dir, "required_ok", as_of)


def check_quantity(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per submission: is quantity a JSON integer of at least 1?"""
    return _rule(spark, base_dir, "quantity_ok", as_of)


def check_amount(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per submission: is the price a finite number and quantity times price positive?"""
    return _rule(spark, base_dir, "amount_ok", as_of)


def check_future_date(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Per submission: is order_date not text sorting after the clock?"""
    return _rule(spark, base_dir, "date_ok", as_of)


def add_provenance(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Every landed line stamped with its source file and processing (landing) time."""
    f = _feed(spark, base_dir, as_of)
    return f.lines.select(
        F.col("payload").alias("_raw"), F.col("file_path").alias("_source_file"), F.col("landed_at").alias("_ingest_ts")
    )


def stage_accepted(spark: SparkSession, base_dir: str, as_of: AsOf = C.DEFAULT_AS_OF) -> DataFrame:
    """Accepted submissions with typed order and sequence times, ready for versioning."""
    return _feed(spark, base_dir, as_of).staged.drop("payload")
