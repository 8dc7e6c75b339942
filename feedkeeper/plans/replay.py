"""The feed as processed run by run, derived for all runs at once.

The job history says which runs succeeded. Run ``k`` applies the files that landed after the
previous succeeded run started and at or before ``k`` started, judging them at ``k``'s start.
A full-refresh run discards state and re-applies every file landed so far at its own start,
which begins a new *epoch*. Within an epoch a file is applied exactly once, at its
*effective run*: its landing run, or the epoch's refresh run for files that landed earlier.

Instead of looping over runs, every output is expressed per (epoch, run) in one plan:

* each version key ``(order_id, created_time)`` arrives at the first effective run holding an
  accepted submission for it, and its kept values change only at runs that bring a winning
  tie (later runs' files always landed later);
* the version just before a key when it was inserted is the nearest earlier key that had
  already arrived; the one after it likewise;
* history size, events, watermarks and changes per run then follow from aggregates and small
  windows over the runs table (one row per triggered run, which grows with time, not data).

Nearly every order has a few versions. They are shuffled by order once and listed in one row per
order (``operators.arrivals``), where events and changes are found. The few orders with more than
``LISTED`` submissions are spread over many tasks instead (``availability.nearest_available``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.functions import json_fields as J
from feedkeeper.functions import rules as R
from feedkeeper.operators import arrivals as A
from feedkeeper.operators import history as H
from feedkeeper.operators import submissions as S
from feedkeeper.operators import trends as T
from feedkeeper.operators.availability import nearest_available, nearest_available_at
from feedkeeper.operators.sequence import DEFAULT_SLICE_SECONDS
from feedkeeper.session import apply_required_conf, materialize
from feedkeeper.sources import tables

# The first two decide which of two submissions with the same order and time is kept.
VALUE_COLUMNS = ["landed_at", "file_path", "customer_id", "item_name", "quantity", "unit_price", "order_date", "channel"]
LISTED = 100


def succeeded_runs(job_runs: DataFrame) -> DataFrame:
    """Succeeded runs in start order: ``idx`` (1..n), ``run_id``, ``started_at``, ``prev_started``
    (previous succeeded start), ``full_refresh``, ``failed_before``, ``epoch`` (idx of the latest
    full refresh at or before it, 1 for the first epoch) and ``epoch_end``.

    The job history has one row per trigger, so these windows over the whole table are small.
    """
    order = Window.orderBy("started_at", "run_id")
    runs = job_runs.withColumn("_failed", (F.col("outcome") != "succeeded").cast("long")).withColumn(
        "_fails", F.sum("_failed").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    ok = runs.where(F.col("outcome") == "succeeded")
    w = Window.orderBy("started_at", "run_id")
    ok = ok.withColumns(
        {
            "idx": F.row_number().over(w),
            "prev_started": F.lag("started_at").over(w),
            "failed_before": F.col("_fails") - F.coalesce(F.lag("_fails").over(w), F.lit(0)),
        }
    )
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    ok = ok.withColumn(
        "epoch", F.coalesce(F.max(F.when(F.col("full_refresh"), F.col("idx"))).over(upto), F.lit(1))
    )
    ends = Window.partitionBy("epoch")
    return ok.withColumn("epoch_end", F.max("idx").over(ends)).select(
        "idx", "run_id", "started_at", "prev_started", "full_refresh", "failed_before", "epoch", "epoch_end"
    )


def files_by_run(files: DataFrame, runs: DataFrame, before_start: bool = False) -> DataFrame:
    """Each file with the succeeded run that applies it: ``prev_started < landed_at <= started_at``.

    A range join made an equi-join on landing day: each run interval is spread over the days it
    covers (bounded by the gap between runs), so no file is compared with every run. The first
    run's interval starts at the earliest landing, one scalar read from the listing. Files that
    landed after the last run are in no batch. With ``before_start`` a run takes only files
    landed strictly before it starts (a run at midnight closing the previous day).
    """
    first_landed = files.agg(F.min("landed_at")).first()[0]
    lower = F.coalesce(F.col("prev_started"), F.lit(first_landed).cast("timestamp"), F.col("started_at"))
    spread = runs.withColumn(
        "_day", F.explode(F.sequence(F.to_date(F.least(lower, F.col("started_at"))), F.to_date("started_at")))
    )
    keyed = files.withColumn("_day", F.to_date("landed_at"))
    if before_start:
        in_run = (F.col("prev_started").isNull() | (F.col("landed_at") >= F.col("prev_started"))) & (
            F.col("landed_at") < F.col("started_at")
        )
    else:
        in_run = (F.col("prev_started").isNull() | (F.col("landed_at") > F.col("prev_started"))) & (
            F.col("landed_at") <= F.col("started_at")
        )
    return keyed.join(spread, "_day").where(in_run).drop("_day")


@dataclass
class Replay:
    """Run-by-run outputs of the feed, for the job history in ``base_dir``."""

    spark: SparkSession
    base_dir: str
    slice_seconds: int = DEFAULT_SLICE_SECONDS
    listed: int = LISTED
    job_runs: DataFrame | None = field(default=None, repr=False)
    before_start: bool = False
    _files: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        apply_required_conf(self.spark)

    @cached_property
    def runs(self) -> DataFrame:
        jr = self.job_runs if self.job_runs is not None else tables.job_runs(self.spark, self.base_dir)
        return materialize(succeeded_runs(jr))

    @cached_property
    def files(self) -> DataFrame:
        """Listed files with the index of the run that lands them (``run_idx``)."""
        f = self._files if self._files is not None else tables.order_files(self.spark, self.base_dir)
        r = self.runs.select("idx", "run_id", "started_at", "prev_started")
        return files_by_run(f, r, self.before_start).select(
            "file_path", "landed_at", "channel", F.col("idx").alias("run_idx")
        )

    @cached_property
    def epochs(self) -> DataFrame:
        """For each run index, the epochs whose state includes files of that run."""
        e = self.runs.select("idx", "epoch", "epoch_end")
        later = Window.orderBy("idx").rowsBetween(0, Window.unboundedFollowing)
        return e.select(F.col("idx").alias("run_idx"), F.collect_set("epoch").over(later).alias("_epochs"))

    @cached_property
    def applied_files(self) -> DataFrame:
        """One row per (file, epoch that applies it): ``eff_idx`` and its ``as_of`` clock."""
        fe = self.files.join(self.epochs, "run_idx").withColumn("epoch", F.explode("_epochs")).drop("_epochs")
        fe = fe.withColumn("eff_idx", F.greatest("run_idx", "epoch"))
        clocks = self.runs.select(F.col("idx").alias("eff_idx"), F.col("started_at").alias("as_of"))
        return fe.join(clocks, "eff_idx")

    def _applied(self, lines: DataFrame) -> DataFrame:
        """Parsed lines per epoch, each with its effective run ``eff_idx`` and that run's start ``as_of``.

        Lines are parsed before they meet the run assignment: parsing does not depend on the
        run, and it then runs at the scan's parallelism instead of after a shuffle that adaptive
        execution may merge into few tasks. A line meets its file once and is repeated for the
        epochs only afterwards.
        """
        applied = F.collect_list(F.struct("epoch", "eff_idx", "as_of"))
        files = self.applied_files.groupBy("file_path", "landed_at", "channel").agg(applied.alias("_applied"))
        return lines.join(files, "file_path").select("*", F.inline("_applied")).drop("_applied")

    @cached_property
    def parsed(self) -> DataFrame:
        return S.parse_submissions(tables.order_lines(self.spark, self.base_dir))

    @cached_property
    def submissions(self) -> DataFrame:
        """Every submission per epoch, judged at its effective run's start."""
        return self._judged(self.parsed)

    def _judged(self, lines: DataFrame) -> DataFrame:
        return self._applied(lines).withColumn("rejection_reason", R.classify(F.col("as_of")))

    @cached_property
    def busy_orders(self) -> DataFrame:
        """Orders with more than ``LISTED`` submissions."""
        order = J.member(J.parse_line(F.col("payload")), "order_id")
        ids = tables.order_lines(self.spark, self.base_dir).select(J.text_value(order, J.kind(order)).alias("order_id"))
        return materialize(ids.groupBy("order_id").count().where(F.col("count") > self.listed).select("order_id"))

    def _accepted(self, busy: bool) -> DataFrame:
        """Accepted submissions of busy or of all other orders as ``v``, with the list ``applied`` of the epochs and runs that accept them.

        Lines that fail at any clock are dropped before they meet their file, and only the values kept go
        with the rest. Only lines of one file can tie in landing time and path. The greatest text among
        them is kept while a file's lines are together, so that no text is sent on.
        """
        lines = self.parsed.where(R.acceptable()).select(
            "file_path", "payload", "is_object", "s_order_date", "order_id", F.col("created_ts").alias("created_time"),
            "customer_id", "item_name", "quantity", "unit_price", F.col("order_ts").alias("order_date"),
        )
        lines = lines.join(F.broadcast(self.busy_orders), "order_id", "left_semi" if busy else "left_anti")
        accepted = self._applied(lines).where(R.date_ok(F.col("as_of")))
        own = ["file_path", "landed_at", "channel"]
        kept = accepted.groupBy(*own, "epoch", "eff_idx", "order_id", "created_time").agg(
            F.max(F.struct("payload", *[c for c in VALUE_COLUMNS if c not in own])).alias("_kept")
        )
        values = [F.col(c) if c in own else F.col(f"_kept.{c}").alias(c) for c in VALUE_COLUMNS]
        kept = kept.select("file_path", "order_id", "created_time", F.struct(*values).alias("v"), F.struct("epoch", "eff_idx").alias("_run"))
        return kept.groupBy("file_path", "order_id", "created_time", "v").agg(F.collect_list("_run").alias("applied")).drop("file_path")

    @cached_property
    def listed_versions(self) -> DataFrame:
        """One row per version of every order that is not busy, beside the list of all versions of its order."""
        return A.listed_versions(self._accepted(busy=False))

    @cached_property
    def value_versions(self) -> DataFrame:
        """Of busy orders, per (epoch, key, effective run) with accepted submissions: the winning submission."""
        return materialize(
            self._accepted(busy=True).select("order_id", "created_time", "v", F.inline("applied")).groupBy("epoch", "order_id", "created_time", "eff_idx").agg(F.max("v").alias("v"))
        )

    @cached_property
    def keys(self) -> DataFrame:
        """Of busy orders, per (epoch, key): arrival run ``arrived``, values at arrival, and the final values."""
        k = self.value_versions.groupBy("epoch", "order_id", "created_time").agg(
            F.min("eff_idx").alias("arrived"),
            F.min_by("v", "eff_idx").alias("first_v"),
            F.max_by("v", "eff_idx").alias("last_v"),
            F.max("eff_idx").alias("last_change"),
        )
        k = materialize(k)
        k = materialize(
            nearest_available(
                k, ["epoch", "order_id"], "created_time", "arrived", "pred_at_arrival", "prev", slice_seconds=self.slice_seconds
            )
        )
        return materialize(
            nearest_available(
                k, ["epoch", "order_id"], "created_time", "arrived", "succ_at_arrival", "next", slice_seconds=self.slice_seconds
            )
        )

    def _value_as_of(self, probes: DataFrame, key_col: str, at_col: str, out: str) -> DataFrame:
        """Attach the kept values of key ``(epoch, order_id, key_col)`` as they stood after run ``at_col``."""
        vv = self.value_versions.select(
            "epoch", "order_id", F.col("created_time").alias(key_col), F.col("eff_idx").alias("_vi"), "v"
        )
        hits = (
            probes.select("epoch", "order_id", key_col, at_col)
            .distinct()
            .join(vv, ["epoch", "order_id", key_col])
            .where(F.col("_vi") <= F.col(at_col))
            .groupBy("epoch", "order_id", key_col, at_col)
            .agg(F.max_by("v", "_vi").alias(out))
        )
        return probes.join(hits, ["epoch", "order_id", key_col, at_col], "left")

    @cached_property
    def judged_keys(self) -> DataFrame:
        """Each key when it arrives, with ``is_event``: whether it differs from the key before it at that run."""
        busy = self.keys.select("epoch", "order_id", "created_time", "arrived", "first_v", "pred_at_arrival")
        busy = self._value_as_of(busy, "pred_at_arrival", "arrived", "pred_v").select(
            "epoch", F.col("arrived").alias("idx"), "order_id", "created_time", F.col("first_v").alias("v"), "pred_v"
        )
        few = A.arrivals(self.listed_versions).select("epoch", "idx", "order_id", "created_time", "v", F.col("before.v").alias("pred_v"))
        differs = F.col("pred_v").isNull()
        for c in C.TRACKED_COLUMNS:
            differs = differs | ~F.col(f"v.{c}").eqNullSafe(F.col(f"pred_v.{c}"))
        return few.unionByName(busy).withColumn("is_event", differs).drop("pred_v")

    @cached_property
    def stream_events(self) -> DataFrame:
        """Each key judged once, when it arrives, against the key before it at that run."""
        runs = self.runs.select("idx", "run_id")
        return self.judged_keys.where("is_event").join(runs, "idx").select(
            "epoch",
            "idx",
            "order_id",
            *[F.col(f"v.{c}").alias(c) for c in ["customer_id", "item_name", "quantity", "unit_price", "order_date"]],
            "created_time",
            "run_id",
            F.col("v.landed_at").alias("event_ts"),
        )

    def final_epoch(self) -> DataFrame:
        return self.runs.agg(F.max("epoch").alias("epoch"))

    @cached_property
    def change_feed(self) -> DataFrame:
        """Row-level changes of the stored history per run: insert, update, delete."""
        few = A.changes(self.listed_versions, self.refreshes)
        changes = few.unionByName(self._busy_changes()).join(self.runs.select("idx", "run_id"), "idx")
        return changes.select(
            "run_id",
            "change_type",
            "order_id",
            "valid_from",
            "valid_to",
            F.col("v.quantity").alias("quantity"),
            F.col("v.unit_price").alias("unit_price"),
            "epoch",
            "idx",
            "v",
        )

    def _busy_changes(self) -> DataFrame:
        keys = self.keys
        # Within an epoch, after its first run: inserts of arriving keys.
        inserts = keys.select(
            "epoch",
            F.col("arrived").alias("idx"),
            "order_id",
            F.col("created_time").alias("valid_from"),
            F.col("succ_at_arrival").alias("valid_to"),
            F.col("first_v").alias("v"),
            F.lit("insert").alias("change_type"),
        )
        # The key just before an arriving key, when it arrived earlier, gets a new end.
        ends = (
            keys.where(F.col("pred_at_arrival").isNotNull())
            .select("epoch", "order_id", F.col("pred_at_arrival").alias("valid_from"), "arrived", "created_time")
            .groupBy("epoch", "order_id", "valid_from", "arrived")
            .agg(F.min("created_time").alias("valid_to"))
        )
        arrived_at = keys.select("epoch", "order_id", F.col("created_time").alias("valid_from"), F.col("arrived").alias("_own"))
        ends = ends.join(arrived_at, ["epoch", "order_id", "valid_from"]).where(F.col("_own") < F.col("arrived"))
        # A later winning tie replaces a key's values at its run.
        ties = self.value_versions.join(
            keys.select("epoch", "order_id", "created_time", "arrived"), ["epoch", "order_id", "created_time"]
        ).where(F.col("eff_idx") > F.col("arrived"))
        tie_probes = ties.select("epoch", "order_id", F.col("created_time").alias("valid_from"), F.col("eff_idx").alias("at"))
        key_rows = keys.select("epoch", "order_id", F.col("created_time").alias("valid_from"), "arrived")
        tie_ends = nearest_available_at(
            tie_probes, key_rows, ["epoch", "order_id"], "valid_from", "arrived", "at", "valid_to", "next"
        )
        touched = (
            ends.select("epoch", "order_id", "valid_from", F.col("arrived").alias("at"), F.col("valid_to").alias("_vt1"))
            .join(tie_ends.withColumnRenamed("valid_to", "_vt2"), ["epoch", "order_id", "valid_from", "at"], "full_outer")
        )
        updates = self._value_as_of(
            touched.withColumn("_key", F.col("valid_from")), "_key", "at", "v"
        ).select(
            "epoch",
            F.col("at").alias("idx"),
            "order_id",
            "valid_from",
            F.coalesce("_vt2", "_vt1").alias("valid_to"),
            "v",
            F.lit("update").alias("change_type"),
        )
        within = inserts.unionByName(updates)
        # Changes at a run that starts a later epoch come from comparing whole states instead.
        later_epoch_start = (F.col("idx") == F.col("epoch")) & (F.col("epoch") > 1)
        within = within.where(~later_epoch_start)
        return within.unionByName(self._refresh_diffs())

    def _state_at_epoch_start(self) -> DataFrame:
        """History right after each later epoch's first run: keys that arrived at that run."""
        k = self.keys.where((F.col("arrived") == F.col("epoch")) & (F.col("epoch") > 1))
        return k.select(
            "epoch",
            "order_id",
            F.col("created_time").alias("valid_from"),
            F.col("succ_at_arrival").alias("valid_to"),
            F.col("first_v").alias("v"),
        )

    def _final_state(self) -> DataFrame:
        """History at the end of each epoch: every key with its last values and the next key."""
        k = self.keys.select("epoch", "order_id", F.col("created_time").alias("valid_from"), F.col("last_v").alias("v"))
        return _lead_state(k, self.slice_seconds)

    @cached_property
    def refreshes(self) -> DataFrame:
        """Every ``epoch`` after the first with the one before it, ``prev_epoch``."""
        runs = self.runs
        begins = runs.where(F.col("full_refresh") & (F.col("idx") > 1)).select(F.col("idx").alias("epoch"))
        earlier = runs.select((F.col("idx") + 1).alias("epoch"), F.col("epoch").alias("prev_epoch"))
        return begins.join(earlier, "epoch")

    def _refresh_diffs(self) -> DataFrame:
        """At a refresh run: compare the previous epoch's final history with the rebuilt one."""
        before = self._final_state().withColumnRenamed("epoch", "prev_epoch").join(self.refreshes, "prev_epoch").drop("prev_epoch")
        after = self._state_at_epoch_start()
        j = before.alias("b").join(after.alias("a"), ["epoch", "order_id", "valid_from"], "full_outer")
        same = F.col("b.valid_to").eqNullSafe(F.col("a.valid_to")) & F.col("b.v").eqNullSafe(F.col("a.v"))
        kind = (
            F.when(F.col("b.v").isNull(), F.lit("insert"))
            .when(F.col("a.v").isNull(), F.lit("delete"))
            .when(~same, F.lit("update"))
        )
        return j.select(
            "epoch",
            F.col("epoch").alias("idx"),
            "order_id",
            "valid_from",
            F.when(F.col("a.v").isNull(), F.col("b.valid_to")).otherwise(F.col("a.valid_to")).alias("valid_to"),
            F.coalesce(F.col("a.v"), F.col("b.v")).alias("v"),
            kind.alias("change_type"),
        ).where(F.col("change_type").isNotNull())

    @cached_property
    def final_history_from_changes(self) -> DataFrame:
        """History after the last run, folded from the change feed: per key its latest change.

        A refresh lists only rows it changed, so the fold spans every run, not only the last
        epoch; a key whose latest change is a delete is gone.
        """
        latest = self.change_feed.groupBy("order_id", "valid_from").agg(
            F.max_by(F.struct("change_type", "valid_to", "v"), "idx").alias("c")
        )
        live = latest.where(F.col("c.change_type") != "delete")
        return live.select(
            "order_id",
            F.col("c.v.customer_id").alias("customer_id"),
            F.col("c.v.item_name").alias("item_name"),
            F.col("c.v.quantity").alias("quantity"),
            F.col("c.v.unit_price").alias("unit_price"),
            F.col("c.v.order_date").alias("order_date"),
            F.col("valid_from").alias("created_time"),
            F.col("c.v.file_path").alias("source_file"),
            F.col("c.v.landed_at").alias("ingest_ts"),
            "valid_from",
            F.col("c.valid_to").alias("valid_to"),
            F.col("c.valid_to").isNull().alias("is_current"),
        )

    @cached_property
    def rebuilt_history(self) -> DataFrame:
        """build-history over the last epoch's submissions, each judged at its effective run.

        Submissions are shuffled by order once; only busy orders are spread over range chunks.
        """
        few = H.versions(self._last_staged("left_anti").repartition("order_id"), slice_seconds=0)
        busy = H.versions(self._last_staged("left_semi"), self.slice_seconds)
        return H.history(few).unionByName(H.history(busy))

    def _last_staged(self, how: str) -> DataFrame:
        """Accepted submissions of the last epoch, of busy orders (``left_semi``) or of all others (``left_anti``)."""
        lines = self.parsed.join(F.broadcast(self.busy_orders), "order_id", how)
        staged = S.staged(self._judged(lines).join(self.final_epoch(), "epoch"))
        return staged.select(*C.ORDER_FIELDS, "file_path", "landed_at", "payload")

    # ------------------------------------------------------------ per-run reports

    @cached_property
    def run_report(self) -> DataFrame:
        runs = self.runs
        own = runs.select(F.col("idx").alias("eff_idx"), "epoch")
        af = self.applied_files.join(own, ["eff_idx", "epoch"])
        files = af.groupBy(F.col("eff_idx").alias("idx")).agg(F.count(F.lit(1)).alias("files"))
        subs = self.submissions.join(own, ["eff_idx", "epoch"]).groupBy(F.col("eff_idx").alias("idx")).agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
        )
        # Whether an event is late depends on its hour alone, so the counts per hour serve for all figures.
        event = F.col("is_event")
        hours = materialize(
            self.judged_keys.groupBy("epoch", "idx", T.hour_start(F.col("v.order_date")).alias("hour")).agg(
                F.count(F.lit(1)).alias("_new"),
                F.count_if(event).alias("events"),
                F.max(F.when(event, F.col("v.order_date"))).alias("_max_od"),
            )
        )
        ev_run = hours.groupBy("epoch", "idx").agg(
            F.sum("_new").alias("_new"), F.sum("events").alias("events"), F.max("_max_od").alias("_max_od")
        )
        r = (
            runs.join(files, "idx", "left")
            .join(subs, "idx", "left")
            .join(ev_run, ["epoch", "idx"], "left")
            .fillna(0, ["files", "submissions", "rejected", "_new", "events"])
        )
        in_epoch = Window.partitionBy("epoch").orderBy("idx")
        r = r.withColumns(
            {
                "history_rows": F.sum("_new").over(in_epoch.rowsBetween(Window.unboundedPreceding, 0)),
                "watermark": F.max("_max_od").over(in_epoch.rowsBetween(Window.unboundedPreceding, -1))
                - T.watermark_delay(),
            }
        )
        late = hours.join(r.select("epoch", "idx", "watermark"), ["epoch", "idx"]).withColumns(
            T.late_flags(F.col("hour"), F.col("watermark"))
        ).groupBy("epoch", "idx").agg(
            F.sum(F.when(F.col("late_hourly"), F.col("events"))).alias("late_hourly"),
            F.sum(F.when(F.col("late_daily"), F.col("events"))).alias("late_daily"),
        )
        return r.join(late, ["epoch", "idx"], "left").fillna(0, ["late_hourly", "late_daily"]).select(
            "run_id",
            "started_at",
            F.col("files").cast("long"),
            F.col("submissions").cast("long"),
            F.col("rejected").cast("long"),
            F.col("history_rows").cast("long"),
            F.col("events").cast("long"),
            "watermark",
            F.col("late_hourly").cast("long"),
            F.col("late_daily").cast("long"),
            "idx",
            "epoch",
        )


def _lead_state(k: DataFrame, slice_seconds: int) -> DataFrame:
    from feedkeeper.operators.sequence import with_neighbours

    n = with_neighbours(k, ["epoch", "order_id"], "valid_from", ["valid_from"], ["valid_from"], slice_seconds=slice_seconds)
    return n.select("epoch", "order_id", "valid_from", F.col("next.valid_from").alias("valid_to"), "v")
