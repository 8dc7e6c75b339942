"""Versions that arrive run by run, judged within the list of all versions of their order.

Input rows are ``order_id, created_time, v, applied``: a submission for a key ``(order_id, created_time)``
of the history, and the list of ``epoch, eff_idx`` in which a run brought it. An epoch builds the history
from nothing.
All steps group by order, so rows are shuffled by order once. Each row meets the list of its
order's versions; orders must therefore be known to have few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def listed_versions(accepted: DataFrame) -> DataFrame:
    """``epoch, order_id, at`` (place in the list)``, created_time, idx, v`` and ``versions``, the list by (created_time, idx)."""
    applied = accepted.repartition("order_id").select("order_id", "created_time", "v", F.inline("applied"))
    kept = applied.groupBy("order_id", "epoch", "created_time", "eff_idx").agg(F.max("v").alias("v"))
    one = F.struct("created_time", F.col("eff_idx").alias("idx"), "v")
    orders = kept.groupBy("order_id", "epoch").agg(F.array_sort(F.collect_list(one)).alias("versions"))
    return orders.select("epoch", "order_id", "versions", F.posexplode("versions").alias("at", "_one")).select(
        "epoch", "order_id", "at", "_one.*", "versions"
    )


def _neighbour(steps: int) -> Column:
    return F.get("versions", F.col("at") + steps)


def _is_first() -> Column:
    """The key was not in the history before this version."""
    return ~F.coalesce(_neighbour(-1)["created_time"] == F.col("created_time"), F.lit(False))


def _before() -> Column:
    """The version just before in the history as it stood after the row's run, with its values of that time."""
    there = F.filter("versions", lambda x: (x["created_time"] < F.col("created_time")) & (x["idx"] <= F.col("idx")))
    return F.try_element_at(there, F.lit(-1))


def _valid_to() -> Column:
    """The next key in the history as it stood after the row's run."""
    there = F.filter("versions", lambda x: (x["created_time"] > F.col("created_time")) & (x["idx"] <= F.col("idx")))
    return F.get(there, F.lit(0))["created_time"]


def arrivals(listed: DataFrame) -> DataFrame:
    """Each key when it arrives, and the version ``before`` it at that run."""
    return listed.where(_is_first()).select("epoch", "idx", "order_id", "created_time", "v", _before().alias("before"))


def changes(listed: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Rows of the history that each run inserted, updated or deleted: ``epoch, idx, order_id, valid_from, valid_to, v, change_type``.

    ``refreshes`` pairs every later ``epoch`` with ``prev_epoch``. Its first run rebuilds the history, so
    its changes are the differences between the two histories.
    """
    rows = listed.join(F.broadcast(refreshes.withColumnsRenamed({"epoch": "_next", "prev_epoch": "epoch"})), "epoch", "left")
    rebuilt = (F.col("epoch") > 1) & (F.col("idx") == F.col("epoch"))
    first, before = _is_first(), F.col("_before")
    own = F.struct(
        F.col("idx").alias("idx"), F.col("created_time").alias("valid_from"), _valid_to().alias("valid_to"), "v",
        F.when(first, "insert").otherwise("update").alias("change_type"),
    )
    # The version before a new one ends there, unless the run brought it too.
    ended = F.struct(
        F.col("idx").alias("idx"), before["created_time"].alias("valid_from"), F.col("created_time").alias("valid_to"), before["v"].alias("v"),
        F.lit("update").alias("change_type"),
    )
    following = _neighbour(1)["created_time"]
    is_last = ~F.coalesce(following == F.col("created_time"), F.lit(False))
    state = F.struct(following.alias("valid_to"), "v")
    found = rows.withColumn("_before", _before()).select(
        "epoch", "order_id", "created_time", "_next", rebuilt.alias("_rebuilt"),
        F.array_compact(F.array(F.when(~rebuilt, own), F.when(~rebuilt & first & (before["idx"] < F.col("idx")), ended))).alias("_changes"),
        F.when(rebuilt, F.struct(_valid_to().alias("valid_to"), "v")).alias("_new"),
        F.when(is_last & F.col("_next").isNotNull(), state).alias("_old"),
    )
    within = found.select("epoch", "order_id", F.inline("_changes"))
    sides = F.array_compact(F.array(
        F.when(F.col("_new").isNotNull(), F.struct(F.col("epoch").alias("epoch"), F.col("_new").alias("new"), F.lit(None).cast(found.schema["_old"].dataType).alias("old"))),
        F.when(F.col("_old").isNotNull(), F.struct(F.col("_next").alias("epoch"), F.lit(None).cast(found.schema["_new"].dataType).alias("new"), F.col("_old").alias("old"))),
    ))
    both = found.select("order_id", F.col("created_time").alias("valid_from"), F.inline(sides)).groupBy("order_id", "epoch", "valid_from").agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    new, old = F.col("new"), F.col("old")
    kind = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(~new.eqNullSafe(old), "update")
    return within.unionByName(
        both.withColumn("change_type", kind).where("change_type IS NOT NULL").select(
            "epoch", "order_id", F.col("epoch").alias("idx"), "valid_from", F.coalesce("new", "old").alias("_row"), "change_type"
        ).select("epoch", "order_id", "idx", "valid_from", "_row.valid_to", "_row.v", "change_type")
    )
