"""Nearest earlier (or later) row of a key that was already available when a row arrived.

When rows of a key arrive in batches, the row just before ``y`` in the history as it stood
after ``y``'s batch is the nearest row before it in sequence order whose batch is not later
than ``y``'s: ``max{seq_x < seq_y : batch_x <= batch_y}``. With in-order arrival this is the
plain previous row; rows that arrive out of order skip the later arrivals in between.

Exact, without gathering a key in one task:

1. rows are cut into range chunks of about equal size (``sequence.range_chunks``), and the
   ``lags`` previous rows of the key inside the chunk are tested (nearly every row resolves);
2. a row whose ``lags`` in-chunk predecessors all arrived later is resolved by a join with
   the rows of its own chunk only;
3. a row with no qualifying predecessor in its chunk looks at the previous chunk's last row,
   then, if that arrived later too, at per-chunk summaries (least batch per chunk and key)
   to find the nearest chunk holding an earlier arrival, and joins that chunk.

Every join is bounded by a chunk or by the number of chunks a key spans, never by the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.operators.sequence import DEFAULT_SLICE_SECONDS, range_chunks


def _pos(seq: str, direction: str) -> Column:
    us = F.unix_micros(F.col(seq))
    return us if direction == "prev" else -us


def _back(s: Column, direction: str) -> Column:
    return F.timestamp_micros(s if direction == "prev" else -s)


def nearest_available(
    df: DataFrame,
    keys: list[str],
    seq: str,
    avail: str,
    out: str,
    direction: str = "prev",
    lags: int = 8,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: for each row, the ``seq`` of the nearest row of the same ``keys`` before it
    (``direction="prev"``) or after it (``"next"``) whose ``avail`` is at most its own.

    ``(keys, seq)`` must be unique; ``seq`` and ``avail`` non-null.
    """
    base = range_chunks(df.withColumns({"_s": _pos(seq, direction), "_a": F.col(avail)}), keys, F.col("_s"))
    chunk = [*keys, "_slice"]
    w = Window.partitionBy(*chunk).orderBy("_s")
    lag_cols = {
        f"_l{j}": F.lag(F.struct(F.col("_s").alias("s"), F.col("_a").alias("a")), j).over(w)
        for j in range(1, lags + 1)
    }
    lagged = base.withColumns(lag_cols)
    found = reduce(
        lambda acc, j: acc.when(F.col(f"_l{j}.a") <= F.col("_a"), F.col(f"_l{j}.s")),
        range(2, lags + 1),
        F.when(F.col("_l1.a") <= F.col("_a"), F.col("_l1.s")),
    )
    staged = lagged.withColumn("_in", found).withColumn(
        "_deep", F.col("_in").isNull() & F.col(f"_l{lags}").isNotNull()
    ).drop(*lag_cols)

    rows = base.select(*chunk, F.col("_s").alias("_cs"), F.col("_a").alias("_ca"))

    # 2. Deep in a chunk: exact search among that chunk's rows.
    deep = staged.where("_deep").select(*chunk, "_s", "_a")
    deep_hit = (
        deep.join(rows, chunk)
        .where((F.col("_cs") < F.col("_s")) & (F.col("_ca") <= F.col("_a")))
        .groupBy(*chunk, "_s")
        .agg(F.max("_cs").alias("_deep_hit"))
    )

    # 3. Earlier chunks: previous chunk's last row first, then the nearest qualifying chunk.
    summary = base.groupBy(*chunk).agg(
        F.min("_a").alias("_min_a"),
        F.max_by(F.struct(F.col("_s").alias("s"), F.col("_a").alias("a")), F.col("_s")).alias("_last"),
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    links = summary.select(*chunk, F.lag("_last").over(ws).alias("_prev_last"))

    resolved = staged.join(deep_hit, [*chunk, "_s"], "left").withColumn(
        "_in", F.coalesce(F.col("_in"), F.col("_deep_hit"))
    ).drop("_deep_hit", "_deep")
    need_cross = resolved.where(F.col("_in").isNull())
    with_link = need_cross.join(links, chunk, "left").withColumn(
        "_cross", F.when(F.col("_prev_last.a") <= F.col("_a"), F.col("_prev_last.s"))
    )
    far = with_link.where(F.col("_cross").isNull() & F.col("_prev_last").isNotNull()).select(*chunk, "_s", "_a")
    best_slice = (
        far.join(
            summary.select(*keys, F.col("_slice").alias("_os"), "_min_a"), keys
        )
        .where((F.col("_os") < F.col("_slice")) & (F.col("_min_a") <= F.col("_a")))
        .groupBy(*chunk, "_s", "_a")
        .agg(F.max("_os").alias("_os"))
    )
    far_hit = (
        best_slice.join(
            rows.withColumnRenamed("_slice", "_os"), [*keys, "_os"]
        )
        .where(F.col("_ca") <= F.col("_a"))
        .groupBy(*chunk, "_s")
        .agg(F.max("_cs").alias("_far_hit"))
    )
    cross = with_link.join(far_hit, [*chunk, "_s"], "left").withColumn(
        "_in", F.coalesce(F.col("_cross"), F.col("_far_hit"))
    ).drop("_prev_last", "_cross", "_far_hit")
    done = resolved.where(F.col("_in").isNotNull()).unionByName(cross)
    return done.withColumn(out, F.when(F.col("_in").isNotNull(), _back(F.col("_in"), direction))).drop(
        "_s", "_a", "_slice", "_in"
    )


def nearest_available_at(
    probes: DataFrame,
    rows: DataFrame,
    keys: list[str],
    seq: str,
    avail: str,
    at: str,
    out: str,
    direction: str = "prev",
) -> DataFrame:
    """For each probe ``(keys, seq, at)``, the nearest ``seq`` of ``rows`` before (or after) it
    whose ``avail`` is at most ``at``.

    ``rows`` are cut into range chunks with one summary row per (key, chunk). Only the chunk
    holding the probe's position can straddle it, so the answer lies either in the last
    qualifying chunk that starts before the probe, or else in the last qualifying chunk that
    ends before it; each probe joins the summaries of its key and then the rows of at most two
    chunks, never all rows of its key.
    """
    base = range_chunks(
        rows.select(*keys, _pos(seq, direction).alias("_s"), F.col(avail).alias("_a")), keys, F.col("_s")
    )
    chunk = [*keys, "_slice"]
    summary = base.groupBy(*chunk).agg(F.min("_a").alias("_min_a"), F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    p = probes.select(*keys, seq, at).distinct().withColumn("_ps", _pos(seq, direction))
    cand = p.join(summary, keys).where((F.col("_min_a") <= F.col(at)) & (F.col("_lo") < F.col("_ps")))
    picks = cand.groupBy(*keys, seq, at, "_ps").agg(
        F.max("_slice").alias("_first"),
        F.max(F.when(F.col("_hi") < F.col("_ps"), F.col("_slice"))).alias("_second"),
    )
    found = []
    for pick in ("_first", "_second"):
        hit = (
            picks.join(base.withColumnRenamed("_slice", pick), [*keys, pick])
            .where((F.col("_s") < F.col("_ps")) & (F.col("_a") <= F.col(at)))
            .groupBy(*keys, seq, at)
            .agg(F.max("_s").alias(pick + "_hit"))
        )
        found.append(hit)
    both = picks.select(*keys, seq, at).join(found[0], [*keys, seq, at], "left").join(found[1], [*keys, seq, at], "left")
    best = both.select(
        *keys, seq, at, F.coalesce(F.col("_first_hit"), F.col("_second_hit")).alias("_best")
    ).withColumn(out, F.when(F.col("_best").isNotNull(), _back(F.col("_best"), direction))).drop("_best")
    return probes.join(best, [*keys, seq, at], "left")
