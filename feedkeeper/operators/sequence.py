"""Previous and next row per key in sequence order, without sending a hot key to one task.

A plain ``lag``/``lead`` over ``Window.partitionBy(key)`` puts every row of a key in one
task; a key holding a large share of the data (a marketplace account, an order resent
thousands of times) then stalls the whole stage, and adaptive execution cannot split a
window partition. Here rows are cut into chunks of ``(key, time slice of the sequence)``:

1. ``lag``/``lead`` run inside each chunk (the hash partitioning spreads a hot key's
   chunks over many tasks);
2. one summary row per chunk keeps its first and last row; a window over the summaries of a
   key (one row per slice, bounded by the time span, not the data) links neighbouring chunks;
3. the first and last row of each chunk take their missing neighbour from that link.

The result equals ``lag``/``lead`` over the whole key exactly, for any data. The slice width
trades summary size (narrow slices) against the largest chunk (wide slices).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.session import materialize

DEFAULT_SLICE_SECONDS = 3600


def _slice(seq: Column, slice_seconds: int) -> Column:
    return F.floor(F.unix_micros(seq) / F.lit(slice_seconds * 1_000_000)).cast("long")


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def range_chunks(df: DataFrame, keys: list[str], order: Column, chunks: int | None = None) -> DataFrame:
    """Add ``_slice``: the id of a contiguous (keys, order) range of about equal row count.

    Range bounds are sampled from the data, so any key, however large or bursty, spreads over
    several ids, and ids increase with (keys, order). The result is written once so every later
    branch reads the same assignment.
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], order).withColumn(
        "_slice", F.spark_partition_id().cast("long")
    )
    return materialize(ranged)


def with_neighbours(
    df: DataFrame,
    key: str | list[str],
    seq: str,
    prev_cols: list[str],
    next_cols: list[str],
    prev_name: str = "prev",
    next_name: str = "next",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add struct columns ``prev_name`` (``prev_cols`` of the row just before in ``seq`` order
    within ``key``) and ``next_name`` (``next_cols`` of the row just after); null at the ends.

    ``(key, seq)`` must be unique and ``seq`` non-null.
    """
    keys = _keys(key)
    prev_struct = F.struct(*[F.col(c) for c in prev_cols])
    next_struct = F.struct(*[F.col(c) for c in next_cols])
    chunked = df.withColumn("_slice", _slice(F.col(seq), slice_seconds)).repartition(*keys, "_slice")
    w = Window.partitionBy(*keys, "_slice").orderBy(seq)
    inner = chunked.withColumns(
        {"_in_prev": F.lag(prev_struct).over(w), "_in_next": F.lead(next_struct).over(w)}
    )
    summary = chunked.groupBy(*keys, "_slice").agg(
        F.max_by(prev_struct, F.col(seq)).alias("_last"),
        F.min_by(next_struct, F.col(seq)).alias("_first"),
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    links = summary.select(
        *keys,
        "_slice",
        F.lag("_last").over(ws).alias("_chunk_prev"),
        F.lead("_first").over(ws).alias("_chunk_next"),
    )
    joined = inner.join(links, [*keys, "_slice"], "left")
    return joined.withColumns(
        {
            prev_name: F.coalesce(F.col("_in_prev"), F.col("_chunk_prev")),
            next_name: F.coalesce(F.col("_in_next"), F.col("_chunk_next")),
        }
    ).drop("_slice", "_in_prev", "_in_next", "_chunk_prev", "_chunk_next")


def fill_forward(
    df: DataFrame,
    key: str,
    seq: str,
    value: str,
    out: str,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in ``seq`` order within
    ``key``. Rows are cut into range chunks (``range_chunks``) so a hot key is spread out; a
    chunk's rows fill within it and take the value carried from earlier chunks of the key.
    """
    chunked = range_chunks(df, [key], F.col(seq))
    w = Window.partitionBy(key, "_slice").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    inner = chunked.withColumn("_in_last", F.last(F.col(value), ignorenulls=True).over(w))
    summary = chunked.groupBy(key, "_slice").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(seq))).alias("_chunk_last")
    )
    ws = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    links = summary.select(
        key, "_slice", F.last("_chunk_last", ignorenulls=True).over(ws).alias("_before")
    )
    return (
        inner.join(links, [key, "_slice"], "left")
        .withColumn(out, F.coalesce(F.col("_in_last"), F.col("_before")))
        .drop("_slice", "_in_last", "_before")
    )


def min_after(
    df: DataFrame,
    key: str,
    seq: str,
    value: str,
    out: str,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same ``key`` with a greater ``seq``
    (null when none), over range chunks like ``fill_forward``.

    Rows are read backwards: a window that looks ahead to the end starts anew for every row.
    """
    chunked = range_chunks(df, [key], F.col(seq))
    w = Window.partitionBy(key, "_slice").orderBy(F.desc(seq)).rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_in_min", F.min(F.col(value)).over(w))
    summary = chunked.groupBy(key, "_slice").agg(F.min(F.col(value)).alias("_chunk_min"))
    ws = Window.partitionBy(key).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    links = summary.select(key, "_slice", F.min("_chunk_min").over(ws).alias("_later"))
    return (
        inner.join(links, [key, "_slice"], "left")
        .withColumn(out, F.least(F.col("_in_min"), F.col("_later")))
        .drop("_slice", "_in_min", "_later")
    )


def count_before(df: DataFrame, keys: list[str], order: Column, counted: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows of the same ``keys`` for which ``counted`` is true have a lesser
    ``order``, a timestamp; over range chunks like ``fill_forward``."""
    timed = df.withColumns({"_order": F.unix_micros(order), "_counts": counted})
    chunked = range_chunks(timed, keys, F.col("_order"))
    w = Window.partitionBy(*keys, "_slice").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_inside", F.count_if("_counts").over(w))
    summary = chunked.groupBy(*keys, "_slice").agg(F.count_if("_counts").alias("_chunk_count"))
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    links = summary.select(*keys, "_slice", F.sum("_chunk_count").over(ws).alias("_earlier"))
    return (
        inner.join(links, [*keys, "_slice"], "left")
        .withColumn(out, F.col("_inside") + F.coalesce("_earlier", F.lit(0)))
        .drop("_order", "_counts", "_slice", "_inside", "_chunk_count", "_earlier")
    )


def with_neighbours_ranged(
    df: DataFrame,
    key: str | list[str],
    seq: str,
    prev_cols: list[str],
    next_cols: list[str],
    prev_name: str = "prev",
    next_name: str = "next",
    chunks: int | None = None,
) -> DataFrame:
    """``with_neighbours`` with chunks cut by range partitioning instead of time slices.

    ``repartitionByRange(key, seq)`` samples the data and cuts it into ``chunks`` contiguous
    ranges of about equal size, so a key with any number of rows, however bursty in time, is
    spread over several chunks, and no chunk exceeds its share. Inside a chunk, rows are
    ordered by (key, seq) and compared with the row before and after; only the first and last
    row of a chunk can have a neighbour in another chunk. Those two take it from a link table
    built from one summary row per (key, chunk), so the join back is between two small tables.
    """
    keys = _keys(key)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prev_struct = F.struct(*[F.col(c) for c in prev_cols])
    next_struct = F.struct(*[F.col(c) for c in next_cols])
    key_struct = F.struct(*[F.col(k) for k in keys])
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(seq)).withColumn(
        "_chunk", F.spark_partition_id()
    )
    w = Window.partitionBy("_chunk").orderBy(*keys, seq)
    lagged = ranged.withColumns(
        {
            "_lp": F.lag(F.struct(key_struct.alias("k"), prev_struct.alias("v"))).over(w),
            "_ln": F.lead(F.struct(key_struct.alias("k"), next_struct.alias("v"))).over(w),
        }
    )
    same_prev = F.coalesce(F.col("_lp.k") == key_struct, F.lit(False))
    same_next = F.coalesce(F.col("_ln.k") == key_struct, F.lit(False))
    # Written once: chunk ids come from sampled range bounds and a partition id, so the two
    # branches below must read one assignment rather than each recompute it.
    inner = materialize(
        lagged.withColumns(
            {
                "_in_prev": F.when(same_prev, F.col("_lp.v")),
                "_in_next": F.when(same_next, F.col("_ln.v")),
                "_edge": F.col("_lp").isNull() | F.col("_ln").isNull(),
            }
        ).drop("_lp", "_ln")
    )
    summary = inner.where("_edge").groupBy(*keys, "_chunk").agg(
        F.max_by(prev_struct, F.col(seq)).alias("_last"),
        F.min_by(next_struct, F.col(seq)).alias("_first"),
    )
    spanning = summary.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    links = summary.join(spanning, keys, "left_semi").select(
        *keys,
        "_chunk",
        F.lag("_last").over(ws).alias("_chunk_prev"),
        F.lead("_first").over(ws).alias("_chunk_next"),
    )
    edges = inner.where("_edge").join(links, [*keys, "_chunk"], "left")
    middle = inner.where(~F.col("_edge")).withColumns(
        {"_chunk_prev": F.lit(None).cast(edges.schema["_chunk_prev"].dataType),
         "_chunk_next": F.lit(None).cast(edges.schema["_chunk_next"].dataType)}
    )
    joined = edges.unionByName(middle)
    return joined.withColumns(
        {
            prev_name: F.coalesce(F.col("_in_prev"), F.col("_chunk_prev")),
            next_name: F.coalesce(F.col("_in_next"), F.col("_chunk_next")),
        }
    ).drop("_chunk", "_in_prev", "_in_next", "_chunk_prev", "_chunk_next", "_edge")
