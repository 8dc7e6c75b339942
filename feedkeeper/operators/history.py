"""Type-2 version history of orders, its version events, and the views built on them.

History has one row per distinct ``(order_id, created_time)`` among accepted submissions,
bounded by the next version's ``created_time``. Events are versions that are new or differ
from the version just before them in a tracked column. Both come out of the same neighbour
pass (see ``sequence.with_neighbours``), so the feed is shuffled by key once for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.operators.sequence import DEFAULT_SLICE_SECONDS, fill_forward, with_neighbours_ranged

HISTORY_COLUMNS = [
    "order_id",
    "customer_id",
    "item_name",
    "quantity",
    "unit_price",
    "order_date",
    "created_time",
    "source_file",
    "ingest_ts",
    "valid_from",
    "valid_to",
    "is_current",
]

EVENT_COLUMNS = [
    "order_id",
    "customer_id",
    "item_name",
    "quantity",
    "unit_price",
    "order_date",
    "created_time",
    "event_ts",
]


def tie_rank() -> Column:
    """Among submissions sharing order and sequence time, the greatest of these is kept."""
    return F.struct("landed_at", "file_path", "payload")


def latest_per_sequence(staged: DataFrame) -> DataFrame:
    """Keep one accepted submission per ``(order_id, created_time)``: the one with the greatest
    ``(landed_at, file_path, payload)``.

    The rank leads one struct that also holds the row's other columns, so the aggregate combines
    map-side and ships each text once. The text only settles ties: it is not among the columns
    returned. Adds ``submissions``, how many accepted submissions shared the pair.
    """
    rank = ["landed_at", "file_path", "payload"]
    carried = [c for c in staged.columns if c not in ("order_id", "created_time", *rank)]
    kept = staged.groupBy("order_id", "created_time").agg(
        F.max(F.struct(*rank, *carried)).alias("_kept"),
        F.count(F.lit(1)).alias("submissions"),
    )
    columns = [F.col(f"_kept.{c}").alias(c) for c in ("landed_at", "file_path", *carried)]
    return kept.select("order_id", "created_time", *columns, "submissions")


def changed_from(prev: str, columns: list[str] = C.TRACKED_COLUMNS) -> Column:
    """True when there is no previous row or any column differs from it (null-safe, exact)."""
    differs = F.col(prev).isNull()
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"{prev}.{c}"))
    return differs


def versions(staged: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """History rows with their validity bounds and event flag, plus carried extra columns.

    Columns: the history columns, ``is_event``, ``submissions`` and every later-added field of
    the kept submission.
    """
    # Not written here: sampling the range bounds and cutting the ranges both start from the
    # aggregate's shuffle files, so the lines are parsed once.
    kept = latest_per_sequence(staged)
    linked = with_neighbours_ranged(
        kept,
        key="order_id",
        seq="created_time",
        prev_cols=C.TRACKED_COLUMNS + ["created_time"],
        next_cols=["created_time"],
    ) if slice_seconds else _plain_neighbours(kept)
    extra = [c for c in kept.columns if c not in set(C.ORDER_FIELDS) | {"file_path", "landed_at"}]
    return linked.select(
        *C.ORDER_FIELDS,
        F.col("file_path").alias("source_file"),
        F.col("landed_at").alias("ingest_ts"),
        F.col("created_time").alias("valid_from"),
        F.col("next.created_time").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        changed_from("prev").alias("is_event"),
        F.col("prev.created_time").alias("prev_created_time"),
        *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in C.TRACKED_COLUMNS],
        *extra,
    )


def _plain_neighbours(kept: DataFrame) -> DataFrame:
    """Whole-key window form, for callers that know no key is large."""
    w = Window.partitionBy("order_id").orderBy("created_time")
    return kept.withColumns(
        {
            "prev": F.lag(F.struct(*[F.col(c) for c in C.TRACKED_COLUMNS + ["created_time"]])).over(w),
            "next": F.lead(F.struct(F.col("created_time"))).over(w),
        }
    )


def history(vers: DataFrame) -> DataFrame:
    return vers.select(*HISTORY_COLUMNS)


def events(vers: DataFrame) -> DataFrame:
    """Versions that are new or really changed; ``event_ts`` is the version's processing time."""
    return vers.where("is_event").select(
        *C.ORDER_FIELDS, F.col("ingest_ts").alias("event_ts")
    )


def current(vers: DataFrame) -> DataFrame:
    return vers.where("is_current")


def tracked_versions(vers: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """History folded so a version opens only when a tracked column changes.

    Consecutive rows equal in all tracked columns form one version, which starts at an event
    row. Each row finds its version by carrying the latest event's start forward (a chunked
    fill, see ``sequence.fill_forward``); the rows of a version are then one group of an
    aggregate. The version ends where the next version starts, which is the ``valid_to`` of
    its last row. Identical resubmissions fold into the version they repeat; a revert opens a
    new one.
    """
    start = F.when(F.col("is_event"), F.col("created_time")).alias("_start")
    starts = vers.select("order_id", "created_time", "valid_to", *C.TRACKED_COLUMNS, start)
    filled = fill_forward(starts, "order_id", "created_time", "_start", "_version", slice_seconds)
    folded = filled.groupBy("order_id", "_version").agg(
        F.min_by(F.struct(*C.TRACKED_COLUMNS), F.col("created_time")).alias("_v"),
        F.max("created_time").alias("last_created"),
        F.max_by(F.col("valid_to"), F.col("created_time")).alias("valid_to"),
        F.count(F.lit(1)).alias("rows_merged"),
    )
    return folded.select(
        "order_id",
        *[F.col(f"_v.{c}").alias(c) for c in C.TRACKED_COLUMNS],
        F.col("_version").alias("valid_from"),
        "last_created",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "rows_merged",
    )
