"""Event counts per hour and day as streaming state, with a log of every count that a run changes.

Runs leave their events in one folder. A file stream reads what is new there, counts it per run and
bucket inside each task, and adds these few partial counts to the counts of all earlier runs, which
Spark's state store keeps. A trigger may cover one run or many: a bucket takes its runs in order and
logs one count for each. State, log and reading progress move together, so a restart repeats nothing.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENTS = "run_place bigint, run_id bigint, order_date timestamp, late_hourly boolean, late_daily boolean"
KEYS = ["series", "bucket_start", "run_place", "run_id"]
PARTIAL = "series string, bucket_start timestamp, run_place bigint, run_id bigint, events bigint"
LOG = "run_id bigint, series string, bucket_start timestamp, order_count bigint"


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``KEYS`` as one count per distinct row of each Arrow batch."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(KEYS).aggregate([([], "count_all")])
        yield from counts.select([*KEYS, "count_all"]).rename_columns([*KEYS, "events"]).to_batches()


def _add_runs(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add each run's events to a bucket's count, run after run."""
    added: Counter[tuple[int, int]] = Counter()
    for part in parts:
        for place, run, n in zip(part["run_place"], part["run_id"], part["events"]):
            added[place, run] += n
    total, rows = state.get[0] if state.exists else 0, []
    for (_, run), n in sorted(added.items()):
        total += n
        rows.append((run, *key, total))
    state.update((total,))
    yield pd.DataFrame(rows, columns=["run_id", "series", "bucket_start", "order_count"])


class TrendLog:
    """The state and log below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def land(self, name: str, events: DataFrame) -> None:
        """Leave the events of one or more runs, later than all landed before, for the next ``advance``.

        ``events`` has the columns of ``EVENTS``; ``run_place`` orders the runs. Landing a name again
        before ``advance`` replaces its events.
        """
        events.select(*(c.split()[0] for c in EVENTS.split(", "))).write.mode("overwrite").parquet(os.path.join(self.root, "events", name))

    def advance(self) -> None:
        """Take all new events into the counts; without new ones nothing changes."""
        events = self.spark.readStream.schema(EVENTS).option("recursiveFileLookup", "true").parquet(os.path.join(self.root, "events"))
        series = F.array(
            F.when(~F.col("late_hourly"), F.struct(F.lit("hourly").alias("series"), F.date_trunc("hour", "order_date").alias("bucket_start"))),
            F.when(~F.col("late_daily"), F.struct(F.lit("daily").alias("series"), F.date_trunc("day", "order_date").alias("bucket_start"))),
        )
        placed = events.select(F.inline(F.array_compact(series)), "run_place", "run_id")
        counts = placed.mapInArrow(_counted, PARTIAL).groupBy("series", "bucket_start")
        log = counts.applyInPandasWithState(_add_runs, LOG, "total bigint", "append", GroupStateTimeout.NoTimeout)
        progress = os.path.join(self.root, "progress")
        query = log.writeStream.format("parquet").option("checkpointLocation", progress).option("path", os.path.join(self.root, "log"))
        query.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """One row per run, series and bucket whose count the run changed, with the count after it."""
        try:
            return self.spark.read.schema(LOG).parquet(os.path.join(self.root, "log"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def latest(self, series: str) -> DataFrame:
        """``bucket_start, order_count`` of a series after the last run."""
        return self.read().where(F.col("series") == series).groupBy("bucket_start").agg(F.max("order_count").alias("order_count"))
