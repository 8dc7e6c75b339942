"""Watermarked streaming counts of version events per tumbling hour and day.

The events table grows by one folder per run. A Parquet file stream over it feeds
``withWatermark(order_date, 2 hours)`` and ``groupBy(window(order_date, size)).count()``,
so Spark keeps the window counts in its state store between runs and drops a late event when
its window has ended at or before the watermark.

The Parquet sink accepts only append mode; for update mode each micro-batch's changed windows
are written by ``foreachBatch`` to ``updates/batch=<id>`` (replaced on a retry) and the stored
trend is the latest count per window. Append mode writes each window once, after the
watermark passes its end.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper import constants as C

EVENT_SCHEMA = (
    "order_id string, customer_id string, item_name string, quantity bigint, unit_price double, "
    "order_date timestamp, created_time timestamp, event_ts timestamp"
)


class StreamingTrend:
    """Window counts of the events below ``events_dir`` in ``out_dir``, kept across runs."""

    def __init__(
        self,
        spark: SparkSession,
        events_dir: str,
        out_dir: str,
        size: str = "1 hour",
        mode: str = "update",
        delay_seconds: int = C.WATERMARK_SECONDS,
    ):
        assert mode in ("update", "append")
        self.spark = spark
        self.events_dir = events_dir
        self.out_dir = out_dir
        self.size = size
        self.mode = mode
        self.delay = f"{delay_seconds} seconds"

    def _counts(self) -> DataFrame:
        events = (
            self.spark.readStream.schema(EVENT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.events_dir)
        )
        return (
            events.withWatermark("order_date", self.delay)
            .groupBy(F.window("order_date", self.size))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .select(F.col("window.start").alias("bucket_start"), "order_count")
        )

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.out_dir, "updates", f"batch={batch_id}"))

    def run_once(self) -> None:
        """Process every event folder written so far, then stop; state carries to the next run."""
        q: StreamingQuery = (
            self._counts()
            .writeStream.outputMode(self.mode)
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", os.path.join(self.out_dir, "_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def read(self) -> DataFrame:
        """The stored trend: per window, the count from the latest batch that wrote it."""
        try:
            u = self.spark.read.parquet(os.path.join(self.out_dir, "updates"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "bucket_start timestamp, order_count bigint")
        latest = u.groupBy("bucket_start").agg(F.max_by("order_count", "batch").alias("order_count"))
        return latest
