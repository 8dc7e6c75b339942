"""Readers for the stored feed tables: landed lines, the file listing and the job history.

A folder holds one Parquet dataset per table (``order_lines.parquet`` and so on). Only the
columns a job selects are read; filters on them reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the session has task slots.

    Parsing JSON lines is CPU-bound, so an input held in one unsplittable file (one Parquet
    row group) would parse in one task. Only then is it redistributed round-robin; an input
    large enough to split into at least as many tasks as there are slots is left as it is,
    so big inputs pay no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per physical line of a landed file: ``file_path``, ``payload``."""
    return spread_small_scan(read_table(spark, base_dir, "order_lines").select("file_path", "payload"))


def order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The storage listing: ``file_path``, ``landed_at`` (processing time) and ``channel``."""
    return read_table(spark, base_dir, "order_files").select(
        "file_path", F.col("landed_at").cast("timestamp").alias("landed_at"), "channel"
    )


def job_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triggered runs of the processing job: ``run_id``, ``started_at``, ``outcome``, ``full_refresh``."""
    return read_table(spark, base_dir, "job_runs").select(
        "run_id",
        F.col("started_at").cast("timestamp").alias("started_at"),
        "outcome",
        "full_refresh",
    )


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with their file's landing time and channel.

    A sort-merge join on ``file_path``; adaptive execution splits a file that holds a large
    share of all lines (a bulk partner batch) across tasks, and switches to a broadcast only
    when the listing measures small at run time.
    """
    return order_lines(spark, base_dir).join(order_files(spark, base_dir), "file_path", "inner")
