"""Spark session settings the feed relies on, and where stored tables live."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs need for correct results, applied to any session they run in.
# UTC makes hour and day buckets calendar UTC; duplicate JSON keys keep the last value,
# as a JSON object decoder does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "feedkeeper", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the feed's required settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("FEEDKEEPER_DRIVER_MEMORY", "8g"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings that change results; cheap and idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only when the session
    names none (a local test) is a fresh private folder created and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedkeeper-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the storage root for one job's stored outputs."""
    return os.path.join(storage_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a plan feeds several joins of itself, so the lineage (and the plan Catalyst
    must analyse) stays small, and a lost executor recomputes from the stored copy instead of
    from the raw lines.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
