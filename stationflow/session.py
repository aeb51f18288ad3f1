"""Spark session helpers shared by every job.

All stored times are naive UTC (``TIMESTAMP_NTZ``).  A few Spark functions
(``date_trunc``, epoch conversions) pass through the session time zone, so
every job pins the session to UTC before it builds a plan.

Jobs that write (feature stores, snapshots, audit logs, stream checkpoints)
write under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
A folder of our own is only created when the session has none, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "stationflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone all stored times are in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when the session has none (a test
    session), a fresh folder is made and registered as the checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            configured = configured.rsplit("/", 1)[0]
    if not configured:
        configured = tempfile.mkdtemp(prefix="stationflow-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job_name: str) -> str:
    """A new, unique output folder for one run of ``job_name``."""
    path = f"{shared_dir(spark)}/stationflow/{job_name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
