"""Stored tables: names, readers and the first-ingested snapshot rule.

Every table lives as Parquet under one folder, ``{data_dir}/{name}.parquet``
(a file or a folder of part files).  Readers return lazy DataFrames so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.session import use_utc

STATUS_COLUMNS = [
    "station_id", "timestamp", "bikes_available", "docks_available",
    "bikes_disabled", "docks_disabled", "is_installed", "is_renting", "is_returning",
]
STATION_COLUMNS = ["station_id", "name", "latitude", "longitude", "capacity", "is_active"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def first_ingested(status: DataFrame, keys=("station_id", "timestamp"),
                   order=("created_at", "status_id")) -> DataFrame:
    """One row per key: the row ingested first (smallest ``order``).

    Snapshots keyed by ``(station_id, timestamp)`` are hash-partitioned by
    station and day (the time chunk, kept as column ``_chunk``): the chunked
    per-station windows of :mod:`stationflow.operators.series` reuse this
    exchange, and a station holding many rows is spread over its days.
    Spark turns the ``row_number() == 1`` filter into a partial group limit
    before the shuffle, so repeated rows cost little network.
    """
    keys = list(keys)
    if keys == ["station_id", "timestamp"]:
        status = status.withColumn("_chunk", F.to_date("timestamp")).repartition("station_id", "_chunk")
        part = ["station_id", "_chunk", "timestamp"]
    else:
        part = keys
    w = Window.partitionBy(*part).orderBy(*order)
    return status.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated status snapshots: one per (station_id, timestamp)."""
    return first_ingested(read_table(spark, data_dir, "status_history"))
