"""Refreshing stored daily statistics rewrites only the dates that got new rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.plans import ingestion


def files(table):
    """Data files of each stored date."""
    return {folder: sorted(f for f in os.listdir(f"{table}/{folder}") if f.endswith(".parquet")) for folder in os.listdir(table) if "=" in folder}


def test_refresh(spark, tiny_dir, tmp_path):
    table = f"{tmp_path}/stats"
    status = spark.read.parquet(f"{tiny_dir}/status_history.parquet")
    cut = status.agg(F.percentile("status_id", F.lit(0.998))).first()[0]
    ingestion.refresh_daily_stats(spark, status.where(F.col("status_id") <= cut), table)
    before = files(table)

    ingestion.refresh_daily_stats(spark, status, table)
    after = files(table)
    new = {f"date={r[0]}" for r in status.where(F.col("status_id") > cut).select(F.to_date("timestamp")).distinct().collect()}
    assert {d for d in after if after[d] != before.get(d)} == new and len(new) < len(after)
    assert any(d < max(before) for d in new)  # a late row's date

    expected = {tuple(r) for r in jobs.daily_station_stats(spark, tiny_dir).select("station_id", "date", "min_bikes_available", "num_observations").collect()}
    stored = ingestion.read_daily_stats(spark, table).select("station_id", "date", "min_bikes_available", "num_observations")
    assert {tuple(r) for r in stored.collect()} == expected and stored.count() == len(expected)

    ingestion.refresh_daily_stats(spark, status, table)
    assert files(table) == after
