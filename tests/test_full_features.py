"""The full refresh windows the trailing days only, with the values of a window over all history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import windows
from stationflow.plans.features import full_feature_table
from stationflow.sources.tables import snapshots


def test_trailing_days(spark, tiny_dir):
    """Two days, though lags look back 168 rows: history before them still counts."""
    snap = snapshots(spark, tiny_dir).select("station_id", "timestamp", "bikes_available")
    end = snap.agg(F.max("timestamp").alias("_end"))
    tables = [spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("weather", "holidays")]
    found = {(r["station_id"], r["timestamp"]): r for r in full_feature_table(snap, *tables, as_of=end, days=2).collect()}
    start = end.select(F.col("_end") - F.expr("INTERVAL 2 DAYS")).first()[0]
    plain = windows.series_features(snap).where(F.col("timestamp") >= F.lit(str(start)).cast("timestamp_ntz")).collect()
    assert len(found) == len(plain) > 100
    for r in plain:
        own = found[r["station_id"], r["timestamp"]]
        for c in ("bikes_available_lag_1h", "bikes_available_lag_168h", "bikes_available_rolling_mean_24h", "bikes_available_pct_change_24h"):
            assert own[c] == (r[c] if not isinstance(r[c], float) else pytest.approx(r[c], nan_ok=True)), c
    nearest = {(r["station_id"], r["timestamp"]): r["temperature"] for r in jobs.join_weather_nearest(spark, tiny_dir).collect()}
    assert all(r["temperature"] == nearest[key] for key, r in found.items())
