"""Scoring: point-in-time history against brute force, and a model on a seasonal series."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from stationflow.operators import scoring
from stationflow.plans.features import core_feature_table
from stationflow.plans.training import train_boosted_trees

T = dt.datetime


def test_point_in_time_matches_brute_force(spark):
    rnd = random.Random(3)
    hist = []
    for s in ("A", "B", " a"):
        t = T(2024, 1, 1)
        for _ in range(120):
            t += dt.timedelta(minutes=rnd.choice([15, 15, 15, 60, 600]))
            hist.append((s, t, rnd.randrange(0, 30), rnd.randrange(0, 30)))
    snaps = spark.createDataFrame(hist, "station_id string, timestamp timestamp_ntz, bikes_available int, docks_available int")
    reqs = []
    for i in range(60):
        s, t, _, _ = rnd.choice(hist)
        t = t + dt.timedelta(minutes=rnd.choice([0, 0, 7, 3000]))
        reqs.append((f"r{i}", s, t))
    reqs.append(("none", "Z", T(2024, 1, 5)))
    req = spark.createDataFrame(reqs, "request_id string, station_id string, request_time timestamp_ntz")
    got = {r.request_id: r for r in scoring.point_in_time_features(req, snaps).collect()}
    for rid, s, t in reqs:
        h = sorted((x for x in hist if x[0] == s and t - dt.timedelta(hours=168) <= x[1] < t), key=lambda x: x[1])
        bikes = [x[2] for x in h][::-1]
        docks = [x[3] for x in h][::-1]
        g = got[rid]
        for n in (1, 6, 24):
            assert getattr(g, f"bikes_lag_{n}h") == (bikes[n - 1] if len(bikes) >= n else None)
            assert getattr(g, f"docks_lag_{n}h") == (docks[n - 1] if len(docks) >= n else None)
        for n in (3, 6):
            last = bikes[:n]
            mean = getattr(g, f"bikes_rolling_mean_{n}h")
            std = getattr(g, f"bikes_rolling_std_{n}h")
            assert (mean is None) == (not last) and (not last or mean == pytest.approx(statistics.mean(last)))
            assert (std is None) == (len(last) < 2)
            if len(last) >= 2:
                assert std == pytest.approx(statistics.stdev(last))


def test_batch_forecast_uses_history_of_any_age(spark, monkeypatch):
    monkeypatch.setattr(scoring, "score", lambda _, rows: rows.withColumn("prediction", F.col("bikes_lag_1h")))
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    snaps = spark.createDataFrame([("A", old, 7, 3), ("B", new - dt.timedelta(hours=1), 4, 1), ("B", new, 9, 1)],
                                  "station_id string, timestamp timestamp_ntz, bikes_available int, docks_available int")
    stations = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "station_id string, is_active boolean")
    weather = spark.createDataFrame([], "timestamp timestamp_ntz, created_at timestamp_ntz, weather_id long, " + ", ".join(
        f"{c} {t}" for c, t in scoring.WEATHER_FIELDS))
    out = scoring.batch_forecast(None, stations, snaps, weather, hours=2)
    assert {(r.station_id, r.horizon_hours, r.predicted_demand) for r in out.collect()} == {
        ("A", 1, 7.0), ("A", 2, 7.0), ("B", 1, 4.0), ("B", 2, 4.0)}


def test_estimates_are_spread_over_tasks(spark, tiny_dir, monkeypatch):
    """Requests that fit into one task become many hours to estimate."""
    monkeypatch.setattr(scoring, "score", lambda model, rows: rows.withColumn("prediction", F.lit(0.0)))
    table = {name: spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("forecast_requests", "status_history", "weather")}
    out = scoring.forecast_horizon(None, table["forecast_requests"], table["status_history"], table["weather"])
    assert out.rdd.getNumPartitions() == scoring.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
