"""Keyed merges: idempotent station upserts, prediction-log replay, conforming appends."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from stationflow.operators import merges, preparation
from stationflow.sources import store

T = dt.datetime
STATIONS = ("station_id string, name string, latitude decimal(10,8), longitude decimal(11,8), capacity int, "
            "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")


def test_station_upsert_is_idempotent_and_leaves_absent_stations(spark):
    stored = spark.createDataFrame([("1", "Old", None, None, 10, False, T(2024, 1, 1), T(2024, 1, 1)),
                                    ("2", "Keep", None, None, 5, None, T(2024, 1, 1), T(2024, 1, 1))], STATIONS)
    # Made-up information elements: station 1 listed twice (the later one wins) and a new station 3.
    elements = spark.createDataFrame(
        [("a", T(2024, 2, 1), 0, "1", "First", 40.5, -73.9, 12),
         ("b", T(2024, 2, 2), 0, "1", "Second", 40.6, -73.8, 14),
         ("b", T(2024, 2, 2), 1, "3", "New", 40.7, -73.7, 20),
         ("b", T(2024, 2, 2), 2, "4", None, 40.7, -73.7, 20)],
        "file_name string, landed_at timestamp_ntz, position int, station_id string, name string, "
        "latitude double, longitude double, capacity int")
    as_of = T(2024, 2, 2)
    once = merges.upsert_stations(stored, merges.station_batch(elements), as_of)
    twice = merges.upsert_stations(once, merges.station_batch(elements), as_of)
    rows = {r.station_id: r for r in once.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert (rows["1"].name, rows["1"].capacity, rows["1"].is_active) == ("Second", 14, True)
    assert rows["1"].created_at == T(2024, 1, 1) and rows["1"].updated_at == as_of
    assert rows["2"].is_active is None and rows["2"].updated_at == T(2024, 1, 1)
    assert rows["3"].created_at == as_of
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_prediction_log_keeps_first_actual_and_last_estimate(spark):
    df = spark.createDataFrame(
        [(1, "A", T(2024, 1, 1, 8), 5.0, "m1", "v1", None, T(2024, 1, 1)),
         (2, "A", T(2024, 1, 1, 8), 7.0, "m2", "v2", 9.0, T(2024, 1, 2)),
         (3, "B", T(2024, 1, 1, 8), 1.0, "m1", "v1", float("nan"), T(2024, 1, 1))],
        "prediction_id long, station_id string, prediction_timestamp timestamp_ntz, predicted_demand double, "
        "model_name string, model_version string, actual_demand double, created_at timestamp_ntz")
    rows = {r.station_id: r for r in merges.replay_prediction_log(df).collect()}
    assert (rows["A"].predicted_demand, rows["A"].model_name, rows["A"].actual_demand) == (7.0, "m2", None)
    assert math.isnan(rows["B"].actual_demand)


def test_conforming_append_fills_defaults(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/status"
    schema = spark.createDataFrame([], "station_id string, bikes_disabled int, is_renting boolean").schema
    rows = spark.createDataFrame([("A",), ("B",)], "station_id string")
    assert store.append_rows(spark, rows, path, schema, {"bikes_disabled": 0, "is_renting": True}) == 2
    got = store.read_store(spark, path).orderBy("station_id").collect()
    assert [(r.bikes_disabled, r.is_renting) for r in got] == [(0, True), (0, True)]


def test_feature_selection_skips_identifiers_and_label(spark):
    df = spark.createDataFrame([("A", T(2024, 1, 1), 3, 4, 1.5, 2, "x")],
                               "station_id string, timestamp timestamp_ntz, bikes_available int, "
                               "docks_available int, temperature double, hour_of_day int, note string")
    out, features = preparation.select_features_and_label(df)
    assert features == ["temperature", "hour_of_day"]
    r = out.first()
    assert r.label == 3.0 and list(r.features) == [1.5, 2.0]
    assert out.select(F.col("features")).count() == 1
