"""Quality suites count planted defects exactly."""

from __future__ import annotations

import datetime as dt

from stationflow.operators import quality
from stationflow.sources import feeds

T = dt.datetime


def _info(spark, rows):
    return spark.createDataFrame(rows, feeds.STATION_INFO_FEED_SCHEMA)


def test_station_checks_count_planted_defects(spark):
    # Made-up information payload with planted defects: a repeated id, a NULL capacity,
    # an impossible latitude, a zero capacity; and an empty payload.
    elements = [{"station_id": "1", "name": "a", "lat": 40.0, "lon": -73.0, "capacity": 10},
                {"station_id": "1", "name": "b", "lat": 95.0, "lon": -73.0, "capacity": 0},
                {"station_id": "2", "name": "c", "lat": None, "lon": -200.0, "capacity": None},
                {"station_id": None, "name": "d", "lat": 40.0, "lon": -73.0, "capacity": 5}]
    df = _info(spark, [("p1", T(2024, 1, 1), 1, 60, {"stations": elements}),
                       ("p2", T(2024, 1, 2), 2, 60, {"stations": []})])
    got = {(r.dataset, r.check): (r.status, r.n_failed, r.n_total) for r in quality.validate_stations(df).collect()}
    assert got[("p1", "no_nulls")] == ("failed", 2, 4)
    assert got[("p1", "latitude_range")] == ("failed", 1, 4)
    assert got[("p1", "longitude_range")] == ("failed", 1, 4)
    assert got[("p1", "capacity_positive")] == ("failed", 1, 4)
    assert got[("p1", "unique_ids")] == ("failed", 1, 4)
    assert got[("p2", "unique_ids")] == ("passed", 0, 0)


def test_reconciliation_uses_latest_information_landed_by_then(spark):
    info = _info(spark, [("i1", T(2024, 1, 1, 0), 1, 60, {"stations": [{"station_id": "1"}, {"station_id": "2"}]}),
                         ("i2", T(2024, 1, 1, 12), 1, 60, {"stations": [{"station_id": "1"}]})])
    status_rows = [("s0", T(2023, 12, 31), 1, 60, {"stations": [{"station_id": "1"}]}),
                   ("s1", T(2024, 1, 1, 6), 1, 60, {"stations": [{"station_id": "1"}, {"station_id": "2"}]}),
                   ("s2", T(2024, 1, 1, 12), 1, 60, {"stations": [{"station_id": "1"}, {"station_id": "2"}]}),
                   ("s3", T(2024, 1, 1, 13), 1, 60, None)]
    status = spark.createDataFrame(status_rows, feeds.STATUS_FEED_SCHEMA)
    got = {r.file_name: (r.n_stations, r.n_statuses, r.status)
           for r in quality.reconcile_ingestion(status, info).collect()}
    assert got == {"s0": (0, 1, "failed"), "s1": (2, 2, "passed"), "s2": (1, 2, "warning"), "s3": (1, 0, "failed")}


def test_request_errors_in_fixed_order(spark):
    schema = ("request_id string, station_id string, horizon_hours int, weather_data struct<temperature: double, "
              "feels_like: double, humidity: int, wind_speed: double, precipitation: double, "
              "weather_condition: string, visibility: int, pressure: int>")
    # Made-up forecast requests: an empty id with bad weather, a padded id, a fine one.
    rows = [("r1", "", 0, (70.0, None, 101, -1.0, None, None, -5, 700)),
            ("r2", " ", None, None),
            ("r3", "A", 24, (20.0, 19.0, 50, 3.0, 0.0, "Clear", 10000, 1013))]
    got = {r.request_id: (r.errors, r.is_valid) for r in quality.validate_requests(spark.createDataFrame(rows, schema)).collect()}
    assert got["r1"] == (["station_id_empty", "temperature_range", "humidity_range", "wind_speed_negative",
                          "visibility_negative", "pressure_range", "horizon_range"], False)
    assert got["r2"] == ([], True) and got["r3"] == ([], True)
