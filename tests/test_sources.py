"""Readers and sinks: ZIP trip archives, first-write-wins stores, snapshots, CSV, feed defaults."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types

from stationflow.sources import feeds, store
from stationflow.sources.trips import normalize_trips, read_trip_archives

T = dt.datetime


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_zip_archives_read_every_csv_member_and_skip_broken_archives(spark):
    folder = tempfile.mkdtemp(prefix="trips-")
    header = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
    # Made-up trip rows for the test; one member has an extra column and a fractional time.
    jan = header + "\nr1,classic_bike,2024-01-01 08:00:00,2024-01-01 08:10:00,A St,1043.10,B St,7,1,2,3,4,member\n"
    jan_b = header + ",extra\nr2,electric_bike,2024-01-02 09:00:00.250,2024-01-02 09:30:00,,,,HB102,1,2,3,4,casual,x\n"
    feb = header + "\nr3,classic_bike,2024-02-01 10:00:00,2024-02-01 10:05:00,C St,HB102,D St,8,1,2,3,4,member\n"
    _zip(os.path.join(folder, "2024-01.zip"), {"a.csv": jan, "b.csv": jan_b, "notes.txt": "skip me"})
    _zip(os.path.join(folder, "2024-02.zip"), {"feb.csv": feb})
    with open(os.path.join(folder, "2024-03.zip"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    trips, unreadable = read_trip_archives(spark, f"{folder}/*.zip", f"{folder}/out")
    assert [os.path.basename(r.archive) for r in unreadable.collect()] == ["2024-03.zip"]
    rows = {r.ride_id: r for r in normalize_trips(trips).collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"].start_station_id == "1043.10"
    assert rows["r2"].start_station_id is None and rows["r2"].end_station_id == "HB102"
    assert rows["r2"].started_at == T(2024, 1, 2, 9, 0, 0, 250000)


def test_archives_out_of_reach_raise_an_error(spark):
    with pytest.raises(AnalysisException):
        read_trip_archives(spark, tempfile.mkdtemp(prefix="trips-") + "/missing/*.zip", "unused")


def test_a_damaged_store_is_not_an_empty_one(spark):
    path = tempfile.mkdtemp(prefix="store-")
    assert store.read_store(spark, path) is None
    os.makedirs(f"{path}/batch=1")
    with open(f"{path}/batch=1/part.parquet", "w") as fh:
        fh.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        store.read_store(spark, path)


def test_insert_if_absent_first_write_wins_and_replays_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    first = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    assert store.insert_if_absent(spark, first, path, ["k"]).count() == 2
    second = spark.createDataFrame([("A", 99), ("C", 3)], "k string, v int")
    inserted = store.insert_if_absent(spark, second, path, ["k"]).collect()
    assert [(r.k, r.v) for r in inserted] == [("C", 3)]
    assert store.insert_if_absent(spark, second, path, ["k"]).count() == 0
    table = {r.k: r.v for r in store.read_store(spark, path).collect()}
    assert table == {"A": 1, "B": 2, "C": 3}


def test_snapshots_publish_the_newest(spark):
    path = tempfile.mkdtemp(prefix="snap-") + "/t"
    store.write_snapshot(spark, spark.createDataFrame([(1,)], "v int"), path)
    store.write_snapshot(spark, spark.createDataFrame([(2,)], "v int"), path)
    assert [r.v for r in store.read_current(spark, path).collect()] == [2]


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    df = spark.createDataFrame([("1", 'Park, "North"', None, T(2024, 1, 1, 8, 30))],
                               "station_id string, name string, capacity int, timestamp timestamp_ntz")
    store.export_csv(df, path)
    back = store.read_csv_text(spark, path, df.columns).first()
    assert back.name == 'Park, "North"' and back.capacity is None
    assert back.timestamp == "2024-01-01 08:30:00"


def test_status_feed_defaults_and_flags(spark):
    # Made-up status payloads for the test: missing flags and counts, odd flag text, empty data.
    rows = [("f1", T(2024, 1, 1, 8, 0, 7, 500000), None, 60,
             {"stations": [{"station_id": "A", "num_bikes_available": 5, "num_docks_available": 15,
                            "num_bikes_disabled": None, "num_docks_disabled": None, "is_installed": None,
                            "is_renting": "TRUE", "is_returning": "0", "last_reported": 1}]}),
            ("f2", T(2024, 1, 1, 9), 1704099600, 60,
             {"stations": [{"station_id": "B", "num_bikes_available": -1, "num_docks_available": 3,
                            "num_bikes_disabled": 2, "num_docks_disabled": 0, "is_installed": "1",
                            "is_renting": "yes", "is_returning": "false", "last_reported": 1}]}),
            ("f3", T(2024, 1, 1, 9), 1704099600, 60, None)]
    feed = spark.createDataFrame(rows, feeds.STATUS_FEED_SCHEMA)
    out = {r.station_id: r for r in feeds.parse_station_status(feed).collect()}
    a, b = out["A"], out["B"]
    assert a.timestamp == T(2024, 1, 1, 8, 0, 7) and (a.bikes_disabled, a.docks_disabled) == (0, 0)
    assert (a.is_installed, a.is_renting, a.is_returning) == (True, True, False)
    assert b.timestamp == T(2024, 1, 1, 9) and b.bikes_available == -1
    assert (b.is_installed, b.is_renting, b.is_returning) == (True, None, False)
    assert len(out) == 2


def test_current_weather_defaults(spark):
    # A made-up observation with most fields missing.
    rows = [("w1", T(2024, 1, 1), 1704067200, None, None, None, {"temp": None, "feels_like": 1.0, "humidity": 50, "pressure": None},
             None, None, [])]
    feed = spark.createDataFrame(rows, feeds.WEATHER_FEED_SCHEMA)
    r = feeds.parse_current_weather(feed).first()
    assert (r.location_id, r.temperature, r.wind_speed, r.precipitation) == ("NYC", 0.0, 0.0, 0.0)
    assert (r.weather_condition, r.weather_description, r.visibility) == ("Unknown", "", None)
    assert r.timestamp == T(2024, 1, 1)


def test_archive_lists_zip_by_position_and_report_uneven(spark):
    hourly = {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.0, None],
              "relative_humidity_2m": [50.0, 60.0], "precipitation": [0.0, 0.2],
              "wind_speed_10m": [36.0], "weather_code": [3, 42]}
    df = spark.createDataFrame([("r1", 40.7, -74.0, "UTC", hourly)],
                               "response_id string, latitude double, longitude double, timezone string, "
                               "hourly struct<time: array<string>, temperature_2m: array<double>, "
                               "relative_humidity_2m: array<double>, precipitation: array<double>, "
                               "wind_speed_10m: array<double>, weather_code: array<int>>")
    rows = feeds.parse_weather_archive(df).orderBy("position").collect()
    assert [r.wind_speed for r in rows] == [10.0, None]
    assert [r.weather_condition for r in rows] == ["Overcast", "Unknown"]
    assert feeds.archive_length_mismatches(df).count() == 1


def test_archive_units_and_zones(spark):
    hourly = {"time": ["2024-07-01T08:00"], "temperature_2m": [20.0], "relative_humidity_2m": [50.0],
              "precipitation": [0.0], "wind_speed_10m": [10.0], "weather_code": [0]}
    df = spark.createDataFrame([("r1", 40.7, -74.0, "America/New_York", hourly)],
                               "response_id string, latitude double, longitude double, timezone string, "
                               "hourly struct<time: array<string>, temperature_2m: array<double>, "
                               "relative_humidity_2m: array<double>, precipitation: array<double>, "
                               "wind_speed_10m: array<double>, weather_code: array<int>>")
    utc = feeds.parse_weather_archive(df, wind_unit="m/s").first()
    local = feeds.parse_weather_archive(df, zone="response").first()
    assert utc.timestamp == T(2024, 7, 1, 8) and utc.wind_speed == 10.0
    assert local.timestamp == T(2024, 7, 1, 12)


def test_area_weather_values(spark):
    """Made-up area responses: each complete observation is a row of its place, others are skipped."""
    from stationflow.sources.feeds import WEATHER_FEED_SCHEMA, parse_area_weather

    fields = [f for f in WEATHER_FEED_SCHEMA if f.name not in ("file_name", "landed_at")]
    schema = types.StructType([types.StructField("file_name", types.StringType()),
                               types.StructField("list", types.ArrayType(types.StructType(fields)))])

    def seen(name, temp, **changes):
        own = {"dt": 1716508800, "name": name, "visibility": 9000, "coord": {"lat": 40.5, "lon": -74.25},
               "main": {"temp": temp, "feels_like": temp - 1, "humidity": 60, "pressure": 1010}, "wind": {"speed": 2.5},
               "rain": {"1h": 0.25}, "weather": [{"main": "Rain", "description": "light rain"}]} | changes
        return {f.name: own[f.name] for f in fields}

    rows = spark.createDataFrame([("a", [seen("North", 15.0), seen("None", 1.0, main=None), seen("South", 17.5, rain=None)]), ("b", [])], schema)
    found = sorted(parse_area_weather(rows).collect(), key=lambda r: r["position"])
    assert [(r["file_name"], r["position"], r["location_id"], float(r["temperature"]), float(r["precipitation"]), r["weather_condition"])
            for r in found] == [("a", 0, "North", 15.0, 0.25, "Rain"), ("a", 2, "South", 17.5, 0.0, "Rain")]
    assert {str(r["timestamp"]) for r in found} == {"2024-05-24 00:00:00"} and {float(r["latitude"]) for r in found} == {40.5}
