"""Boundary cases of single operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationflow.functions import calendar, weather
from stationflow.functions.holidays import holiday_features
from stationflow.operators import fleet, joins, merges, preparation, trips, windows

T = dt.datetime


def series(spark, values, station="A", start=T(2024, 1, 1)):
    rows = [(station, start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz, bikes_available int")


def col(df, name, order="timestamp"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_lag_counts_rows_and_is_null_at_start(spark):
    df = windows.lag_features(series(spark, [10, 12, 15]), lags=(1,))
    assert col(df, "bikes_available_lag_1h") == [None, 10, 12]


def test_change_features(spark):
    df = windows.change_features(series(spark, [10, 12]), periods=(1,))
    assert col(df, "bikes_available_change_1h") == [None, 2]
    assert col(df, "bikes_available_pct_change_1h")[1] == pytest.approx(18.181818, rel=1e-6)
    df = windows.change_features(series(spark, [0, 5]), periods=(1,))
    assert col(df, "bikes_available_pct_change_1h")[1] == pytest.approx(500.0)


def test_change_of_minus_one_stock_is_infinite(spark):
    df = windows.change_features(series(spark, [-1, 3]), periods=(1,))
    assert math.isinf(col(df, "bikes_available_pct_change_1h")[1])


def test_rolling_mean_std_median_range_cv(spark):
    df = windows.rolling_features(series(spark, [10, 12, 15, 18]), windows=(3,))
    assert col(df, "bikes_available_rolling_mean_3h") == pytest.approx([10, 11, 12.333333, 15], rel=1e-6)
    std = col(df, "bikes_available_rolling_std_3h")
    assert std[0] is None and std[1] == pytest.approx(1.414214, rel=1e-6)
    assert std[2] == pytest.approx(2.516611, rel=1e-6)
    med = col(windows.rolling_median(series(spark, [10, 12, 15]), windows=(3,)), "bikes_available_rolling_median_3h")
    assert med == [10.0, 11.0, 12.0]
    rc = windows.rolling_range_cv(series(spark, [10, 12, 15]), windows=(3,))
    assert col(rc, "bikes_available_rolling_range_3h")[-1] == 5
    assert col(rc, "bikes_available_rolling_cv_3h")[-1] == pytest.approx(0.188746, rel=1e-5)


def test_rolling_skips_nulls_and_other_stations(spark):
    a = series(spark, [10, None, 20])
    b = series(spark, [100, 100, 100], station="B")
    df = windows.rolling_features(a.unionByName(b), windows=(3,), statistics=("mean",))
    assert col(df.where("station_id = 'A'"), "bikes_available_rolling_mean_3h") == [10.0, 10.0, 15.0]


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([("A", T(2024, 1, 1, h), v) for h, v in enumerate([None, 3, None, None, 5])],
                               "station_id string, timestamp timestamp_ntz, x_lag_1h int")
    assert col(windows.forward_fill(df), "x_lag_1h") == [None, 3, 3, 3, 5]


def test_calendar_iso_week_and_monday_zero(spark):
    df = spark.createDataFrame([(T(2024, 12, 30, 8),)], "timestamp timestamp_ntz")
    r = calendar.calendar_parts(df).first()
    assert (r.day_of_week, r.week_of_year, r.year, r.is_weekend, r.is_weekday) == (0, 1, 2024, 0, 1)


def test_day_periods_at_noon_and_ten_pm(spark):
    df = spark.createDataFrame([(T(2024, 1, 15, 12),), (T(2024, 1, 15, 22),)], "timestamp timestamp_ntz")
    noon, late = calendar.day_period_labels(df).orderBy("timestamp").collect()
    assert (noon.part_of_day, noon.is_morning, noon.is_afternoon) == ("afternoon", 1, 1)
    assert (late.part_of_day, late.is_evening, late.is_night) == ("night", 1, 0)


def test_rush_flags_worked_example(spark):
    hours = [T(2024, 1, 15, 8) + dt.timedelta(hours=i) for i in range(10)]
    df = calendar.commute_flags(spark.createDataFrame([(h,) for h in hours], "timestamp timestamp_ntz"))
    morning = col(df, "is_morning_rush")
    evening = col(df, "is_evening_rush")
    assert morning[:2] == [1, 1] and morning[2:] == [0] * 8
    assert evening[9] == 1 and evening[:9] == [0] * 9


def test_weather_normalized_clips_and_keeps_null(spark):
    df = spark.createDataFrame([(-30.0, 120), (10.0, 50), (50.0, 50), (None, 50)],
                               "temperature double, humidity int").withColumns(
        {"feels_like": F.lit(None).cast("double"), "visibility": F.lit(None).cast("int"),
         "pressure": F.lit(None).cast("int")})
    rows = weather.weather_normalized(df).collect()
    assert [r.temperature_normalized for r in rows] == [0.0, 0.5, 1.0, None]
    assert rows[0].humidity_normalized == pytest.approx(1.2)


def test_weather_categories_open_left_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0, 101, 0.0), (1.0, 0.1, 50, 5.0), (1.0, 0.2, 30, 15.1)],
                               "temperature double, precipitation double, humidity int, wind_speed double")
    rows = weather.weather_categories(df).collect()
    assert [r.rain_intensity for r in rows] == [None, "none", "light"]
    assert rows[0].temp_category == "freezing" and rows[0].humidity_category is None
    assert rows[0].wind_category is None and rows[1].wind_category == "calm"
    assert rows[2].wind_category == "strong" and rows[2].humidity_category == "low"


def test_weather_severity_and_bad_weather_index(spark):
    conds = ["Clear", "Mainly Clear", "Partly Cloudy", "Rain and Snow", None]
    df = spark.createDataFrame([(c, 20.0, 1.0, 0.0, 5000) for c in conds],
                               "weather_condition string, temperature double, wind_speed double, "
                               "precipitation double, visibility int")
    assert [r.weather_severity for r in weather.weather_flags(df).collect()] == [1, 0, 2, 4, 0]
    one = spark.createDataFrame([("Snow", -2.0, 12.0, 1.0, 5000)],
                                "weather_condition string, temperature double, wind_speed double, "
                                "precipitation double, visibility int")
    assert weather.weather_flags(one).first().bad_weather_index == 7


def test_weather_code_lookup(spark):
    df = spark.createDataFrame([(0,), (48,), (99,), (7,), (None,)], "code int")
    assert [r.w for r in df.select(weather.decode_weather_code("code").alias("w")).collect()] == [
        "Clear", "Foggy", "Thunderstorm with Heavy Hail", "Unknown", "Unknown"]


def test_holiday_distances_exclude_the_day(spark):
    cal = spark.createDataFrame([(dt.date(2024, 1, 1), "New Year's Day"), (dt.date(2024, 1, 15), "Martin Luther King Jr. Day")],
                                "date date, name string")
    dates = spark.createDataFrame([(dt.date(2024, 1, 15),), (dt.date(2023, 12, 31),)], "date date")
    rows = {r.date: r for r in holiday_features(dates, cal).collect()}
    r = rows[dt.date(2024, 1, 15)]
    assert (r.days_to_next_holiday, r.days_from_last_holiday, r.is_holiday_week, r.is_holiday) == (365, 14, 0, 1)
    eve = rows[dt.date(2023, 12, 31)]
    assert (eve.is_holiday_eve, eve.days_to_next_holiday, eve.is_holiday_week) == (1, 1, 1)


def test_weather_by_hour_takes_first_observation(spark):
    status = spark.createDataFrame([("A", T(2024, 1, 1, 10, 45))], "station_id string, timestamp timestamp_ntz")
    w = spark.createDataFrame([(1, T(2024, 1, 1, 10, 30), T(2024, 1, 1), 9.0), (2, T(2024, 1, 1, 10, 0), T(2024, 1, 1), 7.0)],
                              "weather_id long, timestamp timestamp_ntz, created_at timestamp_ntz, temperature double")
    w = w.withColumns({"humidity": F.lit(1), "wind_speed": F.lit(1.0), "precipitation": F.lit(0.0)})
    rows = joins.join_weather_by_hour(status, w).collect()
    assert len(rows) == 1 and rows[0].temperature == 7.0


def test_nearest_weather_ties_go_to_the_earlier(spark):
    status = spark.createDataFrame([("A", T(2024, 1, 1, 9)), ("A", T(2024, 1, 1, 10, 30)), ("A", T(2024, 1, 1, 10, 31))],
                                   "station_id string, timestamp timestamp_ntz")
    w = spark.createDataFrame([(1, T(2024, 1, 1, 10), T(2024, 1, 1), 1.0), (2, T(2024, 1, 1, 11), T(2024, 1, 1), 2.0)],
                              "weather_id long, timestamp timestamp_ntz, created_at timestamp_ntz, temperature double")
    w = w.withColumns({"humidity": F.lit(1), "wind_speed": F.lit(1.0), "precipitation": F.lit(0.0)})
    got = [r.weather_timestamp.hour for r in joins.join_weather_nearest(status, w).orderBy("timestamp").collect()]
    assert got == [10, 10, 11]


def test_nearest_weather_brute_force_on_irregular_series(spark):
    import random
    rnd = random.Random(7)
    base = T(2024, 1, 1)
    wts = sorted({base + dt.timedelta(minutes=rnd.randrange(0, 3000)) for _ in range(40)})
    sts = [base + dt.timedelta(minutes=rnd.randrange(-300, 3300), seconds=rnd.randrange(60)) for _ in range(300)]
    w = spark.createDataFrame([(i, t, base, float(i)) for i, t in enumerate(wts)],
                              "weather_id long, timestamp timestamp_ntz, created_at timestamp_ntz, temperature double")
    w = w.withColumns({"humidity": F.lit(1), "wind_speed": F.lit(1.0), "precipitation": F.lit(0.0)})
    s = spark.createDataFrame([("A", t) for t in sts], "station_id string, timestamp timestamp_ntz").distinct()
    got = {r.timestamp: r.weather_timestamp for r in joins.join_weather_nearest(s, w).collect()}
    for t, chosen in got.items():
        best = min(wts, key=lambda x: (abs((x - t).total_seconds()), x))
        assert chosen == best


def test_reconstruct_counts_arrivals_in_start_hour(spark):
    df = spark.createDataFrame([("r1", T(2024, 1, 1, 8, 55), T(2024, 1, 1, 9, 10), "A", "B")],
                               "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                               "start_station_id string, end_station_id string")
    out = {r.station_id: r for r in trips.reconstruct_availability(trips.hourly_trip_counts(df)).collect()}
    assert (out["A"].bikes_available, out["A"].docks_available) == (19, 11)
    assert (out["B"].bikes_available, out["B"].docks_available) == (21, 9)
    assert {r.timestamp.hour for r in out.values()} == {8}


@pytest.mark.parametrize("n,expected", [(720, (503, 108, 109)), (90, (62, 13, 15))])
def test_chronological_split_sizes(spark, n, expected):
    rows = [(f"S{i % 7}", T(2024, 1, 1) + dt.timedelta(minutes=15 * (i // 7))) for i in range(n)]
    df = spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz")
    counts = {r.split: r["count"] for r in preparation.chronological_split(df).groupBy("split").count().collect()}
    assert (counts["train"], counts["validation"], counts["test"]) == expected


def test_split_follows_time_then_station(spark):
    rows = [(s, T(2024, 1, 1, h)) for h in range(4) for s in ["b", "a", "c"]]
    df = spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz")
    out = preparation.chronological_split(df, 0.5, 0.25).orderBy("timestamp", "station_id").collect()
    assert [r.split for r in out] == ["train"] * 6 + ["validation"] * 3 + ["test"] * 3


def test_availability_categories(spark):
    df = spark.createDataFrame([(0, 5), (5, 0), (3, 1), (4, 1)], "bikes_available int, docks_available int")
    df = df.withColumn("utilization", 100.0 * F.col("bikes_available") / (F.col("bikes_available") + F.col("docks_available")))
    assert [r.category for r in fleet.availability_category(df).collect()] == ["Empty", "Full", "Balanced", "High Demand"]


@pytest.mark.parametrize("method,expected", [("standard", [-1.224745, 0, 1.224745]),
                                             ("robust", [-1, 0, 1]), ("minmax", [0, 0.5, 1])])
def test_scaler_fits_on_train_only(spark, method, expected):
    df = spark.createDataFrame([(1.0, "train"), (2.0, "train"), (3.0, "train"), (100.0, "test")],
                               "v double, split string")
    scaled, model = preparation.scale_features(df, ["v"], method)
    got = [r.v for r in scaled.where("split = 'train'").orderBy("v").collect()]
    assert got == pytest.approx(expected, abs=1e-6)


def test_scaler_treats_zero_scale_as_one(spark):
    df = spark.createDataFrame([(4.0, "train"), (4.0, "train"), (6.0, "test")], "v double, split string")
    scaled, _ = preparation.scale_features(df, ["v"], "standard")
    assert sorted(r.v for r in scaled.collect()) == [0.0, 0.0, 2.0]


def test_weather_upsert_overwrites_with_null(spark):
    stored = spark.createDataFrame([(1, T(2024, 1, 1), T(2024, 1, 1), 5.0, 50, 1.0, 0.0, "Clear", 4.0, 1000, 9000)],
                                   "weather_id long, timestamp timestamp_ntz, created_at timestamp_ntz, "
                                   "temperature double, humidity int, wind_speed double, precipitation double, "
                                   "weather_condition string, feels_like double, pressure int, visibility int")
    incoming = spark.createDataFrame([(T(2024, 1, 1), None, 60, 2.0, 0.0, "Overcast")],
                                     "timestamp timestamp_ntz, temperature double, humidity int, wind_speed double, "
                                     "precipitation double, weather_condition string")
    r = merges.upsert_weather(stored, incoming).first()
    assert r.temperature is None and r.pressure == 1000 and r.weather_condition == "Overcast"


def test_zscore_keeps_everything_for_constant_target(spark):
    df = series(spark, [4, 4, 4])
    assert preparation.remove_zscore_outliers(df).count() == 3


def test_include_lowest_closes_the_first_bin(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0, 0.0)],
                               "temperature double, precipitation double, humidity int, wind_speed double")
    open_row = weather.weather_categories(df).first()
    closed = weather.weather_categories(df, include_lowest=True).first()
    assert (open_row.rain_intensity, open_row.wind_category, open_row.humidity_category) == (None, None, None)
    assert (closed.rain_intensity, closed.wind_category, closed.humidity_category) == ("none", "calm", "low")


def test_calendar_in_a_local_zone(spark):
    df = spark.createDataFrame([(T(2024, 7, 1, 3, 30),)], "timestamp timestamp_ntz")
    utc = calendar.calendar_parts(df).first()
    ny = calendar.calendar_parts(df, zone="America/New_York").first()
    assert (utc.hour_of_day, utc.day_of_week) == (3, 0)
    assert (ny.hour_of_day, ny.day_of_week, ny.day_of_month) == (23, 6, 30)
    flags = calendar.commute_flags(df, zone="America/New_York", weekdays_only=True, evening_rush=(17, 20)).first()
    assert flags.is_evening_rush == 0 and flags.is_business_hours == 0
