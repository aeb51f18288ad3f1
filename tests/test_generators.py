"""Feature generators: input checks, reported outputs, chaining, save and load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.ml import PipelineModel

from stationflow.plans import generators

T = dt.datetime


def _rows(spark):
    rows = [("A", T(2024, 7, 4, h), 10 + h, 20.0, 16.0, 50, 3.0, 0.0, "Clear", 1015, 10000) for h in range(6)]
    return spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz, bikes_available int, "
                                       "temperature double, feels_like double, humidity int, wind_speed double, "
                                       "precipitation double, weather_condition string, pressure int, visibility int")


def test_generator_rejects_missing_inputs(spark):
    with pytest.raises(generators.MissingColumns):
        generators.LagFeatures().transform(_rows(spark).drop("bikes_available"))


def test_generators_report_outputs_and_chain(spark):
    df = _rows(spark)
    meta = generators.LagFeatures().metadata(df)
    assert meta["generator"] == "LagFeatures" and "bikes_available_lag_168h" in meta["features"]
    cal = tempfile.mkdtemp(prefix="cal-") + "/h"
    spark.createDataFrame([(dt.date(2024, 7, 4), "Independence Day")], "date date, name string").write.parquet(cal)
    out, model = generators.run_pipeline(df, cal)
    row = out.orderBy("timestamp").collect()[1]
    assert row.bikes_available_lag_1h == 10 and row.is_major_holiday == 1 and row.hour_of_day == 1
    assert row.temp_category == "mild" and row.bikes_available_rolling_mean_3h == pytest.approx(10.5)
    path = tempfile.mkdtemp(prefix="gen-") + "/p"
    model.write().save(path)
    again = PipelineModel.load(path).transform(df)
    assert sorted(again.columns) == sorted(out.columns)
