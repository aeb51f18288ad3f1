"""Feature generators as Spark ML transformers that chain in a ``Pipeline``.

A generator maps a table to the same rows with more columns.  Each one
declares the input columns it needs (checked before it runs), names the
columns it adds, and reports its class, version and outputs as metadata.
Generators are ``Transformer`` s with default-params persistence, so a chain
of them can be saved and loaded like any ML pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from stationflow.functions import calendar, weather
from stationflow.functions.holidays import holiday_features
from stationflow.operators import windows


class MissingColumns(ValueError):
    pass


class FeatureGenerator(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class: required inputs, added columns and metadata of one generator."""

    version = "1.0"
    required: tuple = ()

    def validate_input(self, df: DataFrame) -> None:
        missing = [c for c in self.required_columns() if c not in df.columns]
        if missing:
            raise MissingColumns(f"{type(self).__name__} needs columns {missing}")

    def required_columns(self) -> list[str]:
        return list(self.required)

    def feature_names(self, df: DataFrame) -> list[str]:
        """The columns this generator adds to ``df``."""
        before = set(df.columns)
        return [c for c in self._add(df.limit(0)).columns if c not in before]

    def metadata(self, df: DataFrame) -> dict:
        return {"generator": type(self).__name__, "version": self.version,
                "features": self.feature_names(df)}

    def _transform(self, df: DataFrame) -> DataFrame:
        self.validate_input(df)
        return self._add(df)

    def _add(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


class _TimeParams(Params):
    timestampCol = Param(Params._dummy(), "timestampCol", "timestamp column",
                         typeConverter=TypeConverters.toString)


class TemporalFeatures(FeatureGenerator, _TimeParams):
    """Calendar parts, seasons and day periods, cyclic encodings and commute flags."""

    @keyword_only
    def __init__(self, timestampCol="timestamp"):
        super().__init__()
        self._setDefault(timestampCol="timestamp")
        self._set(**self._input_kwargs)

    def required_columns(self):
        return [self.getOrDefault(self.timestampCol)]

    def _add(self, df):
        ts = self.getOrDefault(self.timestampCol)
        df = calendar.calendar_parts(df, ts)
        df = calendar.day_period_labels(df, ts)
        df = calendar.cyclic_encoding(df, ts)
        return calendar.commute_flags(df, ts)


class _SeriesParams(_TimeParams):
    targetCol = Param(Params._dummy(), "targetCol", "target column", typeConverter=TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "series key column", typeConverter=TypeConverters.toString)


class LagFeatures(FeatureGenerator, _SeriesParams):
    """Lags 1, 3, 6, 12, 24, 48, 168 rows and changes against 1 and 24 rows."""

    lags = Param(Params._dummy(), "lags", "lags in rows", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, targetCol="bikes_available", keyCol="station_id", timestampCol="timestamp",
                 lags=list(windows.DEFAULT_LAGS)):
        super().__init__()
        self._setDefault(targetCol="bikes_available", keyCol="station_id", timestampCol="timestamp",
                         lags=list(windows.DEFAULT_LAGS))
        self._set(**self._input_kwargs)

    def required_columns(self):
        return [self.getOrDefault(p) for p in (self.keyCol, self.timestampCol, self.targetCol)]

    def _add(self, df):
        key, ts, target = self.required_columns()
        return windows.series_features(df, target, self.getOrDefault(self.lags), (1, 24), None, None, None,
                                       key, (ts,))


class RollingFeatures(FeatureGenerator, _SeriesParams):
    """Trailing mean, std, min, max over 3, 6, 12, 24 rows, plus range and variation."""

    @keyword_only
    def __init__(self, targetCol="bikes_available", keyCol="station_id", timestampCol="timestamp"):
        super().__init__()
        self._setDefault(targetCol="bikes_available", keyCol="station_id", timestampCol="timestamp")
        self._set(**self._input_kwargs)

    def required_columns(self):
        return [self.getOrDefault(p) for p in (self.keyCol, self.timestampCol, self.targetCol)]

    def _add(self, df):
        key, ts, target = self.required_columns()
        return windows.series_features(df, target, None, None, key=key, order=(ts,))


class WeatherFeatures(FeatureGenerator):
    """Normalised measures, categories, flags, severity and bad-weather index."""

    required = ("temperature", "humidity", "wind_speed", "precipitation")

    def _add(self, df):
        for c in ("feels_like", "visibility", "pressure", "weather_condition"):
            if c not in df.columns:
                raise MissingColumns(f"WeatherFeatures needs column {c}")
        return weather.weather_flags(weather.weather_categories(weather.weather_normalized(df)))


class HolidayFeatures(FeatureGenerator, _TimeParams):
    """Holiday flags and distances from a calendar table stored at ``calendarPath``."""

    calendarPath = Param(Params._dummy(), "calendarPath", "Parquet path of (date, name) rows",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, calendarPath=None, timestampCol="timestamp"):
        super().__init__()
        self._setDefault(timestampCol="timestamp")
        self._set(**self._input_kwargs)

    def required_columns(self):
        return [self.getOrDefault(self.timestampCol)]

    def _add(self, df):
        from pyspark.sql import functions as F
        spark = SparkSession.getActiveSession()
        cal = spark.read.parquet(self.getOrDefault(self.calendarPath))
        ts = self.getOrDefault(self.timestampCol)
        dated = df.withColumn("_date", F.to_date(ts))
        dates = dated.select(F.col("_date").alias("date")).distinct()
        hol = holiday_features(dates, cal).withColumnRenamed("date", "_date")
        return dated.join(hol, "_date", "left").drop("_date")


def feature_pipeline(calendar_path: str | None = None) -> Pipeline:
    """Temporal, lag, rolling, weather and (with a calendar) holiday generators, chained."""
    stages = [TemporalFeatures(), LagFeatures(), RollingFeatures(), WeatherFeatures()]
    if calendar_path:
        stages.append(HolidayFeatures(calendarPath=calendar_path))
    return Pipeline(stages=stages)


def run_pipeline(df: DataFrame, calendar_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    model = feature_pipeline(calendar_path).fit(df)
    return model.transform(df), model
