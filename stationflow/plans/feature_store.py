"""Keeping a store of feature documents complete.

The store has one document per station, snapshot time and version.  These plans
find what it lacks and compute only that: the time chunks around a gap are
windowed with the rows before them, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import calendar_parts, commute_flags, hour_start
from stationflow.functions.scalars import attach_scalars
from stationflow.operators import windows
from stationflow.operators.documents import feature_columns, flatten_feature_documents
from stationflow.operators.joins import first_weather_per_hour, join_weather_nearest
from stationflow.operators.series import chunked_window
from stationflow.plans.features import CORE_COLUMNS, FEATURE_VERSION, WEATHER_FEATURES, fill_feature_gaps, unfilled_core_features
from stationflow.sources.tables import first_ingested

KEY = ["station_id", "timestamp"]

UPDATE_COLUMNS = ["hour_of_day", "day_of_week", "month", "is_weekend", "is_weekday", "is_morning_rush", "is_evening_rush",
                  "bikes_lag_1h", "bikes_lag_24h", "bikes_lag_168h", "bikes_rolling_mean_3h", "bikes_rolling_std_3h",
                  "temperature", "humidity", "wind_speed", "precipitation", "weather_condition"]
#: What stands in for weather that is missing or over an hour away.
USUAL_WEATHER = {"temperature": 15.0, "humidity": 65.0, "wind_speed": 5.0, "precipitation": 0.0, "weather_condition": "Clear"}


def without_features(snapshots: DataFrame, documents: DataFrame, version: str = FEATURE_VERSION) -> DataFrame:
    """Station and time of the snapshots that have no stored document of ``version``."""
    stored = documents.where(F.col("feature_version") == version).select(*KEY)
    return snapshots.select(*KEY).join(stored, KEY, "left_anti")


def weather_medians(snapshots: DataFrame, weather: DataFrame) -> DataFrame:
    """One row: each weather measure's median over the snapshots, every hour weighted by its number of snapshots."""
    hours = snapshots.groupBy(hour_start("timestamp").alias("_hour")).agg(F.count("*").alias("_n"))
    return hours.join(first_weather_per_hour(weather), "_hour").agg(*[
        F.percentile(F.col(c), F.lit(0.5), F.col("_n")).alias(c) for c in WEATHER_FEATURES])


def missing_core_features(snapshots: DataFrame, weather: DataFrame, documents: DataFrame) -> DataFrame:
    """Core features of every snapshot that has none stored, equal to those of a full run."""
    missing = without_features(snapshots, documents)
    return fill_feature_gaps(unfilled_core_features(snapshots, weather, only=missing), weather_medians(snapshots, weather))


def recent_features(snapshots: DataFrame, weather: DataFrame, documents: DataFrame, as_of: DataFrame) -> DataFrame:
    """Features of the last day's snapshots that have none stored, from one week of history.

    ``snapshots`` are those of the week up to the one ``_end`` in ``as_of``.  Lags
    that reach beyond the week take the mean over all its snapshots, and weather
    over an hour away, or missing, its usual value.
    """
    bikes = snapshots.select(*KEY, *[c for c in snapshots.columns if c == "_chunk"], "bikes_available")
    last_day = attach_scalars(without_features(snapshots, documents), as_of).where("timestamp >= _end - INTERVAL 24 HOURS").drop("_end")
    history = chunked_window(bikes, lambda part, order: windows.lag_columns("bikes_available", (1, 24, 168), part, order, "bikes")
                             | windows.rolling_columns("bikes_available", (3,), ("mean", "std"), part, order, "bikes"), 168, only=last_day)
    history = history.join(last_day, KEY, "left_semi")
    history = attach_scalars(history, snapshots.agg(F.avg("bikes_available").alias("_mean")))
    lags = {c: F.coalesce(F.col(c).cast("double"), "_mean") for c in history.columns if "_lag_" in c}
    rows = history.withColumns(lags | {"bikes_rolling_std_3h": F.coalesce("bikes_rolling_std_3h", F.lit(0.0))})
    rows = commute_flags(calendar_parts(rows), weekdays_only=True)
    rows = join_weather_nearest(rows, weather, (*WEATHER_FEATURES, "weather_condition"), max_minutes=60)
    return rows.withColumns({c: F.coalesce(c, F.lit(usual)) for c, usual in USUAL_WEATHER.items()}).select(*KEY, *UPDATE_COLUMNS)


def store_coverage(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per feature version and date, stored feature rows against snapshots; repeated rows count once.

    Every version has a row for every date on which there is a snapshot or a
    document of any version.
    """
    date = F.to_date("timestamp").alias("date")
    polled = snapshots.select(*KEY).distinct()
    stored = documents.select("feature_version", *KEY).distinct().join(polled.withColumn("_polled", F.lit(1)), KEY, "left")
    per_version = stored.groupBy("feature_version", date).agg(
        F.count("*").alias("n_features"), F.count("_polled").alias("_covered"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    days = polled.groupBy(date).agg(F.count("*").alias("n_snapshots")).join(documents.select(date).distinct(), "date", "full")
    versions = documents.agg(F.array_sort(F.collect_set("feature_version")).alias("_versions"))  # a handful of names
    frame = attach_scalars(days, versions).select("date", F.coalesce("n_snapshots", F.lit(0)).alias("n_snapshots"), F.explode("_versions").alias("feature_version"))
    rows = frame.join(per_version, ["feature_version", "date"], "left").na.fill(0, ["n_features", "_covered"])
    missing = F.col("n_snapshots") - F.col("_covered")
    return rows.select("feature_version", "date", "n_snapshots", "n_features", missing.alias("n_missing"),
                       (100 * F.col("_covered") / F.when(F.col("n_snapshots") > 0, F.col("n_snapshots"))).alias("coverage_pct"), "first_time", "last_time")


def store_audit(documents: DataFrame, core: DataFrame, tolerance: float = 0.006) -> DataFrame:
    """Per feature, stored v1.0 values against recomputed ones, which documents round to two decimals.

    Of documents with one station and time the first stored counts.  A value that is
    absent, nested or no number counts as missing.
    """
    names = CORE_COLUMNS[2:]
    stored = first_ingested(documents.where(F.col("feature_version") == FEATURE_VERSION), KEY, ["created_at", "feature_id"])
    leaves = flatten_feature_documents(stored.select(*KEY, "feature_json"), separator="\0")  # no name of a nested value is a feature's
    values = feature_columns(leaves, KEY, names).withColumnsRenamed({c: f"stored_{c}" for c in names})
    matched = core.join(stored.select(*KEY), KEY).join(values, KEY, "left")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.col(f"stored_{c}").alias("stored")) for c in names])
    gap = F.col("stored") - F.col("value")
    return matched.select(F.explode(pairs).alias("f")).select("f.*").groupBy("feature").agg(
        F.count("stored").alias("n_compared"), F.count_if(F.col("stored").isNull()).alias("n_missing"),
        F.count_if(F.abs(gap) > tolerance).alias("n_different"), F.avg(gap).alias("mean_difference"))
