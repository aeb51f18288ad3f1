"""Joins of status snapshots to the station directory and to city weather.

Weather is one city-wide series (about two observations an hour) whose size
depends on the time span, not on the fleet.  The joins below reduce it to a
few rows per hour and equi-join on an hour key, so Spark can broadcast the
weather side when its measured size allows and never needs a cartesian or
nested-loop join against the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stationflow.functions.calendar import hour_start
from stationflow.functions.scalars import attach_scalars

WEATHER_MEASURES = ("temperature", "humidity", "wind_speed", "precipitation")
HOUR_MICROS = 3_600_000_000


def join_station_metadata(snapshots: DataFrame, stations: DataFrame, how: str = "left",
                          columns=("name", "latitude", "longitude", "capacity", "is_active")) -> DataFrame:
    """Attach directory attributes on exact ``station_id``; ``how='inner'`` drops unknown ids."""
    return snapshots.join(stations.select("station_id", *columns), "station_id", how)


def first_weather_per_hour(weather: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Each hour's earliest observation (smallest timestamp, created_at, weather_id).

    Taking one observation per hour keeps the join from duplicating snapshots
    when weather arrives twice an hour.
    """
    order = F.struct("timestamp", "created_at", "weather_id")
    values = F.struct(*[F.col(m).cast("double").alias(m) for m in measures])
    return (weather.groupBy(hour_start("timestamp").alias("_hour"))
            .agg(F.min_by(values, order).alias("_w"))
            .select("_hour", *[F.col(f"_w.{m}").alias(m) for m in measures]))


def join_weather_by_hour(snapshots: DataFrame, weather: DataFrame, measures=WEATHER_MEASURES,
                         ts: str = "timestamp") -> DataFrame:
    """Left-join each snapshot to its hour's first weather observation."""
    hourly = first_weather_per_hour(weather, measures)
    return (snapshots.withColumn("_hour", hour_start(ts))
            .join(hourly, "_hour", "left").drop("_hour"))


def _micros(c) -> F.Column:
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def weather_ownership(weather: DataFrame, columns) -> DataFrame:
    """Weather reduced to one row per timestamp, each owning the times nearest to it.

    Observation ``i`` owns the times ``t`` with ``prev + cur < 2t <= cur + next``
    (doubled microseconds, so no rounding): the nearest observation wins and
    the earlier one wins a tie.  The first and last own the open ends.  Each
    row is expanded to the hour buckets its interval touches.

    The ordering window runs over the weather series alone; the series is a
    single city-wide feed whose length grows with time, not with the fleet.
    """
    one_per_ts = (weather.groupBy("timestamp")
                  .agg(F.min_by(F.struct(*[F.col(c) for c in columns]),
                                F.struct("created_at", "weather_id")).alias("_w"))
                  .select("timestamp", *[F.col(f"_w.{c}").alias(c) for c in columns]))
    w = Window.orderBy("timestamp")
    us = _micros("timestamp")
    with_bounds = one_per_ts.select(
        "*", us.alias("_us"),
        (F.lag(us).over(w) + us).alias("_lo2"),
        (F.lead(us).over(w) + us).alias("_hi2"))
    ends = with_bounds.agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    first_b = F.floor(F.col("_first") / HOUR_MICROS)
    last_b = F.floor(F.col("_last") / HOUR_MICROS)
    lo_b = F.coalesce(F.floor(F.col("_lo2") / (2 * HOUR_MICROS)), first_b)
    hi_b = F.coalesce(F.floor(F.col("_hi2") / (2 * HOUR_MICROS)), last_b)
    return (attach_scalars(with_bounds, ends)
            .withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b)))
            .drop("_first", "_last"))


def join_weather_nearest(snapshots: DataFrame, weather: DataFrame, measures=WEATHER_MEASURES,
                         ts: str = "timestamp", max_minutes: int | None = None) -> DataFrame:
    """As-of join to the observation nearest in time, either direction.

    Equal distance picks the earlier observation.  With no weather, or none
    within ``max_minutes`` (default: any distance), the weather columns are
    NULL.  Adds ``weather_timestamp`` and ``measures``, numbers as doubles.
    """
    numeric = {f.name for f in weather.schema if isinstance(f.dataType, NumericType)}
    owned = weather_ownership(weather, list(measures)).select(
        F.col("timestamp").alias("weather_timestamp"), "_lo2", "_hi2", "_bucket",
        *[F.col(m).cast("double").alias(m) if m in numeric else F.col(m) for m in measures])
    ends = weather.agg(F.floor(F.min(_micros("timestamp")) / HOUR_MICROS).alias("_fb"),
                       F.floor(F.max(_micros("timestamp")) / HOUR_MICROS).alias("_lb"))
    t2 = 2 * _micros(ts)
    facts = (attach_scalars(snapshots, ends)
             .withColumn("_t2", t2)
             .withColumn("_bucket", F.least(F.greatest(F.floor(F.col("_t2") / (2 * HOUR_MICROS)),
                                                      F.col("_fb")), F.col("_lb")))
             .drop("_fb", "_lb"))
    cond = ((facts["_bucket"] == owned["_bucket"])
            & (owned["_lo2"].isNull() | (facts["_t2"] > owned["_lo2"]))
            & (owned["_hi2"].isNull() | (facts["_t2"] <= owned["_hi2"])))
    if max_minutes is not None:
        cond &= F.abs(facts["_t2"] - 2 * _micros(owned["weather_timestamp"])) <= 2 * max_minutes * 60_000_000
    joined = facts.join(owned, cond, "left")
    keep = [facts[c] for c in snapshots.columns]
    return joined.select(*keep, "weather_timestamp", *measures)
