"""Parsers for landed feed payloads: station information and status, weather.

Each landed file is one row holding the payload as nested structs and
arrays.  Parsing is a projection plus ``explode`` of the payload's list, so
it runs where the file was read, with no shuffle.  The declared schemas let
file streams read the same payloads incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.weather import decode_weather_code

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

STATION_INFO_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(T.StructType([
        T.StructField("station_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.IntegerType())])))])),
])

STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("num_bikes_available", T.IntegerType()),
        T.StructField("num_docks_available", T.IntegerType()),
        T.StructField("num_bikes_disabled", T.IntegerType()),
        T.StructField("num_docks_disabled", T.IntegerType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("last_reported", T.LongType())])))])),
])

WEATHER_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("dt", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("coord", T.StructType([T.StructField("lat", T.DoubleType()),
                                         T.StructField("lon", T.DoubleType())])),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()), T.StructField("pressure", T.IntegerType())])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", T.StringType()), T.StructField("description", T.StringType())]))),
])


def epoch_seconds(c) -> Column:
    """Epoch seconds as a naive UTC timestamp, independent of the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("SECOND", col, F.expr(EPOCH))


def truncate_to_second(c) -> Column:
    return F.date_trunc("second", F.col(c)).cast("timestamp_ntz")


def parse_station_information(feed: DataFrame) -> DataFrame:
    """One row per listed station, with the payload's file name and ``last_updated``."""
    rows = feed.select("file_name", "last_updated",
                       F.explode("data.stations").alias("s"))
    return rows.select(
        "file_name", "last_updated", F.col("s.station_id").alias("station_id"),
        F.col("s.name").alias("name"), F.col("s.lat").alias("latitude"),
        F.col("s.lon").alias("longitude"), F.col("s.capacity").alias("capacity"),
        F.lit(True).alias("is_active"))


def feed_flag(c: Column) -> Column:
    """Feed flags arrive as ``1``/``0``/``true``/``false`` text; NULL means true."""
    low = F.lower(c)
    return (F.when(c.isNull(), F.lit(True)).when(low.isin("1", "true"), F.lit(True))
            .when(low.isin("0", "false"), F.lit(False)))


def parse_station_status(feed: DataFrame, with_position: bool = False) -> DataFrame:
    """One status row per listed station, with the feed's defaults applied.

    The time is the payload's ``last_updated`` (or its landing time truncated
    to the second), not the element's ``last_reported``.  Missing disabled
    counts are 0 and missing flags true.
    """
    cols = ["file_name", F.posexplode("data.stations").alias("position", "s")]
    if with_position:
        cols.insert(1, "landed_at")
    rows = feed.select(
        *cols,
        F.coalesce(epoch_seconds("last_updated"), truncate_to_second("landed_at")).alias("timestamp"))
    out = [
        "file_name", F.col("s.station_id").alias("station_id"), "timestamp",
        F.col("s.num_bikes_available").alias("bikes_available"),
        F.col("s.num_docks_available").alias("docks_available"),
        F.coalesce(F.col("s.num_bikes_disabled"), F.lit(0)).alias("bikes_disabled"),
        F.coalesce(F.col("s.num_docks_disabled"), F.lit(0)).alias("docks_disabled"),
        feed_flag(F.col("s.is_installed")).alias("is_installed"),
        feed_flag(F.col("s.is_renting")).alias("is_renting"),
        feed_flag(F.col("s.is_returning")).alias("is_returning"),
    ]
    if with_position:
        out += ["landed_at", "position"]
    return rows.select(*out)


DEFAULT_LOCATION = "NYC"


def parse_current_weather(feed: DataFrame, location: str | None = None, keep=()) -> DataFrame:
    """One weather row per observation payload, with the collector's defaults.

    Missing measures become 0, a missing condition ``Unknown`` and a missing
    description the empty string; visibility and coordinates stay NULL.
    """
    first = F.try_element_at(F.col("weather"), F.lit(1))
    loc = F.lit(location) if location is not None else F.coalesce(F.col("name"), F.lit(DEFAULT_LOCATION))
    return feed.select(
        "file_name", *keep,
        epoch_seconds("dt").alias("timestamp"),
        loc.alias("location_id"),
        F.col("coord.lat").alias("latitude"), F.col("coord.lon").alias("longitude"),
        F.coalesce(F.col("main.temp"), F.lit(0.0)).alias("temperature"),
        F.coalesce(F.col("main.feels_like"), F.lit(0.0)).alias("feels_like"),
        F.coalesce(F.col("main.humidity"), F.lit(0)).alias("humidity"),
        F.coalesce(F.col("wind.speed"), F.lit(0.0)).alias("wind_speed"),
        F.coalesce(F.col("rain.`1h`"), F.lit(0.0)).alias("precipitation"),
        F.coalesce(first["main"], F.lit("Unknown")).alias("weather_condition"),
        F.coalesce(first["description"], F.lit("")).alias("weather_description"),
        F.coalesce(F.col("main.pressure"), F.lit(0)).alias("pressure"),
        F.col("visibility").alias("visibility"))


def weather_payload_is_valid() -> Column:
    """A weather payload needs ``dt``, ``wind``, a non-empty ``weather`` and main temp/humidity/pressure."""
    return (F.col("dt").isNotNull() & F.col("wind").isNotNull()
            & F.coalesce(F.size("weather") > 0, F.lit(False))
            & F.col("main.temp").isNotNull() & F.col("main.humidity").isNotNull()
            & F.col("main.pressure").isNotNull())


def parse_area_weather(area: DataFrame) -> DataFrame:
    """Area responses wrap observations for many locations in a ``list`` array.

    Each listed observation that passes the payload check becomes one weather
    row, located by its own ``name``; failing observations are skipped.  The
    result keeps the response's ``file_name`` and the observation's
    ``position`` in the list.
    """
    obs = area.select("file_name", F.posexplode("list").alias("position", "o")).select(
        "file_name", "position", "o.*")
    valid = obs.where(weather_payload_is_valid())
    return parse_current_weather(valid, keep=["position"])


ARCHIVE_LISTS = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m",
                 "weather_code"]
KMH_PER_MS = 3.6
# Factors that turn a wind speed in the given unit into m/s.
WIND_TO_MS = {"km/h": 1 / KMH_PER_MS, "m/s": 1.0, "mph": 0.44704, "kn": 0.514444}


def parse_weather_archive(archive: DataFrame, wind_unit: str = "km/h", zone: str | None = None) -> DataFrame:
    """Zip the parallel hourly lists by position into one row per response and hour.

    A shorter or missing list gives NULL at its missing positions; wind is converted to
    m/s from ``wind_unit`` and the weather code is decoded.  Times are read as
    UTC, or as wall-clock time in ``zone`` and converted to UTC;
    ``zone="response"`` uses each response's own ``timezone`` column.
    """
    h = "hourly"
    kinds = archive.schema[h].dataType
    zipped = F.arrays_zip(*[F.coalesce(F.col(f"{h}.{c}"), F.array().cast(kinds[c].dataType)).alias(c)
                            for c in ["time"] + ARCHIVE_LISTS])
    rows = archive.select("response_id", "timezone", F.posexplode(zipped).alias("position", "z"))
    local = F.to_timestamp_ntz(F.col("z.time"), F.lit("yyyy-MM-dd'T'HH:mm"))
    if zone is not None:
        tz = F.col("timezone") if zone == "response" else F.lit(zone)
        local = F.to_utc_timestamp(local.cast("timestamp"), tz).cast("timestamp_ntz")
    return rows.select(
        "response_id", F.col("position").cast("int").alias("position"),
        local.alias("timestamp"),
        F.col("z.temperature_2m").alias("temperature"),
        F.col("z.relative_humidity_2m").alias("humidity"),
        F.col("z.precipitation").alias("precipitation"),
        (F.col("z.wind_speed_10m") * WIND_TO_MS[wind_unit]).alias("wind_speed"),
        F.col("z.weather_code").alias("weather_code"),
        decode_weather_code(F.col("z.weather_code")).alias("weather_condition"))


def archive_length_mismatches(archive: DataFrame) -> DataFrame:
    """Responses whose hourly lists do not all have the same length."""
    sizes = [F.coalesce(F.size(F.col(f"hourly.{c}")), F.lit(-1)).alias(c)
             for c in ["time"] + ARCHIVE_LISTS]
    s = archive.select("response_id", *sizes)
    cols = ["time"] + ARCHIVE_LISTS
    return s.where(F.greatest(*[F.col(c) for c in cols]) != F.least(*[F.col(c) for c in cols]))
