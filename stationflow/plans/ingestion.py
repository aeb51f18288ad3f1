"""Ingestion and backfill jobs: feeds into stored tables, archives and trips into history.

Every job separates the pure merge (a DataFrame function) from the write:
results are written as a new batch or snapshot in the target folder and read
back, so a rerun never reads a half-written table and replaying the same
input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.scalars import naive_time
from stationflow.operators import aggregates, merges, quality, trips as trip_ops
from stationflow.sources import feeds, store
from stationflow.sources.tables import STATUS_COLUMNS, first_ingested
from stationflow.sources.trips import normalize_trips

# ---------------------------------------------------------------- station feeds

def landed_statuses(status_feed: DataFrame) -> DataFrame:
    """Parsed status elements with their landing order; incomplete elements dropped."""
    rows = feeds.parse_station_status(status_feed, with_position=True)
    return rows.where(F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull()
                      & F.col("docks_available").isNotNull())


def merge_statuses(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Status table after ingest: first write wins per (station_id, timestamp).

    Stored rows come before landed ones (stored by smallest created_at,
    status_id); landed rows by landing time, file name and element position.
    """
    s = stored.select(*STATUS_COLUMNS, F.struct(F.lit(0).alias("src"), F.col("created_at").alias("t"),
                                                F.col("status_id").alias("id"),
                                                F.lit(None).cast("string").alias("f"),
                                                F.lit(None).cast("int").alias("p")).alias("_o"))
    l_ = landed.select(*STATUS_COLUMNS, F.struct(F.lit(1).alias("src"), F.col("landed_at").alias("t"),
                                                 F.lit(None).cast("bigint").alias("id"),
                                                 F.col("file_name").alias("f"),
                                                 F.col("position").cast("int").alias("p")).alias("_o"))
    both = s.unionByName(l_)
    w = Window.partitionBy("station_id", "timestamp").orderBy("_o")
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def ingest_station_feeds(spark: SparkSession, info_feed: DataFrame, status_feed: DataFrame,
                         stations: DataFrame, status_history: DataFrame, out_path: str) -> dict:
    """Batch ingest of landed feeds into the directory, the status history and the audit log.

    Returns DataFrames read back from what was written: ``status`` (the
    status table after ingest, one row per key), ``directory``,
    ``inserted`` (new status rows), ``audit`` and ``quarantine``.
    """
    verdicts = quality.information_payload_verdicts(info_feed).unionByName(
        quality.status_payload_verdicts(status_feed))
    store.append_batch(verdicts.where(~F.col("is_valid")), f"{out_path}/quarantine", "ingest")
    valid_status = status_feed.join(verdicts.where("is_valid").select("file_name"), "file_name", "left_semi")
    valid_info = info_feed.join(verdicts.where("is_valid").select("file_name"), "file_name", "left_semi")

    as_of = info_feed.agg(F.max("landed_at").alias("_as_of"))
    info_rows = (valid_info.select("file_name", "landed_at",
                                   F.posexplode("data.stations").alias("position", "s"))
                 .select("file_name", "landed_at", "position", "s.station_id", "s.name",
                         F.col("s.lat").alias("latitude"), F.col("s.lon").alias("longitude"), "s.capacity"))
    directory = merges.upsert_stations(stations, merges.station_batch(info_rows), as_of)
    store.write_snapshot(spark, directory, f"{out_path}/stations")

    stored = first_ingested(status_history)
    landed = landed_statuses(valid_status)
    merged = merge_statuses(stored, landed)
    inserted = merged.where(F.col("_o.src") == 1).drop("_o")
    new_rows = store.insert_if_absent(spark, inserted, f"{out_path}/status_history", ["station_id", "timestamp"])

    audit = audit_rows(quality.reconcile_ingestion(status_feed, info_feed), "station_status")
    store.append_batch(audit, f"{out_path}/quality_checks", "ingest")
    status = stored.select(*STATUS_COLUMNS).unionByName(new_rows.select(*STATUS_COLUMNS))
    return {"status": status, "directory": store.read_current(spark, f"{out_path}/stations"),
            "inserted": new_rows, "audit": store.read_batch(spark, f"{out_path}/quality_checks", "ingest"),
            "quarantine": store.read_batch(spark, f"{out_path}/quarantine", "ingest")}


def audit_rows(checks: DataFrame, table_name: str) -> DataFrame:
    """Audit-log rows from per-batch checks, expected and actual values as JSON."""
    cols = checks.columns
    expected = F.to_json(F.struct("n_stations")) if "n_stations" in cols else F.lit(None).cast("string")
    actual = F.to_json(F.struct("n_statuses")) if "n_statuses" in cols else F.lit(None).cast("string")
    return checks.select(
        F.concat(F.lit(f"{table_name}:"), F.col("file_name")).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.col("check_time").alias("check_timestamp"), "status",
        expected.alias("expected_value"), actual.alias("actual_value"),
        F.lit(None).cast("string").alias("error_message"))


# ---------------------------------------------------------------- weather feed

def new_weather_observations(weather_feed: DataFrame, stored_weather: DataFrame) -> DataFrame:
    """Parsed observations not stored yet, one per timestamp (first landed wins)."""
    parsed = feeds.parse_current_weather(weather_feed.where(F.col("dt").isNotNull()))
    parsed = parsed.join(weather_feed.select("file_name", "landed_at"), "file_name")
    w = Window.partitionBy("timestamp").orderBy("landed_at", "file_name")
    first = parsed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    known = stored_weather.select("timestamp").distinct()
    return first.join(known, "timestamp", "left_anti").select(
        "timestamp", "location_id", "latitude", "longitude", "temperature", "feels_like", "humidity",
        "wind_speed", "precipitation", "weather_condition", "weather_description", "pressure",
        "visibility")


# ---------------------------------------------------------------- trips and archives

def backfill_trip_history(spark: SparkSession, trips: DataFrame, status_history: DataFrame,
                          stations: DataFrame, out_path: str, base: int = 20,
                          capacity: int = 30) -> DataFrame:
    """Insert trip-reconstructed station-hours where status history has no snapshot.

    Unknown stations are registered as placeholders in the directory.
    Returns the rows inserted.
    """
    rides = normalize_trips(trips)
    counts = trip_ops.hourly_trip_counts(rides)
    rebuilt = trip_ops.reconstruct_availability(counts, base, capacity).select(
        "station_id", "timestamp", "bikes_available", "docks_available")
    fresh = rebuilt.join(status_history.select("station_id", "timestamp"),
                         ["station_id", "timestamp"], "left_anti")
    placeholders = trip_ops.register_missing_stations(rides, stations)
    store.append_batch(placeholders, f"{out_path}/stations")
    return store.insert_if_absent(spark, fresh, f"{out_path}/status_history", ["station_id", "timestamp"])


def backfill_weather_archive(spark: SparkSession, archive: DataFrame, weather: DataFrame,
                             out_path: str) -> DataFrame:
    """Upsert archive measures into stored weather; report responses with uneven lists."""
    store.append_batch(feeds.archive_length_mismatches(archive), f"{out_path}/uneven_responses", "report")
    incoming = merges.archive_weather_rows(feeds.parse_weather_archive(archive))
    merged = merges.upsert_weather(weather, incoming)
    store.write_snapshot(spark, merged, f"{out_path}/weather")
    return store.read_current(spark, f"{out_path}/weather")


# ---------------------------------------------------------------- derived tables

def refresh_daily_stats(spark: SparkSession, status: DataFrame, stats_path: str) -> None:
    """Bring the stored daily statistics up to date with the status rows stored since the last refresh.

    Status ids follow the order of ingestion, and the table remembers the last one
    it has seen.  Only the dates of newer rows, late ones included, are computed
    again and overwritten; files of other dates stay.  The id is written last, so a
    refresh that fails is repeated in full by the next one.
    """
    seen = store.published(spark, f"{stats_path}-seen")
    fresh = status if seen is None else status.where(F.col("status_id") > int(seen))
    span = fresh.agg(F.max("status_id").alias("last_id"), F.to_date(F.min("timestamp")).alias("first_date")).first()
    if span["last_id"] is None:
        return
    dates = fresh.select(F.to_date("timestamp").alias("date")).distinct()
    rows = status.where(F.col("timestamp") >= naive_time(span["first_date"]))
    stats = aggregates.daily_station_stats(first_ingested(rows.withColumn("date", F.to_date("timestamp")).join(dates, "date", "left_semi").drop("date")))
    (stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(stats_path))
    store.publish(spark, f"{stats_path}-seen", str(span["last_id"]))


DAILY_STATS_SCHEMA = ("station_id string, avg_bikes_available double, min_bikes_available int, "
                      "max_bikes_available int, stddev_bikes_available double, num_observations bigint, "
                      "date date")


def read_daily_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """The stored daily statistics (empty before the first refresh)."""
    if store.path_exists(spark, stats_path):
        stats = spark.read.schema(DAILY_STATS_SCHEMA).parquet(stats_path)
    else:
        stats = spark.createDataFrame([], DAILY_STATS_SCHEMA)
    return stats.select("station_id", "date", "avg_bikes_available", "min_bikes_available",
                        "max_bikes_available", "stddev_bikes_available", "num_observations")
