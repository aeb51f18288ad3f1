"""Restartable feed ingestion: landed payload files as streams into the stored tables.

Station-information, station-status and current-weather payloads land as
files, one payload per row with ``file_name`` and ``landed_at``.  Each feed is
a file stream with a declared schema; ``foreachBatch`` validates the batch,
quarantines payloads that fail the payload check, merges the rest into the
stored tables and writes one audit row per payload.

Like the status stream, every write of micro-batch ``b`` goes to its own
``batch=b`` folder (overwritten on replay) and reads only what earlier
batches and the seed tables hold, so a batch replayed after a crash writes
the same rows, and a restart resumes from the checkpoint without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators import merges, quality
from stationflow.plans.ingestion import audit_rows, landed_statuses
from stationflow.sources import feeds, store
from stationflow.sources.tables import STATUS_COLUMNS, first_ingested


WEATHER_COLUMNS = ["timestamp", "location_id", "latitude", "longitude", "temperature", "feels_like",
                   "humidity", "wind_speed", "precipitation", "weather_condition", "weather_description",
                   "pressure", "visibility"]


def _key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _earlier(df: DataFrame | None, key: str) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch") < F.lit(key))


class FeedIngestion:
    """Stored tables of feed ingestion under one folder, seeded with the current tables."""

    def __init__(self, spark: SparkSession, path: str, stations: DataFrame, status_history: DataFrame,
                 weather: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed_stations = stations
        self.seed_history = status_history
        self.seed_weather = weather

    def _store(self, name: str) -> DataFrame | None:
        return store.read_store(self.spark, f"{self.path}/{name}")

    # ------------------------------------------------------------ station information

    def information_batch(self, batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        verdicts = quality.information_payload_verdicts(batch)
        store.append_batch(verdicts.where(~F.col("is_valid")), f"{self.path}/quarantine/information", key)
        valid = batch.join(verdicts.where("is_valid").select("file_name"), "file_name", "left_semi")
        elements = (valid.select("file_name", "landed_at", F.posexplode("data.stations").alias("position", "s"))
                    .select("file_name", "landed_at", "position", "s.station_id", "s.name",
                            F.col("s.lat").alias("latitude"), F.col("s.lon").alias("longitude"), "s.capacity"))
        as_of = batch.agg(F.max("landed_at").alias("_as_of"))
        directory = merges.upsert_stations(self.directory(before=key), merges.station_batch(elements), as_of)
        store.append_batch(directory, f"{self.path}/stations", key)
        store.append_batch(quality.payload_index(batch), f"{self.path}/information_index", key)

    def directory(self, before: str | None = None) -> DataFrame:
        """The station directory after the batches before ``before`` (all batches when None)."""
        log = self._store("stations")
        if log is not None and before is not None:
            log = _earlier(log, before)
        if log is None or log.limit(1).count() == 0:
            return self.seed_stations.select("station_id", "name", "latitude", "longitude", "capacity",
                                             "is_active", "created_at", "updated_at")
        newest = log.agg(F.max("batch").alias("_b"))
        return log.join(F.broadcast(newest), F.col("batch") == F.col("_b"), "left_semi").drop("batch")

    # ------------------------------------------------------------ station status

    def status_batch(self, batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        verdicts = quality.status_payload_verdicts(batch)
        store.append_batch(verdicts.where(~F.col("is_valid")), f"{self.path}/quarantine/status", key)
        valid = batch.join(verdicts.where("is_valid").select("file_name"), "file_name", "left_semi")
        landed = landed_statuses(valid)
        w = Window.partitionBy("station_id", "timestamp").orderBy("landed_at", "file_name", "position")
        first = landed.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*STATUS_COLUMNS)
        # Deduplication keeps the key set, so the stored keys come from the raw
        # history, cut to the batch's time range.  The range is two scalars
        # read from the batch, so it reaches the Parquet scan as literals.
        span = first.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        known = self.seed_history.select("station_id", "timestamp")
        if span["lo"] is not None:
            lo, hi = (F.lit(span[k].isoformat(sep=" ")).cast("timestamp_ntz") for k in ("lo", "hi"))
            known = known.where(F.col("timestamp").between(lo, hi))
        earlier = _earlier(self._store("status_history"), key)
        if earlier is not None:
            known = known.unionByName(earlier.select("station_id", "timestamp"))
        fresh = first.join(known, ["station_id", "timestamp"], "left_anti")
        store.append_batch(fresh, f"{self.path}/status_history", key)
        info = self._store("information_index")
        if info is None:
            info = self.spark.createDataFrame([], "file_name string, landed_at timestamp_ntz, n_elements bigint")
        audit = quality.reconcile_counts(quality.payload_index(batch), info.drop("batch"))
        store.append_batch(audit_rows(audit, "station_status"), f"{self.path}/quality_checks/status", key)

    def status_table(self) -> DataFrame:
        """The status table after everything ingested so far: one row per key."""
        seed = first_ingested(self.seed_history).select(*STATUS_COLUMNS)
        stored = self._store("status_history")
        if stored is None:
            return seed
        return seed.unionByName(stored.select(*STATUS_COLUMNS))

    # ------------------------------------------------------------ weather

    def weather_batch(self, batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        parsed = feeds.parse_current_weather(batch.where(F.col("dt").isNotNull()))
        parsed = parsed.join(batch.select("file_name", "landed_at"), "file_name")
        w = Window.partitionBy("timestamp").orderBy("landed_at", "file_name")
        first = parsed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "landed_at")
        known = (self.seed_weather.select("timestamp") if self.seed_weather is not None
                 else self.spark.createDataFrame([], "timestamp timestamp_ntz"))
        earlier = _earlier(self._store("weather"), key)
        if earlier is not None:
            known = known.unionByName(earlier.select("timestamp"))
        fresh = first.join(known.distinct(), "timestamp", "left_anti")
        store.append_batch(fresh, f"{self.path}/weather", key)
        store.append_batch(audit_rows(quality.validate_weather(batch), "weather_data"),
                           f"{self.path}/quality_checks/weather", key)

    def new_weather(self) -> DataFrame:
        """Observations stored by the weather stream so far."""
        return self._store("weather").select(*WEATHER_COLUMNS)


def _run(spark: SparkSession, source: str, schema, checkpoint: str, step, files_per_trigger: int | None) -> None:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_station_feeds(ingestion: FeedIngestion, info_landing: str, status_landing: str,
                      checkpoint: str, files_per_trigger: int | None = 1) -> FeedIngestion:
    """Ingest every landed information file, then every landed status file not yet processed.

    With ``files_per_trigger`` None, all new files of a feed are one micro-batch.
    """
    _run(ingestion.spark, info_landing, feeds.STATION_INFO_FEED_SCHEMA, f"{checkpoint}/information",
         ingestion.information_batch, files_per_trigger)
    _run(ingestion.spark, status_landing, feeds.STATUS_FEED_SCHEMA, f"{checkpoint}/status",
         ingestion.status_batch, files_per_trigger)
    return ingestion


def run_weather_feed(ingestion: FeedIngestion, weather_landing: str, checkpoint: str,
                     files_per_trigger: int | None = 1) -> FeedIngestion:
    """Ingest every landed weather file not yet processed."""
    _run(ingestion.spark, weather_landing, feeds.WEATHER_FEED_SCHEMA, f"{checkpoint}/weather",
         ingestion.weather_batch, files_per_trigger)
    return ingestion
