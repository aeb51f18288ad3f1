"""Incremental status processing with Structured Streaming.

Landed status rows arrive as files; a file stream turns each trigger into a
micro-batch, and ``foreachBatch`` folds the batch into stored tables:

1. **Snapshots.**  The batch is reduced to first-ingested rows per
   ``(station_id, timestamp)`` and anti-joined with the snapshots stored by
   earlier batches, so a key counts once however late or often it arrives.
2. **Hourly statistics** are kept as counts and sums: each batch writes those
   of its new snapshots, and all batches' sums are added up when the table is
   read.  No stored snapshot is read again.
3. **The newest snapshot** of each touched station is written to a change log.
4. **Lag and rolling features** need a station's last 24 snapshots, which every
   batch hands on to the next as a small table.  Only where a snapshot arrives
   after a later one are stored snapshots read: the features of all rows after
   it change, and are written again.

State lives in the stored tables, not in executor memory, so it survives
lost executors and restarts, and it is not bounded by a watermark: a
snapshot ingested days after its poll still updates its hour.  Every write of
batch ``b`` goes to ``batch=b`` with overwrite and reads only earlier
batches, so a batch replayed after a failure rewrites the same rows
(exactly-once results on top of the at-least-once ``foreachBatch``).
The stored snapshots are partitioned by date, so the per-batch joins read
only the dates a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.calendar import hour_start
from stationflow.operators import series
from stationflow.operators.scoring import newest_rows
from stationflow.plans.features import history_feature_columns
from stationflow.sources import store
from stationflow.sources.tables import STATUS_COLUMNS, first_ingested

STATUS_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()), T.StructField("station_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("bikes_available", T.IntegerType()), T.StructField("docks_available", T.IntegerType()),
    T.StructField("bikes_disabled", T.IntegerType()), T.StructField("docks_disabled", T.IntegerType()),
    T.StructField("is_installed", T.BooleanType()), T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()), T.StructField("created_at", T.TimestampNTZType()),
])

SNAPSHOT_STORE_SCHEMA = T.StructType(
    [STATUS_SCHEMA[c] for c in STATUS_COLUMNS]
    + [T.StructField("batch", T.StringType()), T.StructField("date", T.DateType())])

STREAM_FEATURES = ["bikes_lag_1h", "bikes_lag_6h", "bikes_lag_24h", "docks_lag_1h", "docks_lag_6h",
                   "docks_lag_24h", "bikes_rolling_mean_3h", "bikes_rolling_std_3h",
                   "bikes_rolling_mean_6h", "bikes_rolling_std_6h"]
FEATURE_LOOKBACK_ROWS = 24
COUNTS = "station_id string, timestamp timestamp_ntz, bikes_available int, docks_available int"


def read_status_stream(spark: SparkSession, landing_path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Landed status files as a stream, oldest file first, with the declared schema.

    With ``files_per_trigger`` None, all files landed so far are one micro-batch.
    """
    reader = spark.readStream.schema(STATUS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_path)


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _earlier(df: DataFrame | None, key: str) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch") < F.lit(key))


class StatusTables:
    """Stored state of the status stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str, schema=None) -> DataFrame | None:
        return store.read_store(self.spark, f"{self.path}/{name}", schema)

    # ------------------------------------------------------------ batch step

    def absorb(self, batch: DataFrame, batch_id: int, outputs=("hourly", "latest", "features")) -> None:
        key = _batch_key(batch_id)
        fresh = first_ingested(batch).select(*STATUS_COLUMNS).withColumn("date", F.to_date("timestamp"))
        stored = _earlier(self.table("snapshots", SNAPSHOT_STORE_SCHEMA), key)
        if stored is not None:
            dates = fresh.select("date").distinct()
            known = stored.join(dates, "date", "left_semi").select("station_id", "timestamp", "date")
            fresh = fresh.join(known, ["station_id", "timestamp", "date"], "left_anti")
        store.append_batch(fresh, f"{self.path}/snapshots", key, partition_by=["date"])
        new = store.read_batch(self.spark, f"{self.path}/snapshots", key, fresh.schema)
        if "hourly" in outputs:
            self._hourly(new, key)
        if "latest" in outputs:
            self._latest(new, key)
        if "features" in outputs:
            self._features(new, batch_id)

    def _hourly(self, new: DataFrame, key: str) -> None:
        bikes = F.col("bikes_available").cast("bigint")
        sums = new.groupBy("station_id", hour_start("timestamp").alias("hour")).agg(
            F.count("*").alias("n"), F.sum(bikes).alias("total"), F.sum(bikes * bikes).alias("squares"),
            F.min("bikes_available").alias("lowest"), F.max("bikes_available").alias("highest"))
        store.append_batch(sums, f"{self.path}/hourly_sums", key)

    def _latest(self, new: DataFrame, key: str) -> None:
        w = Window.partitionBy("station_id").orderBy(F.col("timestamp").desc())
        candidates = new.select(*STATUS_COLUMNS)
        current = _earlier(self.table("latest"), key)
        if current is not None:
            current = self._compact(current, ["station_id"]).select(*STATUS_COLUMNS)
            candidates = candidates.unionByName(
                current.join(new.select("station_id").distinct(), "station_id", "left_semi"))
        newest = candidates.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
        store.append_batch(newest, f"{self.path}/latest", key)

    def _features(self, new: DataFrame, batch_id: int) -> None:
        """Features of the new rows, and of all rows after a late one."""
        key, tails = _batch_key(batch_id), f"{self.path}/newest_rows"
        new = new.select("station_id", "timestamp", "bikes_available", "docks_available")
        known = store.read_batch(self.spark, tails, _batch_key(batch_id - 1), COUNTS)
        since = new.groupBy("station_id").agg(F.min("timestamp").alias("_from"))
        rows = known.unionByName(new).join(since, "station_id")
        late = since.join(known.groupBy("station_id").agg(F.max("timestamp").alias("_last")), "station_id").where("_from < _last").drop("_last")
        if not late.isEmpty():
            stored = self.table("snapshots", SNAPSHOT_STORE_SCHEMA).where(F.col("batch") <= F.lit(key))
            past = stored.select(*new.columns).join(late, "station_id")
            rows = (rows.join(late, "station_id", "left_anti").unionByName(past.where("timestamp >= _from"))
                    .unionByName(newest_rows(past.where("timestamp < _from"))))
        feats = series.chunked_window(rows, lambda p, o: history_feature_columns(True, p, o), FEATURE_LOOKBACK_ROWS)
        changed = feats.where("timestamp >= _from").select(
            "station_id", "timestamp",
            *[F.col(c).cast("int").alias(c) if "lag" in c else F.col(c) for c in STREAM_FEATURES])
        store.append_batch(changed, f"{self.path}/features", key)
        store.append_batch(newest_rows(known.unionByName(new)), tails, key)

    # ------------------------------------------------------------ current views

    @staticmethod
    def _compact(log: DataFrame, keys) -> DataFrame:
        """The newest version of each key in a change log."""
        w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
        return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")

    def current(self, name: str, keys) -> DataFrame:
        log = self.table(name)
        if log is None:
            raise ValueError(f"no batches have been written to {name}")
        return self._compact(log, keys)


def run_status_stream(spark: SparkSession, landing_path: str, state_path: str, checkpoint: str,
                      outputs=("hourly", "latest", "features"), files_per_trigger: int | None = 1) -> StatusTables:
    """Process every landed status file not processed yet, then stop.

    The checkpoint records committed batches, so calling this again after
    new files land (or after a crash) resumes where the last run stopped.
    """
    tables = StatusTables(spark, state_path)

    def step(batch: DataFrame, batch_id: int) -> None:
        tables.absorb(batch, batch_id, outputs)

    query = (read_status_stream(spark, landing_path, files_per_trigger).writeStream
             .foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def stream_hourly_demand(tables: StatusTables) -> DataFrame:
    """Current hourly statistics per station and hour, from the sums of all batches."""
    n, total, squares = F.sum("n"), F.sum("total"), F.sum("squares")
    spread = F.when(n > 1, F.sqrt((n * squares - total * total) / (n * (n - 1))))
    return tables.table("hourly_sums").groupBy("station_id", "hour").agg(
        (total / n).alias("avg_bikes_available"), F.min("lowest").alias("min_bikes_available"), F.max("highest").alias("max_bikes_available"),
        spread.alias("stddev_bikes_available"), n.alias("num_observations"))


def stream_latest_status(tables: StatusTables, stations: DataFrame) -> DataFrame:
    """Newest snapshot of every active station with occupancy, from the stream's state."""
    from stationflow.operators.fleet import active_stations, occupancy
    latest = tables.current("latest", ["station_id"])
    directory = active_stations(stations).select("station_id", "name", "latitude", "longitude", "capacity")
    return latest.join(directory, "station_id", "inner").select(
        "station_id", "name", "latitude", "longitude", "capacity", "bikes_available", "docks_available",
        "bikes_disabled", "docks_disabled", "timestamp",
        occupancy("bikes_available", "capacity").alias("occupancy_percentage"))


def stream_feature_refresh(tables: StatusTables) -> DataFrame:
    """Current lag and rolling features per snapshot."""
    return tables.current("features", ["station_id", "timestamp"]).select(
        "station_id", "timestamp", *STREAM_FEATURES)
