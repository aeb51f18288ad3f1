"""The fleet's current state: latest snapshot per station and what follows from it.

The latest snapshot is a top-1 per station (``row_number() == 1``), which
Spark evaluates with a partial group limit before the shuffle.  Joins to the
station directory are plain equi-joins: Spark broadcasts the directory only
when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.aggregates import correlation_strength, pearson
from stationflow.operators.windows import latest_per_key


def latest_snapshots(snapshots: DataFrame, station_id: str | None = None) -> DataFrame:
    """Newest deduplicated snapshot of every station, or of one station."""
    if station_id is not None:
        snapshots = snapshots.where(F.col("station_id") == F.lit(station_id))
    return latest_per_key(snapshots, "station_id", ("timestamp",))


def newest_snapshots(status: DataFrame, station_id: str | None = None) -> DataFrame:
    """Newest first-ingested snapshot per station, straight from the stored rows.

    Equal to deduplicating all history and taking each station's newest row,
    without shuffling the history: each station's newest time comes from an
    aggregate combined on the map side, the rows at that time are picked with
    a semi-join against that one-row-per-station table (broadcast when its
    measured size allows), and only those few rows are deduplicated.
    """
    if station_id is not None:
        status = status.where(F.col("station_id") == F.lit(station_id))
    newest = status.groupBy("station_id").agg(F.max("timestamp").alias("timestamp"))
    rows = status.join(newest, ["station_id", "timestamp"], "left_semi")
    w = Window.partitionBy("station_id", "timestamp").orderBy("created_at", "status_id")
    return rows.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def active_stations(stations: DataFrame) -> DataFrame:
    return stations.where(is_true("is_active"))


def select_stations(stations: DataFrame, station_id: str | None = None) -> DataFrame:
    """Active stations, or the one station with the given id (active or not)."""
    if station_id is None:
        return active_stations(stations)
    return stations.where(F.col("station_id") == F.lit(station_id))


def is_true(c: str):
    """True only for a stored true; NULL counts as not true."""
    return F.coalesce(F.col(c), F.lit(False))


def occupancy(bikes, capacity):
    """100 * bikes / capacity, NULL at zero capacity."""
    return F.try_divide(100.0 * F.col(bikes).cast("double"), F.col(capacity).cast("double"))


def latest_station_status(snapshots: DataFrame, stations: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Newest snapshot of every active station with directory attributes and occupancy.

    ``latest`` may carry the newest snapshots already (see :func:`newest_snapshots`).
    """
    latest = latest if latest is not None else latest_snapshots(snapshots)
    directory = active_stations(stations).select(
        "station_id", "name", "latitude", "longitude", "capacity")
    return latest.join(directory, "station_id", "inner").select(
        "station_id", "name", "latitude", "longitude", "capacity",
        "bikes_available", "docks_available", "bikes_disabled", "docks_disabled", "timestamp",
        occupancy("bikes_available", "capacity").alias("occupancy_percentage"))


def station_utilization(snapshots: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Operating stations' current snapshot with total capacity and utilization.

    Operating means installed, renting and returning (NULL is not true) with
    ``bikes + docks > 0``.
    """
    latest = latest if latest is not None else latest_snapshots(snapshots)
    total = F.col("bikes_available") + F.col("docks_available")
    operating = (is_true("is_installed") & is_true("is_renting") & is_true("is_returning")
                 & (total > 0))
    return latest.where(operating).select(
        "station_id", "timestamp", "bikes_available", "docks_available",
        total.alias("total_capacity"),
        (100.0 * F.col("bikes_available") / total).alias("utilization"),
        F.when(F.col("bikes_available") > 0, 100.0).otherwise(0.0).alias("availability_rate"))


def availability_category(utilization: DataFrame) -> DataFrame:
    """First match of Empty, Full, High Demand (>75), Low Demand (<25), Balanced."""
    u = F.col("utilization")
    return utilization.withColumn(
        "category",
        F.when(F.col("bikes_available") == 0, "Empty")
        .when(F.col("docks_available") == 0, "Full")
        .when(u > 75, "High Demand")
        .when(u < 25, "Low Demand")
        .otherwise("Balanced"))


def category_breakdown(categorized: DataFrame) -> DataFrame:
    """Stations and their share per category, largest first."""
    counts = categorized.groupBy("category").agg(F.count(F.lit(1)).alias("station_count"))
    total = F.sum("station_count").over(Window.partitionBy())  # at most five rows
    return counts.select("category", "station_count",
                         (100.0 * F.col("station_count") / total).alias("percentage"))


def top_stations(utilization: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Four top-k rankings; ties break by station id.

    The rankings are unioned and cut with one ``row_number() <= k`` per
    ranking, which Spark evaluates as a partial top-k before the shuffle.
    """
    joined = utilization.join(stations.select("station_id", "capacity"), "station_id", "inner")
    views = [
        ("utilization_high", F.col("utilization"), True),
        ("utilization_low", F.col("utilization"), False),
        ("capacity_high", F.col("capacity").cast("double"), True),
        ("bikes_high", F.col("bikes_available").cast("double"), True),
    ]
    parts = [joined.select(F.lit(name).alias("ranking"), "station_id",
                           expr.alias("value"), F.lit(desc).alias("_desc"))
             for name, expr, desc in views]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    order = F.when(F.col("_desc"), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("ranking").orderBy(order, F.col("station_id"))
    return (union.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("ranking", "rank", "station_id", "value"))


def system_summary(snapshots: DataFrame, stations: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """One-row overview of the fleet's current state."""
    latest = latest if latest is not None else latest_snapshots(snapshots)
    latest = latest.join(
        stations.select("station_id", "capacity", "latitude", "longitude"), "station_id", "inner")
    bikes = F.sum(F.col("bikes_available").cast("bigint"))
    docks = F.sum(F.col("docks_available").cast("bigint"))
    return latest.agg(
        F.count(F.lit(1)).alias("station_count"),
        F.sum(F.col("capacity").cast("bigint")).alias("total_capacity"),
        bikes.alias("total_bikes"),
        docks.alias("total_docks"),
        F.try_divide(bikes.cast("double"), (bikes + docks).cast("double")).alias("system_utilization"),
        F.avg(F.col("bikes_available").cast("double")).alias("mean_bikes"),
        F.avg(F.col("docks_available").cast("double")).alias("mean_docks"),
        F.percentile(F.col("capacity").cast("double"), F.lit(0.5)).alias("median_capacity"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )


def capacity_correlation(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Pearson r of directory capacity and current utilization, with a strength label."""
    pairs = utilization.join(stations.select("station_id", "capacity"), "station_id", "inner")
    r = pearson(F.col("capacity").cast("double"), F.col("utilization"))
    one = pairs.agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    return one.select("n", "r", correlation_strength(F.col("r")).alias("strength"))


def snapshot_anomalies(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Anomaly counts over every stored row at its station's newest timestamp.

    Repeated rows are kept, so a station stored twice at its newest poll
    counts as a duplicate.  The capacity check compares the counts with the
    directory capacity.
    """
    # Per-station newest times come from a map-side-combined aggregate; the
    # rows at those times are found with an equi-join on (station, time),
    # so no step gathers one station's whole history in a task.
    newest = status.groupBy("station_id").agg(F.max("timestamp").alias("timestamp"))
    latest = (status.join(newest, ["station_id", "timestamp"], "left_semi")
              .join(stations.select("station_id", "capacity"), "station_id", "left"))
    missing = sum((F.col(c).isNull().cast("int") for c in status.columns), F.lit(0))
    one = latest.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("station_id")).alias("duplicate_stations"),
        F.count_if(F.col("capacity") == 0).alias("zero_capacity"),
        F.count_if(F.col("bikes_available") < 0).alias("negative_bikes"),
        F.count_if(F.col("docks_available") < 0).alias("negative_docks"),
        F.count_if(F.col("capacity").isNotNull()
                   & ((F.col("bikes_available") + F.col("docks_available")) != F.col("capacity"))
                   ).alias("capacity_mismatches"),
        F.sum(missing).cast("bigint").alias("missing_values"),
    )
    return one.withColumn(
        "quality", F.when((F.col("missing_values") == 0) & (F.col("duplicate_stations") == 0),
                          "EXCELLENT").otherwise("GOOD"))
