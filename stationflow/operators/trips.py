"""Station flows from trip records: counts, reconstructed stock, daily balance.

Each trip is turned into two signed events (a departure at its start station
and an arrival at its end station) and one aggregate counts both.  The
aggregation is partial on the map side, so a hub station that starts a large
share of all trips is summed within each task before the shuffle and never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import hour_start


def _valid(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def station_events(trips: DataFrame, arrival_time: str = "started_at",
                   bucket=hour_start, bucket_name: str = "hour") -> DataFrame:
    """Two rows per trip: ``(station_id, bucket, departures, arrivals)`` with 1/0 counts.

    Arrivals are placed by ``arrival_time`` (by default when the trip started).
    """
    starts = trips.where(_valid("start_station_id")).select(
        F.col("start_station_id").alias("station_id"),
        bucket(F.col("started_at")).alias(bucket_name),
        F.lit(1).alias("departures"), F.lit(0).alias("arrivals"))
    ends = trips.where(_valid("end_station_id")).select(
        F.col("end_station_id").alias("station_id"),
        bucket(F.col(arrival_time)).alias(bucket_name),
        F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))
    return starts.unionByName(ends)


def hourly_trip_counts(rides: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour the trip started; missing side 0."""
    return (station_events(rides).groupBy("station_id", "hour")
            .agg(F.sum("departures").cast("bigint").alias("departures"),
                 F.sum("arrivals").cast("bigint").alias("arrivals")))


def reconstruct_availability(counts: DataFrame, base: int = 20, capacity: int = 30) -> DataFrame:
    """Stock per station-hour from a fixed base: ``clip(base - out + in, 0, capacity)``.

    Every hour restarts from ``base``; hours without trips have no row.
    """
    bikes = F.least(F.lit(capacity),
                    F.greatest(F.lit(0), F.lit(base) - F.col("departures") + F.col("arrivals")))
    return counts.select(
        "station_id", F.col("hour").alias("timestamp"), "departures", "arrivals",
        bikes.cast("int").alias("bikes_available"),
        (F.lit(capacity) - bikes).cast("int").alias("docks_available"))


def station_flow_balance(rides: DataFrame) -> DataFrame:
    """Daily departures (by start date), arrivals (by end date) and net flow per station."""
    events = station_events(rides, arrival_time="ended_at", bucket=F.to_date, bucket_name="date")
    return (events.groupBy("station_id", "date")
            .agg(F.sum("departures").cast("bigint").alias("departures"),
                 F.sum("arrivals").cast("bigint").alias("arrivals"))
            .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def station_pair_flows(rides: DataFrame) -> DataFrame:
    """Trips, trips net of the opposite direction and median riding minutes for every ordered pair of stations.

    Both directions of a pair meet by the pair's unordered name, after counting, so
    trips are never joined with trips.  Rides that end before they start count as
    trips but have no riding time.
    """
    start, end = F.col("start_station_id"), F.col("end_station_id")
    micros = F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    minutes = F.when(micros >= 0, micros / 60_000_000)
    pairs = rides.where(_valid("start_station_id") & _valid("end_station_id")).groupBy("start_station_id", "end_station_id").agg(
        F.count("*").alias("n_trips"), F.median(minutes).alias("median_minutes"))
    both_ways = F.sum("n_trips").over(Window.partitionBy(F.least(start, end), F.greatest(start, end)))
    net = F.when(start == end, 0).otherwise(2 * F.col("n_trips") - both_ways)
    return pairs.select("start_station_id", "end_station_id", "n_trips", net.cast("bigint").alias("net_trips"), "median_minutes")


def distinct_trip_stations(rides: DataFrame) -> DataFrame:
    """Each station id seen in trips once, with the name it first appears under.

    Order of preference: start side before end side, then the earliest
    start time, then the smallest name; a missing time or name comes last.
    """
    def side(idc, namec, rank):
        return rides.where(_valid(idc)).select(
            F.col(idc).alias("station_id"), F.col(namec).alias("station_name"),
            F.lit(rank).alias("_side"), F.col("started_at").alias("_t"))

    pairs = side("start_station_id", "start_station_name", 0).unionByName(
        side("end_station_id", "end_station_name", 1))
    order = F.struct("_side", F.col("_t").isNull(), "_t", F.col("station_name").isNull(),
                     "station_name")
    return pairs.groupBy("station_id").agg(F.min_by("station_name", order).alias("station_name"))


PLACEHOLDER_CAPACITY = 30


def register_missing_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Placeholder directory rows for ids seen in trips but absent from the directory.

    Ids are compared as exact text, so ``1043.1`` and ``1043.10`` differ.
    """
    ids = (rides.where(_valid("start_station_id")).select(F.col("start_station_id").alias("station_id"))
           .unionByName(rides.where(_valid("end_station_id"))
                        .select(F.col("end_station_id").alias("station_id")))
           .distinct())
    missing = ids.join(stations.select("station_id"), "station_id", "left_anti")
    return missing.select(
        "station_id",
        F.concat(F.lit("Historical Station "), F.col("station_id")).alias("name"),
        F.lit(0).cast("decimal(10,8)").alias("latitude"),
        F.lit(0).cast("decimal(11,8)").alias("longitude"),
        F.lit(PLACEHOLDER_CAPACITY).cast("int").alias("capacity"),
        F.lit(False).alias("is_active"))
