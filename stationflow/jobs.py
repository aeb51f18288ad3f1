"""Named jobs: one function per report or pipeline, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the stored tables as ``{name}.parquet``.
Each job reads only the tables it needs and returns a lazy DataFrame; jobs
that store results write under the session's shared checkpoint folder and
return what they wrote, read back.

Defaults that depend on the data (``as_of`` = the newest time in a table)
are computed inside the plan, never collected to the driver first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import calendar, weather as wf
from stationflow.functions.holidays import holiday_features as _holiday_features
from stationflow.functions.scalars import attach_scalars, from_time, naive_time
from stationflow.operators import (aggregates, documents, episodes, fleet, joins, merges, modeling, monitoring, preparation,
                                   quality, scoring, trips as trip_ops, upkeep, windows)
from stationflow.plans import backtest, feature_store, features as feat, generators, ingestion, training
from stationflow.session import run_dir, shared_dir
from stationflow.sources import feeds, store, trips as trip_source
from stationflow.sources.tables import (STATUS_COLUMNS, first_ingested, read_table, snapshots,
                                       table_path as read_path)

KEY = ["station_id", "timestamp"]
#: What columns hold that a source of snapshots can't supply.
STATUS_DEFAULTS = {"bikes_disabled": 0, "docks_disabled": 0, "is_installed": True, "is_renting": True, "is_returning": True}
STATUS_MEASURES = ["bikes_available", "docks_available", "bikes_disabled", "docks_disabled"]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _newest(spark, data_dir):
    """Each station's newest deduplicated snapshot, without deduplicating all history."""
    return fleet.newest_snapshots(_t(spark, data_dir, "status_history"))


# ---------------------------------------------------------------- selections

def select_stations(spark: SparkSession, data_dir: str, station_id: str | None = None) -> DataFrame:
    """Active stations of the directory, or the one station with ``station_id``."""
    return fleet.select_stations(_t(spark, data_dir, "stations"), station_id).select(
        "station_id", "name", "latitude", "longitude", "capacity", "is_active")


def scan_status_history(spark: SparkSession, data_dir: str, station_ids=None, start=None,
                        end=None, closed: bool = True) -> DataFrame:
    """Deduplicated snapshots of chosen stations in ``[start, end]`` (or ``[start, end)``).

    Defaults: all stations, ``end`` the newest timestamp, ``start`` 30 days
    before it.  The range predicate is applied before deduplication so it
    reaches the Parquet scan.
    """
    status = _t(spark, data_dir, "status_history")
    if station_ids is not None:
        status = status.where(F.col("station_id").isin(list(station_ids)))
    month, newest = F.expr("INTERVAL 30 DAYS"), status.agg(F.max("timestamp").alias("end"))
    time, rows = F.col("timestamp"), status
    if start is not None:
        rows = rows.where(time >= naive_time(start))
    elif end is not None:
        rows = rows.where(time >= naive_time(end) - month)
    else:
        rows = from_time(rows, newest.select((F.col("end") - month).alias("start")))
    if end is not None:
        rows = rows.where(time <= naive_time(end) if closed else time < naive_time(end))
    elif not closed:
        rows = rows.where(time < newest.scalar())
    status = rows
    return first_ingested(status).select(*STATUS_COLUMNS).orderBy("timestamp", "station_id")


def latest_per_station(spark: SparkSession, data_dir: str, station_id: str | None = None) -> DataFrame:
    """Newest snapshot of each station in status history, or of one station."""
    return fleet.newest_snapshots(_t(spark, data_dir, "status_history"), station_id).select(*STATUS_COLUMNS)


def latest_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every active station with occupancy percentage."""
    return fleet.latest_station_status(None, _t(spark, data_dir, "stations"), _newest(spark, data_dir))


def join_station_metadata(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Every snapshot with its directory attributes (NULL for unknown stations)."""
    snap = snapshots(spark, data_dir).select(*KEY, "bikes_available", "docks_available")
    return joins.join_station_metadata(snap, _t(spark, data_dir, "stations"), how)


# ---------------------------------------------------------------- aggregates

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour: mean, min, max, sample std of bikes and snapshot count."""
    return aggregates.hourly_demand(snapshots(spark, data_dir))


def daily_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date: mean, min, max, sample std of bikes and snapshot count."""
    return aggregates.daily_station_stats(snapshots(spark, data_dir))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bikes per station, weekday and hour of day."""
    return aggregates.weekly_demand_profile(snapshots(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the four numeric status columns."""
    return aggregates.describe_columns(snapshots(spark, data_dir), STATUS_MEASURES, exact=True)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles, for very large histories."""
    return aggregates.describe_columns(snapshots(spark, data_dir), STATUS_MEASURES, exact=False)


def histogram(spark: SparkSession, data_dir: str, column: str = "bikes_available",
              bins: int = 50) -> DataFrame:
    """Equal-width histogram of one status measure."""
    return aggregates.histogram(snapshots(spark, data_dir), column, bins)


def iqr_outliers(spark: SparkSession, data_dir: str, column: str = "bikes_available") -> DataFrame:
    """Snapshots outside the interquartile fences of ``column``."""
    return aggregates.iqr_outliers(snapshots(spark, data_dir), column)


def normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against standard normal quantiles of bikes available."""
    return aggregates.normal_quantiles(snapshots(spark, data_dir), "bikes_available")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts and shares per stored status column and over all cells."""
    return aggregates.missing_value_profile(_t(spark, data_dir, "status_history"))


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, time span and distinct stations of stored status and weather."""
    return aggregates.table_coverage(_t(spark, data_dir, "status_history"), "status_history").unionByName(
        aggregates.table_coverage(_t(spark, data_dir, "weather"), "weather", key=None))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row counts of the main tables; active stations on the directory row."""
    stations = _t(spark, data_dir, "stations").agg(
        F.lit("stations").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(fleet.is_true("is_active")).alias("active_stations"))
    parts = [stations]
    for name in ["status_history", "weather", "predictions", "model_evals"]:
        parts.append(_t(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.lit(None).cast("bigint").alias("active_stations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- fleet state

def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating stations' current snapshot with utilization and availability rate."""
    return fleet.station_utilization(None, _newest(spark, data_dir))


def availability_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability category of each operating station's current snapshot."""
    return fleet.availability_category(station_utilization(spark, data_dir)).select(
        "station_id", "utilization", "category")


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per availability category and their share."""
    return fleet.category_breakdown(fleet.availability_category(station_utilization(spark, data_dir)))


def top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k operating stations by utilization (both ends), capacity and bikes."""
    return fleet.top_stations(station_utilization(spark, data_dir), _t(spark, data_dir, "stations"), k)


def system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the fleet's current state."""
    return fleet.system_summary(None, _t(spark, data_dir, "stations"), _newest(spark, data_dir))


def capacity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of directory capacity with current utilization."""
    return fleet.capacity_correlation(station_utilization(spark, data_dir),
                                      _t(spark, data_dir, "stations"))


def snapshot_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly counts over each station's newest stored rows, with a grade."""
    return fleet.snapshot_anomalies(_t(spark, data_dir, "status_history"),
                                    _t(spark, data_dir, "stations"))


def fleet_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """How utilization and capacity are distributed over the operating stations."""
    return aggregates.histograms(station_utilization(spark, data_dir), ["utilization", "total_capacity"], bins)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a station had no bikes or no free docks."""
    return episodes.stockout_episodes(snapshots(spark, data_dir))


def maintenance_backlog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What is broken at each station, since when, and the service it cost in the last 30 days."""
    return upkeep.maintenance_backlog(snapshots(spark, data_dir), as_of)


def unexplained_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that came to or left each station without a trip, per day."""
    return upkeep.unexplained_bike_moves(snapshots(spark, data_dir), _rides(spark, data_dir))


# ---------------------------------------------------------------- calendar

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every snapshot."""
    df = calendar.calendar_parts(snapshots(spark, data_dir).select(*KEY))
    return df.select(*KEY, "hour_of_day", "day_of_week", "day_of_month", "month", "quarter",
                     "year", "week_of_year", "is_weekend", "is_weekday")


def day_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season, part of day, rush hour and day-period flags of every snapshot."""
    return calendar.day_period_labels(snapshots(spark, data_dir).select(*KEY))


def cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine encodings of hour, weekday and month of every snapshot."""
    return calendar.cyclic_encoding(snapshots(spark, data_dir).select(*KEY))


def commute_flags(spark: SparkSession, data_dir: str, weekdays_only: bool = False) -> DataFrame:
    """Business-hour and rush flags of every snapshot, as the training features define them."""
    return calendar.commute_flags(snapshots(spark, data_dir).select(*KEY), weekdays_only=weekdays_only)


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flags and distances for every date that has snapshots."""
    dates = (_t(spark, data_dir, "status_history")
             .select(F.to_date("timestamp").alias("date")).distinct())
    return _holiday_features(dates, _t(spark, data_dir, "holidays"))


# ---------------------------------------------------------------- weather

def weather_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather measures scaled to 0..1 and the temperature / feels-like gap."""
    return wf.weather_normalized(_t(spark, data_dir, "weather")).select(
        "weather_id", "temperature_normalized", "feels_like_normalized", "humidity_normalized",
        "visibility_normalized", "pressure_normalized", "temp_feels_diff")


def weather_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named temperature, humidity, wind and rain categories per observation."""
    return wf.weather_categories(_t(spark, data_dir, "weather")).select(
        "weather_id", "temp_category", "humidity_category", "wind_category", "rain_intensity")


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold and condition flags, severity and bad-weather index per observation."""
    return wf.weather_flags(_t(spark, data_dir, "weather")).select(
        "weather_id", "is_comfortable_temp", "is_windy", "is_rainy", "is_poor_visibility",
        "is_clear", "is_cloudy", "is_rain", "is_snow", "is_storm", "weather_severity",
        "bad_weather_index")


def comfort_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riding-comfort score per observation."""
    return wf.comfort_score(_t(spark, data_dir, "weather")).select("weather_id", "comfort_score")


def join_weather_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with its hour's first weather observation."""
    snap = snapshots(spark, data_dir).select(*KEY)
    return joins.join_weather_by_hour(snap, _t(spark, data_dir, "weather"))


def join_weather_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with the weather observation nearest in time."""
    snap = snapshots(spark, data_dir).select(*KEY)
    return joins.join_weather_nearest(snap, _t(spark, data_dir, "weather"))


def weather_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bikes by temperature category and rain intensity of the snapshot's hour."""
    snap = snapshots(spark, data_dir).select(*KEY, "bikes_available")
    joined = joins.join_weather_by_hour(snap, _t(spark, data_dir, "weather"),
                                        measures=("temperature", "precipitation"))
    return (joined.groupBy(wf.temp_category("temperature").alias("temp_category"),
                           wf.rain_intensity("precipitation").alias("rain_intensity"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.avg(F.col("bikes_available").cast("double")).alias("avg_bikes_available")))


# ---------------------------------------------------------------- window features

def lag_features(spark: SparkSession, data_dir: str, target: str = "bikes_available",
                 lags=windows.DEFAULT_LAGS) -> DataFrame:
    """Target values 1, 3, 6, 12, 24, 48 and 168 snapshots earlier per station."""
    df = windows.lag_features(snapshots(spark, data_dir).select(*KEY, target), target, lags)
    return df.drop(target)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and percent change of bikes against 1 and 24 snapshots earlier."""
    df = windows.change_features(snapshots(spark, data_dir).select(*KEY, "bikes_available"))
    return df.drop("bikes_available")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, std, min and max of bikes over 3, 6, 12 and 24 snapshots."""
    df = windows.rolling_features(snapshots(spark, data_dir).select(*KEY, "bikes_available"))
    return df.drop("bikes_available")


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing median of bikes over 3, 6, 12 and 24 snapshots."""
    df = windows.rolling_median(snapshots(spark, data_dir).select(*KEY, "bikes_available"))
    return df.drop("bikes_available")


def rolling_range_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing range and coefficient of variation of bikes over 3 and 24 snapshots."""
    df = windows.rolling_range_cv(snapshots(spark, data_dir).select(*KEY, "bikes_available"))
    return df.drop("bikes_available")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike lags with gaps filled from the last known value of the same station."""
    lags = lag_features(spark, data_dir)
    return windows.forward_fill(lags)


# ---------------------------------------------------------------- feature tables

def _core(spark, data_dir):
    return feat.core_feature_table(snapshots(spark, data_dir), _t(spark, data_dir, "weather"))


def generate_core_features(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Build the 22-feature table and store it as feature version v1.0 (first write wins); returns the rows added.

    ``features`` is the store to add to, by default a new one.
    """
    stored = feat.store_features(spark, _core(spark, data_dir), features or run_dir(spark, "features"))
    return feat.flatten_feature_json(stored.select(*KEY, "feature_json")).select(*feat.CORE_COLUMNS)


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-feature table, computed without storing it."""
    return _core(spark, data_dir)


def cap_feature_rows(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` core feature rows in station and time order."""
    return _core(spark, data_dir).orderBy("station_id", "timestamp").limit(n)


def pack_feature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core feature rows stored as JSON documents tagged v1.0, and read back."""
    return feat.store_features(spark, _core(spark, data_dir), run_dir(spark, "features"))


def load_training_data(spark: SparkSession, data_dir: str, features: str | None = None, start=None, end=None,
                       station_ids=None, include_target: bool = True) -> DataFrame:
    """Stored v1.0 features of a time range and some stations, flattened, with the true label.

    ``features`` is the store to read; without one, the features of all snapshots
    are computed and stored first.  A store that exists is only read.
    """
    path, snap = features or run_dir(spark, "features"), snapshots(spark, data_dir)
    if store.read_store(spark, path) is None:
        feat.store_features(spark, feat.core_feature_table(snap, _t(spark, data_dir, "weather")), path)
    return feat.load_training_data(spark, path, snap, start=start, end=end, station_ids=station_ids, include_target=include_target)


def full_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature families over the trailing 30 days, one wide row per snapshot."""
    snap = snapshots(spark, data_dir).select(*KEY, "bikes_available")
    as_of = _t(spark, data_dir, "status_history").agg(F.max("timestamp").alias("_end"))
    return feat.full_feature_table(snap, _t(spark, data_dir, "weather"),
                                   _t(spark, data_dir, "holidays"), as_of=as_of)


def flatten_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored feature document and leaf, whatever its keys."""
    stored = _t(spark, data_dir, "features").select("feature_id", *KEY, "feature_version", "feature_json")
    return documents.flatten_feature_documents(stored)


def feature_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows against snapshots, per feature version and date."""
    return feature_store.store_coverage(_t(spark, data_dir, "features"), _t(spark, data_dir, "status_history"))


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature values against values recomputed from history, per feature."""
    return feature_store.store_audit(_t(spark, data_dir, "features"), _core(spark, data_dir))


def _feature_keys(spark, data_dir, added):
    """Keys of all stored documents: those of the table and those that earlier runs added at ``added``."""
    keys = [*KEY, "feature_version"]
    stored, more = _t(spark, data_dir, "features").select(*keys), store.read_store(spark, added)
    return stored if more is None else stored.unionByName(more.select(*keys))


def _add_features(spark, rows, added, columns):
    """Store ``rows`` as v1.0 documents beside the features table; returns the rows."""
    rows = training.materialize(spark, rows, f"{run_dir(spark, 'new_features')}/rows")
    store.append_batch(feat.pack_feature_json(rows, columns=columns), added)
    return rows


def backfill_missing_features(spark: SparkSession, data_dir: str, added: str | None = None) -> DataFrame:
    """Core features of every snapshot that the feature job missed, added to the store.

    ``added`` is the folder that new documents go to and that earlier runs' documents
    are found in; by default each run has its own.
    """
    added = added or f"{run_dir(spark, 'added_features')}/documents"
    rows = feature_store.missing_core_features(snapshots(spark, data_dir), _t(spark, data_dir, "weather"), _feature_keys(spark, data_dir, added))
    return _add_features(spark, rows, added, feat.CORE_COLUMNS[2:])


def hourly_feature_update(spark: SparkSession, data_dir: str, added: str | None = None) -> DataFrame:
    """The last day's features that the store lacks, from the last week's snapshots; see :func:`backfill_missing_features` for ``added``."""
    added = added or f"{run_dir(spark, 'added_features')}/documents"
    status = _t(spark, data_dir, "status_history")
    end = status.agg(F.max("timestamp").alias("_end"))
    week = first_ingested(from_time(status, end.select((F.col("_end") - F.expr("INTERVAL 7 DAYS")).alias("start"))))
    rows = feature_store.recent_features(week, _t(spark, data_dir, "weather"), _feature_keys(spark, data_dir, added), end)
    return _add_features(spark, rows, added, feature_store.UPDATE_COLUMNS)


# ---------------------------------------------------------------- trips

def _rides(spark, data_dir):
    return trip_source.normalize_trips(_t(spark, data_dir, "trips"))


def _trips(spark, data_dir, archives):
    """The stored trip table, or the trips of ZIP archives; unreadable archives are logged."""
    if archives is None:
        return _t(spark, data_dir, "trips")
    path = run_dir(spark, "trip_archives")
    trips, unreadable = trip_source.read_trip_archives(spark, archives, path)
    store.append_batch(unreadable, f"{path}/unreadable")
    return trips


def read_trip_archives(spark: SparkSession, data_dir: str, archives: str | None = None) -> DataFrame:
    """Trip records with parsed times, one row per ride, ids and names as written.

    ``archives`` names ZIP archives (a path or pattern) to read instead of the stored table.
    """
    return trip_source.normalize_trips(_trips(spark, data_dir, archives))


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour the trip started."""
    return trip_ops.hourly_trip_counts(_rides(spark, data_dir))


def reconstruct_availability(spark: SparkSession, data_dir: str, base: int = 20,
                             capacity: int = 30) -> DataFrame:
    """Hourly bikes and docks per station estimated from trip flows."""
    counts = trip_ops.hourly_trip_counts(_rides(spark, data_dir))
    return trip_ops.reconstruct_availability(counts, base, capacity)


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals and net flow per station."""
    return trip_ops.station_flow_balance(_rides(spark, data_dir))


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, net trips and median riding time between every pair of stations."""
    return trip_ops.station_pair_flows(_rides(spark, data_dir))


def distinct_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station seen in trips once, with the name it first appears under."""
    return trip_ops.distinct_trip_stations(trip_source.parse_trips(_t(spark, data_dir, "trips")))


def register_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder directory rows for trip station ids missing from the directory, appended to it."""
    placeholders = trip_ops.register_missing_stations(trip_source.parse_trips(_t(spark, data_dir, "trips")), _t(spark, data_dir, "stations"))
    out = run_dir(spark, "stations")
    batch = store.append_batch(placeholders, out)
    return store.read_batch(spark, out, batch)


def backfill_trip_history(spark: SparkSession, data_dir: str, archives: str | None = None) -> DataFrame:
    """Trip-reconstructed station-hours inserted where status history has no snapshot."""
    return ingestion.backfill_trip_history(
        spark, _trips(spark, data_dir, archives), _t(spark, data_dir, "status_history"),
        _t(spark, data_dir, "stations"), run_dir(spark, "trip_backfill"))


def append_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status history with the station-hours rebuilt from trips appended; their other columns take defaults."""
    status, path = _t(spark, data_dir, "status_history").select(*STATUS_COLUMNS), run_dir(spark, "status_history")
    store.append_batch(status, path, "stored")
    rebuilt = backfill_trip_history(spark, data_dir)
    appended = store.append_rows(spark, rebuilt, path, status.schema, STATUS_DEFAULTS, "trips")
    store.append_batch(spark.createDataFrame([(appended,)], "n_appended long"), f"{path}-report")
    return store.read_store(spark, path).select(*STATUS_COLUMNS)


# ---------------------------------------------------------------- feeds

def parse_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station listed in every landed information payload."""
    return feeds.parse_station_information(_t(spark, data_dir, "station_info_feed"))


def parse_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per station listed in every landed status payload."""
    return feeds.parse_station_status(_t(spark, data_dir, "status_feed"))


def parse_current_weather(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One weather row per landed current-weather payload."""
    return feeds.parse_current_weather(_t(spark, data_dir, "weather_feed"), location)


def parse_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archive response and hour, conditions decoded, wind in m/s."""
    archive = _t(spark, data_dir, "weather_archive")
    store.append_batch(feeds.archive_length_mismatches(archive), run_dir(spark, "uneven_archive_responses"))
    return feeds.parse_weather_archive(archive)


def backfill_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather after upserting the archive's five measures by timestamp."""
    return ingestion.backfill_weather_archive(spark, _t(spark, data_dir, "weather_archive"),
                                              _t(spark, data_dir, "weather"), run_dir(spark, "weather_backfill"))


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored weather observation, missing rain as zero."""
    return scoring.latest_weather(_t(spark, data_dir, "weather"))


# ---------------------------------------------------------------- quality

def validate_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per landed payload: does it carry the fields its parser needs?"""
    return quality.validate_feed_payloads(_t(spark, data_dir, "station_info_feed"),
                                          _t(spark, data_dir, "status_feed"),
                                          _t(spark, data_dir, "weather_feed"))


def validate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six station-information checks per landed payload."""
    return quality.validate_stations(_t(spark, data_dir, "station_info_feed"))


def validate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five station-status checks per landed payload."""
    return quality.validate_status(_t(spark, data_dir, "status_feed"))


def reconcile_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of each status batch against the information feed, appended to the quality log."""
    audit = quality.reconcile_ingestion(_t(spark, data_dir, "status_feed"), _t(spark, data_dir, "station_info_feed"))
    store.append_batch(ingestion.audit_rows(audit, "station_status"), run_dir(spark, "quality_checks"))
    return audit


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of each landed weather observation, appended to the quality log."""
    audit = quality.validate_weather(_t(spark, data_dir, "weather_feed"))
    store.append_batch(ingestion.audit_rows(audit, "weather_data"), run_dir(spark, "quality_checks"))
    return audit


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, passes, failures, warnings and pass rate of the station and status suites."""
    checks = (validate_stations(spark, data_dir).withColumn("suite", F.lit("stations"))
              .unionByName(validate_status(spark, data_dir).withColumn("suite", F.lit("status"))))
    return quality.validation_summary(checks)


def quality_log_summary(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Totals and pass rate of audit rows of the last ``hours`` hours."""
    audit = (quality.reconcile_ingestion(_t(spark, data_dir, "status_feed"), _t(spark, data_dir, "station_info_feed"))
             .select("check_time", "status")
             .unionByName(quality.validate_weather(_t(spark, data_dir, "weather_feed")).select("check_time", "status")))
    return quality.quality_log_summary(audit, hours)


def status_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status expectations per ingest day with a batch verdict."""
    return quality.status_expectations(_t(spark, data_dir, "status_history"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of every forecast request."""
    return quality.validate_requests(_t(spark, data_dir, "forecast_requests"))


def training_readiness(spark: SparkSession, data_dir: str, minimum: int = 100) -> DataFrame:
    """Feature row count and time span, failing below ``minimum`` rows."""
    snap = snapshots(spark, data_dir)
    one = snap.agg(F.count(F.lit(1)).alias("feature_count"), F.min("timestamp").alias("oldest"),
                   F.max("timestamp").alias("newest"))
    return one.withColumn("status", F.when(F.col("feature_count") < minimum, "failed").otherwise("passed"))


# ---------------------------------------------------------------- preparation

def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled core features with history forward-filled and medians elsewhere; label never filled."""
    raw = feat.unfilled_core_features(snapshots(spark, data_dir), _t(spark, data_dir, "weather"))
    cols = feat.WEATHER_FEATURES + feat.HISTORY_FEATURES
    return preparation.impute_missing(raw, "bikes_available", cols).select(*KEY, *cols, "bikes_available")


def drop_incomplete_rows(spark: SparkSession, data_dir: str, subset=None) -> DataFrame:
    """Snapshots with no missing value in ``subset`` (default: all measures and flags)."""
    subset = subset or STATUS_COLUMNS[2:]
    return preparation.drop_incomplete_rows(snapshots(spark, data_dir).select(*STATUS_COLUMNS), subset)


def remove_zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Snapshots within ``threshold`` standard deviations of the mean bikes available."""
    snap = snapshots(spark, data_dir).select(*KEY, "bikes_available")
    return preparation.remove_zscore_outliers(snap, "bikes_available", threshold)


def chronological_split(spark: SparkSession, data_dir: str, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Train / validation / test assignment by global time order, 70/15/15 by default."""
    return preparation.chronological_split(snapshots(spark, data_dir).select(*KEY), train, validation).select(*KEY, "split")


def scale_features(spark: SparkSession, data_dir: str, method: str = "standard") -> DataFrame:
    """Dock and disabled counts scaled with train-split statistics; the scaler is saved."""
    cols = ["docks_available", "bikes_disabled", "docks_disabled"]
    snap = snapshots(spark, data_dir).select(*KEY, *cols)
    split = preparation.chronological_split(snap)
    scaled, model = preparation.scale_features(split, cols, method)
    model.write().overwrite().save(f"{run_dir(spark, 'scalers')}/{method}")
    return scaled.select(*KEY, "split", *cols)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather condition and location replaced by their rank among sorted distinct values."""
    w = _t(spark, data_dir, "weather").select("weather_id", "weather_condition", "location_id")
    return preparation.label_encode(w, ["weather_condition", "location_id"]).select(
        "weather_id", "weather_condition_code", "location_id_code")


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled training matrix of all splits."""
    return training.prepare_training_data(spark, snapshots(spark, data_dir), _t(spark, data_dir, "weather"),
                                          run_dir(spark, "prepared"))


# ---------------------------------------------------------------- models

def _models(spark, data_dir, kind):
    """Where models of these tables are published; other data, presets or training rules have another place."""
    data = store.fingerprint(spark, [read_path(data_dir, "status_history"), read_path(data_dir, "weather")])
    return f"{shared_dir(spark)}/stationflow/models/{kind}-{data}-{training.recipe()}"


def _fit_boosted_trees(spark, data_dir, partitions=training.FIT_PARTITIONS):
    """Train the standard model and publish it for scoring jobs; returns its folder."""
    path = run_dir(spark, "boosted_trees")
    training.train_boosted_trees(spark, _core(spark, data_dir), path, partitions=partitions)
    store.publish(spark, _models(spark, data_dir, "boosted_trees"), path)
    return path


def _boosted_tree_model(spark, data_dir):
    """The model last trained by :func:`train_boosted_trees` on these tables; trained now if there is none."""
    path = store.published(spark, _models(spark, data_dir, "boosted_trees")) or _fit_boosted_trees(spark, data_dir)
    return modeling.load_model(f"{path}/model")


def train_boosted_trees(spark: SparkSession, data_dir: str, partitions: int = training.FIT_PARTITIONS) -> DataFrame:
    """Test-split predictions of one global boosted-tree model (100 trees, depth 6, rate 0.1), trained on every call.

    ``partitions`` is the number of parts that the training rows are dealt into;
    raise it with the data.
    """
    path = _fit_boosted_trees(spark, data_dir, partitions)
    model = modeling.load_model(f"{path}/model")
    matrix = spark.read.parquet(f"{path}/matrix").where(F.col("split") == "test")
    return model.transform(matrix).select(*KEY, "label", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most important inputs of the boosted-tree model."""
    return modeling.feature_importance(_boosted_tree_model(spark, data_dir), 20, spark)


def train_and_select_model(spark: SparkSession, data_dir: str, partitions: int = training.FIT_PARTITIONS) -> DataFrame:
    """Fit the three presets, evaluate on validation and test, pick, record and publish the best; trains on every call.

    ``partitions`` is as in :func:`train_boosted_trees`.
    """
    path = run_dir(spark, "selection")
    board, _ = training.train_and_select(spark, _core(spark, data_dir), path, partitions=partitions)
    board = training.materialize(spark, board, f"{path}/board")
    as_of = snapshots(spark, data_dir).agg(F.to_date(F.max("timestamp")).alias("d"))
    store.append_batch(training.evaluation_rows(board, as_of.first()["d"]), f"{path}/model_evals", "first")
    store.publish(spark, _models(spark, data_dir, "selection"), path)
    return board


def _selected_model(spark, data_dir):
    """The model last chosen by :func:`train_and_select_model` on these tables, and its name; chosen now if there is none."""
    name = _models(spark, data_dir, "selection")
    if not store.published(spark, name):
        train_and_select_model(spark, data_dir)
    path = store.published(spark, name)
    best = spark.read.parquet(f"{path}/board").where("is_best").first()["model_name"]
    return modeling.load_model(f"{path}/models/{best}"), best


# ---------------------------------------------------------------- scoring

def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of each request from the week before its time."""
    req = _t(spark, data_dir, "forecast_requests")
    req = req.withColumn("request_time", scoring.request_time(req))
    out = scoring.point_in_time_features(req, snapshots(spark, data_dir))
    ints = [c for c in feat.LAG_FEATURES]
    return out.withColumns({c: F.col(c).cast("int") for c in ints})


def resolve_request_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring weather of each request: its own, else the newest stored, else defaults."""
    out = scoring.resolve_request_weather(_t(spark, data_dir, "forecast_requests"), _t(spark, data_dir, "weather"))
    return out.select("request_id", "source", *[c for c, _ in scoring.WEATHER_FIELDS])


def align_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's model input row in training feature order."""
    return scoring.align_model_features(_t(spark, data_dir, "forecast_requests"), snapshots(spark, data_dir),
                                        _t(spark, data_dir, "weather"))


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and interval, or an error record, for every forecast request; both kinds are counted in a report."""
    model = _boosted_tree_model(spark, data_dir)
    scored = scoring.predict_batch(model, _t(spark, data_dir, "forecast_requests"), snapshots(spark, data_dir),
                                   _t(spark, data_dir, "weather"))
    path = run_dir(spark, "scored_requests")
    scored = store.read_batch(spark, f"{path}/requests", store.append_batch(scored, f"{path}/requests"))
    store.append_batch(scoring.scoring_report(scored), f"{path}/report")
    return scored


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecasts 1..H ahead for every valid request."""
    model = _boosted_tree_model(spark, data_dir)
    return scoring.forecast_horizon(model, _t(spark, data_dir, "forecast_requests"), snapshots(spark, data_dir),
                                    _t(spark, data_dir, "weather"))


def batch_forecast(spark: SparkSession, data_dir: str, hours: int = 24, as_of=None) -> DataFrame:
    """Next-day hourly forecasts for every active station, appended to the predictions log."""
    model, best = _selected_model(spark, data_dir)
    out = scoring.batch_forecast(model, _t(spark, data_dir, "stations"), snapshots(spark, data_dir),
                                 _t(spark, data_dir, "weather"), as_of, hours)
    path = run_dir(spark, "predictions")
    version = snapshots(spark, data_dir).agg(
        F.concat(F.lit("v"), F.date_format(F.max("timestamp"), "yyyyMMdd")).alias("model_version"))
    logged = attach_scalars(out, version).select(
                        "station_id", F.col("target_time").alias("prediction_timestamp"),
                        F.col("predicted_demand").cast("decimal(8,2)").alias("predicted_demand"),
                        "model_version", F.lit(best).alias("model_name"),
                        F.col("lower").cast("decimal(8,2)").alias("confidence_interval_lower"),
                        F.col("upper").cast("decimal(8,2)").alias("confidence_interval_upper"),
                        F.col("horizon_hours").alias("prediction_horizon_hours"))
    batch = store.append_batch(out, f"{path}/forecasts")
    store.append_batch(logged, f"{path}/log", batch)
    return store.read_batch(spark, f"{path}/forecasts", batch)


def station_imbalance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each station will need in every hour of the next day, worst first."""
    return monitoring.station_imbalance_forecast(batch_forecast(spark, data_dir), _t(spark, data_dir, "stations"))


def backtest_forecasts(spark: SparkSession, data_dir: str, as_of=None, folds: int = 3) -> DataFrame:
    """Day-ahead forecasts of models refitted at past cutoffs, against a last-value forecast."""
    path = run_dir(spark, "backtest")
    scored = backtest.backtest(spark, snapshots(spark, data_dir), _t(spark, data_dir, "weather"), path, as_of, folds)
    return backtest.fold_metrics(scored)


def rebalancing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy levels now and fill/empty warnings from the next day's forecast."""
    latest = latest_station_status(spark, data_dir)
    return monitoring.rebalancing_alerts(latest, batch_forecast(spark, data_dir))


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic 95% interval around every logged estimate."""
    return modeling.prediction_interval(_t(spark, data_dir, "predictions")).select(
        "prediction_id", "lower", "upper", "confidence_level")


# ---------------------------------------------------------------- prediction log and monitoring

def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R^2 and MAPE of logged predictions per model."""
    return monitoring.logged_regression_metrics(_t(spark, data_dir, "predictions"))


def select_best_model(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Models ranked by RMSE of their logged predictions; the winner and its promotion."""
    preds = _t(spark, data_dir, "predictions")
    metrics = monitoring.logged_regression_metrics(preds)
    first = preds.groupBy("model_name").agg(F.min(F.struct("created_at", "prediction_id")).alias("_first"))
    ranked = modeling.rank_models(metrics, first, threshold)
    as_of = preds.agg(F.max("prediction_timestamp").alias("_as_of"))
    out = attach_scalars(ranked, as_of).select(
        "model_name", "rmse", F.col("rank").cast("int").alias("rank"), "is_best", "promoted",
        F.concat(F.lit("v"), F.date_format("_as_of", "yyyyMMdd")).alias("model_version"),
        "mae", "r2", "mape", F.to_date("_as_of").alias("evaluation_date"))
    evals = out.select("model_name", "model_version", "evaluation_date",
                       *[F.col(c).try_cast("decimal(8,4)").alias(a) for c, a in
                         [("rmse", "rmse"), ("mae", "mae"), ("mape", "mape"), ("r2", "r2_score")]])
    store.append_batch(evals, run_dir(spark, "model_evals"))
    return out.select("model_name", "rmse", "rank", "is_best", "promoted", "model_version")


def error_by_hour(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Mean absolute error by hour of day with the five worst hours flagged."""
    scored = monitoring.with_known_actuals(_t(spark, data_dir, "predictions"))
    if model_name is not None:
        scored = scored.where(F.col("model_name") == model_name)
    return modeling.error_by_hour(scored)


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily n, RMSE and MAE of each model's logged predictions."""
    return monitoring.daily_model_accuracy(_t(spark, data_dir, "predictions"))


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log replayed as upserts, written as a new snapshot."""
    merged = merges.replay_prediction_log(_t(spark, data_dir, "predictions"))
    path = run_dir(spark, "prediction_log")
    store.write_snapshot(spark, merged, path)
    return store.read_current(spark, path)


def backfill_actuals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Predictions with missing recent actuals filled from exact-time snapshots."""
    filled = merges.backfill_actuals(_t(spark, data_dir, "predictions"), snapshots(spark, data_dir), as_of)
    path = run_dir(spark, "predictions_backfilled")
    store.write_snapshot(spark, filled.drop("_as_of"), path)
    written = store.read_current(spark, path)
    store.append_batch(written.agg(F.count_if("updated").alias("n_updated")), f"{path}/report")
    return written.select("prediction_id", "actual_demand", "updated")


def enforce_station_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and prediction rows naming no known station; kept and orphan rows are written apart."""
    stations = _t(spark, data_dir, "stations")
    path = run_dir(spark, "references")
    out = None
    for name, id_col in [("status_history", "status_id"), ("predictions", "prediction_id")]:
        kept, orphans = merges.split_by_station_reference(_t(spark, data_dir, name), stations)
        store.append_batch(kept, f"{path}/{name}/kept")
        batch = store.append_batch(orphans, f"{path}/{name}/orphans")
        part = store.read_batch(spark, f"{path}/{name}/orphans", batch).select(
            F.lit(name).alias("table_name"), F.col(id_col).alias("row_id"), "station_id")
        out = part if out is None else out.unionByName(part)
    return out


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station directory after merging all landed information payloads."""
    feed = _t(spark, data_dir, "station_info_feed")
    rows = (feed.select("file_name", "landed_at", F.posexplode("data.stations").alias("position", "s"))
            .select("file_name", "landed_at", "position", "s.station_id", "s.name",
                    F.col("s.lat").alias("latitude"), F.col("s.lon").alias("longitude"), "s.capacity"))
    as_of = feed.agg(F.max("landed_at").alias("_as_of"))
    merged = merges.upsert_stations(_t(spark, data_dir, "stations"), merges.station_batch(rows), as_of)
    path = run_dir(spark, "stations")
    store.write_snapshot(spark, merged, path)
    return store.read_current(spark, path)


def feature_drift(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Kolmogorov-Smirnov drift of the status measures: last seven days against the baseline."""
    return monitoring.feature_drift(snapshots(spark, data_dir), STATUS_MEASURES, as_of, history=_t(spark, data_dir, "status_history"))


def performance_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean RMSE per model over the last seven days and whether it exceeds 1.0."""
    return monitoring.performance_degradation(_t(spark, data_dir, "model_evals"))


def performance_trend(spark: SparkSession, data_dir: str, days: int = 30, as_of=None) -> DataFrame:
    """Each model's evaluations of the last 30 days."""
    return monitoring.performance_trend(_t(spark, data_dir, "model_evals"), as_of, days)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether logged forecasts beat the station's last known count, per model and horizon."""
    return monitoring.forecast_skill(_t(spark, data_dir, "predictions"), snapshots(spark, data_dir))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models compared on the very same forecasts."""
    return monitoring.paired_model_comparison(_t(spark, data_dir, "predictions"))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metrics per model and version over the last 30 days, best RMSE first."""
    return monitoring.model_version_comparison(_t(spark, data_dir, "model_evals"))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R^2 and MAPE alerts on each model's latest evaluation."""
    return monitoring.performance_alerts(_t(spark, data_dir, "model_evals"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the newest row of status history, weather and predictions."""
    parts = []
    for name, col in [("status_history", "timestamp"), ("weather", "timestamp"), ("predictions", "created_at")]:
        parts.append(_t(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.max(col).alias("newest"), F.max("created_at").alias("_created")))
    newest = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return monitoring.data_freshness(newest)


def daily_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing counts per day of the last week, warning on the latest day."""
    return monitoring.daily_missing_rates(_t(spark, data_dir, "status_history"))


def daily_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day over 30 days, critical when the last three days drop under 70% of the mean."""
    return monitoring.daily_volume_drop(_t(spark, data_dir, "status_history"))


def export_latest_status_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest status of active stations written as CSV with a header, read back as text."""
    cols = ["station_id", "name", "capacity", "bikes_available", "docks_available", "timestamp",
            "occupancy_percentage"]
    latest = latest_station_status(spark, data_dir).select(*cols)
    path = f"{run_dir(spark, 'exports')}/latest_status"
    store.export_csv(latest, path)
    return store.read_csv_text(spark, path, cols)


def refresh_daily_stats(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The daily statistics stored at ``table`` (by default a new one), after refreshing the dates with new status rows."""
    table = table or f"{run_dir(spark, 'daily_station_stats')}/table"
    ingestion.refresh_daily_stats(spark, _t(spark, data_dir, "status_history"), table)
    return ingestion.read_daily_stats(spark, table)


def ingest_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status table after ingesting all landed station feeds (batch form)."""
    out = ingestion.ingest_station_feeds(
        spark, _t(spark, data_dir, "station_info_feed"), _t(spark, data_dir, "status_feed"),
        _t(spark, data_dir, "stations"), _t(spark, data_dir, "status_history"), run_dir(spark, "ingest"))
    return out["status"]


def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """New weather observations from the landed feed, appended to stored weather with an audit."""
    feed = _t(spark, data_dir, "weather_feed")
    path = run_dir(spark, "weather_ingest")
    new = ingestion.new_weather_observations(feed, _t(spark, data_dir, "weather"))
    batch = store.append_batch(new, f"{path}/weather")
    store.append_batch(ingestion.audit_rows(quality.validate_weather(feed), "weather_data"),
                       f"{path}/quality_checks", batch)
    return store.read_batch(spark, f"{path}/weather", batch)


def feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with nearest weather run through the chained feature generators."""
    snap = snapshots(spark, data_dir).select(*KEY, "bikes_available")
    near = joins.join_weather_nearest(snap, _t(spark, data_dir, "weather"),
                                      measures=("temperature", "feels_like", "humidity", "wind_speed",
                                                "precipitation"))
    extras = _t(spark, data_dir, "weather").groupBy("timestamp").agg(
        F.min_by(F.struct("weather_condition", "pressure", "visibility"),
                 F.struct("created_at", "weather_id")).alias("_x")).select(
        F.col("timestamp").alias("weather_timestamp"), "_x.*")
    rows = near.join(extras, "weather_timestamp", "left")
    out, _ = generators.run_pipeline(rows, read_path(data_dir, "holidays"))
    return out
