"""Feature tables: the 22-feature training table and the full feature refresh.

The core table is one plan: deduplicated snapshots (one exchange by
station), calendar and commute flags (projection), the hour's first weather
observation (equi-join on the hour against a per-hour weather table), all
lags and rolling statistics (one window over the same station partitioning)
and gap filling (a one-row median aggregate broadcast back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.calendar import (calendar_parts, commute_flags, cyclic_encoding,
                                            day_period_labels)
from stationflow.functions.holidays import holiday_features
from stationflow.functions.scalars import attach_scalars, naive_time
from stationflow.functions.weather import weather_categories, weather_flags, weather_normalized
from stationflow.operators import windows
from stationflow.operators.joins import join_weather_by_hour, join_weather_nearest
from stationflow.operators.series import chunked_window, since
from stationflow.sources import store

FEATURE_VERSION = "v1.0"

CALENDAR_FEATURES = ["hour_of_day", "day_of_week", "day_of_month", "month", "is_weekend"]
COMMUTE_FEATURES = ["is_business_hours", "is_morning_rush", "is_evening_rush"]
WEATHER_FEATURES = ["temperature", "humidity", "wind_speed", "precipitation"]
LAG_FEATURES = ["bikes_lag_1h", "bikes_lag_6h", "bikes_lag_24h",
                "docks_lag_1h", "docks_lag_6h", "docks_lag_24h"]
ROLLING_FEATURES = ["bikes_rolling_mean_3h", "bikes_rolling_std_3h",
                    "bikes_rolling_mean_6h", "bikes_rolling_std_6h"]
HISTORY_FEATURES = LAG_FEATURES + ROLLING_FEATURES
HISTORY_LOOKBACK = 24  # rows: the longest lag
# The 22 model inputs, in the order the models expect them.
FEATURE_COLUMNS = CALENDAR_FEATURES + COMMUTE_FEATURES + WEATHER_FEATURES + HISTORY_FEATURES
CORE_COLUMNS = (["station_id", "timestamp"] + CALENDAR_FEATURES + COMMUTE_FEATURES
                + WEATHER_FEATURES + ["bikes_available", "docks_available"] + HISTORY_FEATURES)


def history_feature_columns(include_current: bool = True, key="station_id",
                            order=("timestamp",)) -> dict:
    """Bike and dock lags 1, 6, 24 and bike rolling mean and std over 3 and 6 rows."""
    cols = {}
    cols.update(windows.lag_columns("bikes_available", (1, 6, 24), key, order, prefix="bikes"))
    cols.update(windows.lag_columns("docks_available", (1, 6, 24), key, order, prefix="docks"))
    cols.update(windows.rolling_columns("bikes_available", (3, 6), ("mean", "std"), key, order,
                                        prefix="bikes", include_current=include_current))
    return {k: v.cast("double") for k, v in cols.items()}


def unfilled_core_features(snapshots: DataFrame, weather: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The core feature rows before gap filling (missing values left NULL), all or those whose keys ``only`` holds."""
    df = snapshots.select("station_id", "timestamp", "bikes_available", "docks_available")
    df = calendar_parts(df).select(
        "station_id", "timestamp", "bikes_available", "docks_available", *CALENDAR_FEATURES)
    df = commute_flags(df)
    df = join_weather_by_hour(df, weather)
    df = chunked_window(df, lambda p, o: history_feature_columns(True, p, o), HISTORY_LOOKBACK, only=only)
    if only is not None:
        df = df.join(only, ["station_id", "timestamp"], "left_semi")
    return df.select(*CORE_COLUMNS)


def fill_feature_gaps(df: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """History features become 0; weather takes its median, else 0.

    ``medians`` is one row of them, by default those of these rows.
    """
    if medians is None:
        medians = df.agg(*[F.percentile(F.col(c), F.lit(0.5)).alias(c) for c in WEATHER_FEATURES])
    medians = medians.select(*[F.col(c).alias(f"_med_{c}") for c in WEATHER_FEATURES])
    filled = attach_scalars(df, medians).withColumns({
        c: F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(0.0)) for c in WEATHER_FEATURES})
    filled = filled.na.fill(0.0, subset=HISTORY_FEATURES)
    return filled.select(*CORE_COLUMNS)


def core_feature_table(snapshots: DataFrame, weather: DataFrame) -> DataFrame:
    """The 22-feature training table for every deduplicated snapshot."""
    return fill_feature_gaps(unfilled_core_features(snapshots, weather))


FEATURE_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in CALENDAR_FEATURES + COMMUTE_FEATURES]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_FEATURES]
    + [T.StructField("bikes_available", T.IntegerType()),
       T.StructField("docks_available", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_FEATURES])


def pack_feature_json(features: DataFrame, version: str = FEATURE_VERSION, columns=FEATURE_DOCUMENT_SCHEMA.names) -> DataFrame:
    """One JSON document per row with ``columns``, by default the 22 features and both counts; NULLs kept."""
    doc = F.to_json(F.struct(*columns),
                    {"ignoreNullFields": "false"})
    return features.select("station_id", "timestamp", F.lit(version).alias("feature_version"),
                           doc.alias("feature_json"))


def flatten_feature_json(documents: DataFrame, schema: T.StructType = FEATURE_DOCUMENT_SCHEMA,
                         sep: str = "_") -> DataFrame:
    """Expand documents to columns; nested objects become ``parent_child`` columns."""
    parsed = documents.withColumn("_doc", F.from_json("feature_json", schema))

    def leaves(prefix, dtype, path):
        out = []
        for f in dtype.fields:
            name = f"{prefix}{sep}{f.name}" if prefix else f.name
            col_path = f"{path}.`{f.name}`"
            if isinstance(f.dataType, T.StructType):
                out += leaves(name, f.dataType, col_path)
            else:
                out.append(F.col(col_path).alias(name))
        return out

    keep = [c for c in documents.columns if c != "feature_json"]
    return parsed.select(*keep, *leaves("", schema, "_doc"))


def store_features(spark: SparkSession, features: DataFrame, store_path: str,
                   version: str = FEATURE_VERSION) -> DataFrame:
    """Store documents keyed by station, time and version; an existing key is kept."""
    docs = pack_feature_json(features, version)
    return store.insert_if_absent(spark, docs, store_path,
                                  ["station_id", "timestamp", "feature_version"], unique=True)


def load_training_data(spark: SparkSession, store_path: str, snapshots: DataFrame,
                       version: str = FEATURE_VERSION, start=None, end=None, station_ids=None,
                       include_target: bool = True) -> DataFrame:
    """Stored feature rows of one version and time range, flattened, with the true label.

    The embedded bike and dock counts are dropped and ``bikes_available`` is
    left-joined from the deduplicated status on station and time.
    """
    docs = store.read_store(spark, store_path).where(F.col("feature_version") == version)
    if start is not None:
        docs = docs.where(F.col("timestamp") >= naive_time(start))
    if end is not None:
        docs = docs.where(F.col("timestamp") <= naive_time(end))
    if station_ids is not None:
        docs = docs.where(F.col("station_id").isin(list(station_ids)))
    flat = flatten_feature_json(docs.select("station_id", "timestamp", "feature_json"))
    flat = flat.drop("bikes_available", "docks_available")
    cols = ["station_id", "timestamp"] + FEATURE_COLUMNS
    flat = flat.select(*cols)
    if include_target:
        label = snapshots.select("station_id", "timestamp", "bikes_available")
        flat = flat.join(label, ["station_id", "timestamp"], "left")
    return flat


def full_feature_table(snapshots: DataFrame, weather: DataFrame, holidays: DataFrame,
                       as_of=None, days: int = 30, target: str = "bikes_available") -> DataFrame:
    """All feature families over the trailing ``days``: one wide row per snapshot.

    Temporal (calendar, periods, cyclic, commute), lag and change, rolling
    with range and coefficient of variation, nearest weather with its derived
    features, and holiday features.  Lags count rows, so they look back
    across the window start: the series up to ``as_of`` feeds the windows
    and the rows are cut to the window afterwards.

    ``as_of`` is a time, a one-row DataFrame with column ``_end`` (e.g. the
    newest timestamp of the raw table, which avoids a second pass over the
    deduplicated snapshots), or None for the newest snapshot.
    """
    if as_of is None:
        as_of = snapshots.agg(F.max("timestamp").alias("_end"))
    if isinstance(as_of, DataFrame):
        bounded = attach_scalars(snapshots, as_of.select("_end"))
    else:
        bounded = snapshots.withColumn("_end", naive_time(as_of))
    start = F.col("_end") - F.make_dt_interval(days=F.lit(days))
    df = bounded.where(F.col("timestamp") <= F.col("_end"))
    first = as_of if isinstance(as_of, DataFrame) else snapshots.sparkSession.range(1).select(naive_time(as_of).alias("_end"))
    recent = since(first.select(start.alias("start")), max(windows.DEFAULT_LAGS))
    df = windows.series_features(df, target, only=recent).where(F.col("timestamp") >= start)
    df = calendar_parts(df)
    df = day_period_labels(df)
    df = cyclic_encoding(df)
    df = commute_flags(df)
    near = join_weather_nearest(df, weather, measures=("temperature", "feels_like", "humidity",
                                                      "wind_speed", "precipitation"))
    extras = weather.select("timestamp", "weather_condition", "pressure", "visibility",
                            "created_at", "weather_id")
    near = _attach_weather_extras(near, extras)
    near = weather_normalized(near)
    near = weather_categories(near)
    near = weather_flags(near)
    # The window's dates as a small generated dimension (one row per day).
    end_date = as_of if isinstance(as_of, DataFrame) else None
    if end_date is None:
        dates = snapshots.sparkSession.range(1).select(
            F.explode(F.sequence(F.to_date(naive_time(as_of) - F.make_dt_interval(days=F.lit(days))),
                                 F.to_date(naive_time(as_of)))).alias("date"))
    else:
        dates = end_date.select(F.explode(F.sequence(
            F.to_date(F.col("_end") - F.make_dt_interval(days=F.lit(days))), F.to_date("_end"))).alias("date"))
    hol = holiday_features(dates, holidays)
    return (near.withColumn("date", F.to_date("timestamp")).join(F.broadcast(hol), "date", "left")
            .drop("date", "_end"))


def _attach_weather_extras(near: DataFrame, weather_extra: DataFrame) -> DataFrame:
    """Add condition, pressure and visibility of the chosen observation."""
    one = (weather_extra.groupBy("timestamp")
           .agg(F.min_by(F.struct("weather_condition", "pressure", "visibility"),
                         F.struct("created_at", "weather_id")).alias("_x"))
           .select(F.col("timestamp").alias("weather_timestamp"), "_x.*"))
    return near.join(one, "weather_timestamp", "left")
