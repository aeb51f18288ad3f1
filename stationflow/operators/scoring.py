"""Scoring inputs and forecasts: request features, weather resolution, predictions.

Scoring builds exactly the training features (same names, order and
definitions), so a saved pipeline scores request rows the way it was fitted.

History for a request is "the station's snapshots in the week before the
requested time, requests never counting as history".  Instead of a range
join (a week of history per request), every history row gets its position in
its station's series, a request takes the position of the newest row before it
(a chunked carry-forward of one number), and an equi-join on station and
position fetches just the rows that features look back to.  Positions spread a
busy station over many tasks.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import calendar_parts, commute_flags
from stationflow.functions.scalars import attach_scalars, naive_time
from stationflow.operators import series
from stationflow.operators.modeling import model_feature_order, prediction_interval
from stationflow.operators.quality import request_errors
from stationflow.plans.features import FEATURE_COLUMNS, HISTORY_FEATURES

LOOKBACK_HOURS = 168
HISTORY_DEPTH = 24
#: Tasks that estimates are spread over, per core of the cluster.
TASKS_PER_CORE = 2

# Scoring weather when neither the request nor the store has any.
DEFAULT_WEATHER = {
    "temperature": 20.0, "feels_like": 20.0, "humidity": 60, "wind_speed": 5.0,
    "precipitation": 0.0, "weather_condition": "Clear", "visibility": 10000, "pressure": 1013,
}
WEATHER_FIELDS = [("temperature", "double"), ("feels_like", "double"), ("humidity", "int"),
                  ("wind_speed", "double"), ("precipitation", "double"),
                  ("weather_condition", "string"), ("visibility", "int"), ("pressure", "int")]


def request_time(requests: DataFrame, offset_hours: int = 1) -> Column:
    """The requested time, or submission time plus ``offset_hours`` when missing."""
    return F.coalesce(F.col("timestamp"),
                      F.col("submitted_at") + F.make_dt_interval(hours=F.lit(offset_hours)))


def point_in_time_features(requests: DataFrame, snapshots: DataFrame,
                           lookback_hours: int | None = LOOKBACK_HOURS,
                           time_col: str = "request_time") -> DataFrame:
    """Lags 1, 6, 24 and rolling mean/std 3, 6 from history strictly before each request.

    ``requests`` needs ``request_id``, ``station_id`` and ``time_col``.  History
    is cut to the requested stations and to the time range the requests can
    look back to before any window runs.
    """
    req = requests.select("request_id", "station_id", F.col(time_col).alias("_t"))
    hist = snapshots.select("station_id", "timestamp", "bikes_available", "docks_available")
    if lookback_hours is not None:
        lb = F.make_dt_interval(hours=F.lit(lookback_hours))
        bounds = req.agg((F.min("_t") - lb).alias("_lo"), F.max("_t").alias("_hi"))
        hist = (attach_scalars(hist.join(req.select("station_id").distinct(), "station_id", "left_semi"), bounds)
                .where((F.col("timestamp") >= F.col("_lo")) & (F.col("timestamp") < F.col("_hi")))
                .drop("_lo", "_hi"))
    hist = hist.select("station_id", "timestamp", "bikes_available", "docks_available")
    placed = series.with_positions(hist, lookback=1).select("station_id", "timestamp", "bikes_available", "docks_available", F.col("_g").cast("bigint"))
    marks = placed.select("station_id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), "_g").unionByName(
        req.withColumn("_kind", F.lit(0)), allowMissingColumns=True)  # a request comes before a snapshot of the same instant
    asked = series.chunked_forward_fill(marks, ["_g"], "station_id", ["_t", "_kind"]).where(F.col("_kind") == 0)
    back = F.when(F.col("_g") >= 0, F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(HISTORY_DEPTH).cast("bigint"), F.col("_g") + 1)))
    steps = asked.select("request_id", "station_id", "_t", "_g", F.explode_outer(back).alias("_k")).withColumn("_g", F.col("_g") - F.col("_k") + 1)
    rows = steps.join(placed, ["station_id", "_g"], "left")
    seen = F.lit(True) if lookback_hours is None else F.col("timestamp") >= F.col("_t") - F.make_dt_interval(hours=F.lit(lookback_hours))

    def last(n: int, column: str) -> Column:
        return F.when(seen & (F.col("_k") <= n), F.col(column))

    out = {f"{kind}_lag_{n}h": F.max(F.when(F.col("_k") == n, last(n, f"{kind}_available"))) for n in (1, 6, 24) for kind in ("bikes", "docks")}
    for n in (3, 6):
        out[f"bikes_rolling_mean_{n}h"] = F.avg(last(n, "bikes_available"))
        out[f"bikes_rolling_std_{n}h"] = F.stddev_samp(last(n, "bikes_available"))
    found = rows.groupBy("request_id", "station_id", F.col("_t").alias(time_col)).agg(*[v.alias(c) for c, v in out.items()])
    return found.select("request_id", "station_id", time_col, *HISTORY_FEATURES)


def newest_weather(weather: DataFrame) -> DataFrame:
    """The single newest stored observation (greatest timestamp, created_at, weather_id)."""
    order = F.struct("timestamp", "created_at", "weather_id")
    return weather.agg(F.max_by(F.struct(*[F.col(c) for c in weather.columns]), order).alias("_w")) \
        .where(F.col("_w").isNotNull()).select("_w.*")


def latest_weather(weather: DataFrame) -> DataFrame:
    """Newest observation as scoring weather: missing rain is 0."""
    w = newest_weather(weather)
    return w.select("timestamp", *[
        (F.coalesce(F.col("precipitation").cast("double"), F.lit(0.0)) if c == "precipitation"
         else F.col(c).cast(t)).alias(c) for c, t in WEATHER_FIELDS if c != "weather_condition"
    ], "weather_condition").select(
        "timestamp", "temperature", "feels_like", "humidity", "wind_speed", "precipitation",
        "weather_condition", "pressure", "visibility")


def stored_scoring_weather(weather: DataFrame) -> DataFrame:
    """One row: the newest observation with NULL numbers as 0, or the defaults when empty."""
    newest = newest_weather(weather).select(
        *[(F.col(c) if t == "string" else F.coalesce(F.col(c).cast(t), F.lit(0).cast(t))).alias(f"_s_{c}")
          for c, t in WEATHER_FIELDS], F.lit(True).alias("_stored"))
    # Exactly one row: the newest observation's values as scalars (NULL when
    # the table is empty), so the defaults below take over.
    one = attach_scalars(newest.sparkSession.range(1), newest)
    return one.select(
        F.when(F.col("_stored"), "stored").otherwise("default").alias("_source"),
        *[F.when(F.col("_stored"), F.col(f"_s_{c}")).otherwise(F.lit(DEFAULT_WEATHER[c]).cast(t)).alias(f"_s_{c}")
          for c, t in WEATHER_FIELDS])


def resolve_request_weather(requests: DataFrame, weather: DataFrame,
                            use_request_weather: bool = True) -> DataFrame:
    """Whole-record precedence: the request's weather, else the newest stored, else defaults."""
    fallback = stored_scoring_weather(weather)
    r = attach_scalars(requests, fallback)
    own = F.col("weather_data").isNotNull() if use_request_weather else F.lit(False)
    cols = [F.when(own, F.col(f"weather_data.{c}").cast(t)).otherwise(F.col(f"_s_{c}")).alias(c)
            for c, t in WEATHER_FIELDS]
    return r.select("*", F.when(own, "request").otherwise(F.col("_source")).alias("source"), *cols) \
        .drop("_source", *[f"_s_{c}" for c, _ in WEATHER_FIELDS])


def scoring_features(rows: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Training-form features for ``rows`` at ``time_col``: calendar, commute, weather, history.

    ``rows`` carries the four weather measures; ``history`` carries the ten
    history features keyed by ``request_id``.  Missing history becomes 0.0.
    """
    return timed_features(with_history(rows, history), time_col)


def with_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Adds the history features of each row's request; missing ones are 0.0."""
    df = rows.join(history.select("request_id", *HISTORY_FEATURES), "request_id", "left")
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in HISTORY_FEATURES})


def timed_features(rows: DataFrame, time_col: str) -> DataFrame:
    """Adds calendar and commute features at ``time_col``; the weather measures become doubles."""
    df = commute_flags(calendar_parts(rows, time_col), time_col)
    return df.withColumns({c: F.col(c).cast("double") for c in
                           ["temperature", "humidity", "wind_speed", "precipitation"]})


def align_model_features(requests: DataFrame, snapshots: DataFrame, weather: DataFrame) -> DataFrame:
    """Each request's model input row, with exactly the training feature names and order."""
    req = requests.withColumn("request_time", request_time(requests))
    hist = point_in_time_features(req, snapshots)
    resolved = resolve_request_weather(req, weather)
    feats = scoring_features(resolved, hist, "request_time")
    return feats.select("request_id", *FEATURE_COLUMNS)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Apply a saved pipeline; adds ``prediction``."""
    order = model_feature_order(model)
    missing = [c for c in order if c not in features.columns]
    if missing:
        raise ValueError(f"feature rows lack model inputs: {missing}")
    return model.transform(features).drop("features")


def predict_batch(model: PipelineModel, requests: DataFrame, snapshots: DataFrame,
                  weather: DataFrame) -> DataFrame:
    """An estimate and interval for every valid request, an error record for the others."""
    aligned = align_model_features(requests, snapshots, weather)
    scored = score(model, aligned).select("request_id", F.col("prediction").alias("_p"))
    valid = requests.select("request_id", (F.size(request_errors(requests)) == 0).alias("_ok"))
    out = valid.join(scored, "request_id", "left")
    p = F.when(F.col("_ok"), F.col("_p"))
    out = out.select("request_id", p.alias("predicted_demand"),
                     F.when(~F.col("_ok"), F.lit("invalid_request")).alias("error"))
    return prediction_interval(out).select("request_id", "predicted_demand", "lower", "upper", "error")


def scoring_report(scored: DataFrame) -> DataFrame:
    """One row: how many requests got an estimate and how many an error record."""
    return scored.agg(F.count_if(F.col("error").isNull()).alias("n_scored"), F.count("error").alias("n_failed"))


def horizon_rows(starts: DataFrame, hours_col: Column) -> DataFrame:
    """Expand ``(request_id, station_id, _start)`` into one row per hour ahead."""
    return starts.select("*", F.explode(F.sequence(F.lit(1), hours_col)).alias("h")).withColumn(
        "target_time", F.col("_start") + F.make_dt_interval(hours=F.col("h")))


def with_stored_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds the weather measures of the newest stored observation, or the defaults, to every row."""
    return attach_scalars(rows, stored_scoring_weather(weather).select(
        *[F.col(f"_s_{c}").alias(c) for c in ["temperature", "humidity", "wind_speed", "precipitation"]]))


def newest_rows(history: DataFrame) -> DataFrame:
    """Each station's newest snapshots, as many as features look back."""
    newest = Window.partitionBy("station_id").orderBy(F.col("timestamp").desc())
    return history.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= HISTORY_DEPTH).drop("_k")


def forecast_rows(model: PipelineModel, starts: DataFrame, hours_col: Column, snapshots: DataFrame,
                  weather: DataFrame, lookback_hours: int | None = LOOKBACK_HOURS) -> DataFrame:
    """Independent hourly forecasts from each start: history before the start, newest weather.

    Every horizon step sees the same history; estimates are never fed back.
    Starts get their history and are spread over the cluster before they become
    hours: they are few bytes, which Spark would put into few tasks, but many
    estimates.
    """
    known = with_history(starts, point_in_time_features(starts, snapshots, lookback_hours, time_col="_start"))
    spread = known.repartition(TASKS_PER_CORE * known.sparkSession.sparkContext.defaultParallelism, "request_id")
    rows = with_stored_weather(horizon_rows(spread, hours_col), weather)
    return score(model, timed_features(rows, "target_time"))


def forecast_horizon(model: PipelineModel, requests: DataFrame, snapshots: DataFrame,
                     weather: DataFrame, default_hours: int = 24) -> DataFrame:
    """Hourly forecasts 1..H ahead for every valid request."""
    valid = requests.where(F.size(request_errors(requests)) == 0)
    starts = valid.select("request_id", "station_id",
                          F.coalesce(F.col("timestamp"), F.col("submitted_at")).alias("_start"),
                          F.coalesce(F.col("horizon_hours"), F.lit(default_hours)).alias("_hours"))
    out = forecast_rows(model, starts, F.col("_hours"), snapshots, weather)
    return out.select("request_id", F.col("h").cast("int").alias("h"), "target_time",
                      F.col("prediction").alias("predicted_demand"))


def batch_forecast(model: PipelineModel, stations: DataFrame, snapshots: DataFrame,
                   weather: DataFrame, start=None, hours: int = 24) -> DataFrame:
    """Forecasts for every active station for each of the next ``hours`` hours.

    A station's history is its newest snapshots before the start, however old.
    """
    active = stations.where(F.coalesce(F.col("is_active"), F.lit(False))).select("station_id")
    if start is None:
        begin = snapshots.agg(F.max("timestamp").alias("_start"))
        starts = attach_scalars(active, begin)
    else:
        starts = active.withColumn("_start", naive_time(start))
    starts = starts.withColumn("request_id", F.col("station_id"))
    history = newest_rows(snapshots.join(starts.select("station_id", "_start").distinct(), "station_id").where("timestamp < _start"))
    out = forecast_rows(model, starts, F.lit(hours), history, weather, lookback_hours=None)
    out = out.select("station_id", F.col("h").cast("int").alias("horizon_hours"), "target_time",
                     F.col("prediction").alias("predicted_demand"))
    return prediction_interval(out).drop("confidence_level")
