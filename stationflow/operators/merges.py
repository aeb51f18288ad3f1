"""Keyed merges expressed as pure DataFrame functions.

Each merge returns the table after the merge; callers write the result as a
new snapshot (see :mod:`stationflow.sources.store`).  Ordering rules that a
database would apply row by row ("first write wins", "last event wins") are
per-key ``min_by``/``max_by`` aggregates, which Spark combines partially
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars, from_time, naive_time



def replay_prediction_log(predictions: DataFrame) -> DataFrame:
    """Apply logging events in ``(created_at, prediction_id)`` order as upserts.

    Keyed by ``(station_id, prediction_timestamp)``: the last event sets the
    estimate, model name and version; the actual comes from the first event
    and is never changed afterwards.
    """
    order = F.struct("created_at", "prediction_id")
    return predictions.groupBy("station_id", "prediction_timestamp").agg(
        F.max_by(F.struct("predicted_demand", "model_name", "model_version"), order).alias("_last"),
        F.min_by("actual_demand", order).alias("actual_demand"),
    ).select("station_id", "prediction_timestamp", "_last.predicted_demand", "_last.model_name",
             "_last.model_version", "actual_demand")


def backfill_actuals(predictions: DataFrame, snapshots: DataFrame, as_of=None,
                     hours: int = 24) -> DataFrame:
    """Fill missing actuals of recent predictions from the snapshot at exactly that time.

    Only predictions with a NULL actual (NaN is a value) and a target time in
    ``[as_of - hours, ...)`` are filled; ``updated`` marks changed rows.  The
    snapshot side is cut to the same time window before the join.
    """
    day = F.make_dt_interval(hours=F.lit(hours))
    if as_of is None:
        begin = predictions.agg((F.max("prediction_timestamp") - day).alias("_start"))
        preds, recent = predictions.withColumn("_start", begin.scalar()), from_time(snapshots, begin)
    else:
        preds = predictions.withColumn("_start", naive_time(as_of) - day)
        recent = snapshots.where(F.col("timestamp") >= naive_time(as_of) - day)
    start = F.col("_start")
    recent = recent.select(
        F.col("station_id").alias("_sid"), F.col("timestamp").alias("_ts"),
        F.col("bikes_available").cast("double").alias("_bikes"))
    cond = ((preds["station_id"] == recent["_sid"]) & (preds["prediction_timestamp"] == recent["_ts"])
            & preds["actual_demand"].isNull() & (preds["prediction_timestamp"] >= start))
    joined = preds.join(recent, cond, "left")
    updated = F.col("_bikes").isNotNull()
    return joined.select(
        *[c for c in predictions.columns if c != "actual_demand"],
        F.when(updated, F.col("_bikes")).otherwise(F.col("actual_demand")).alias("actual_demand"),
        updated.alias("updated"))


def split_by_station_reference(rows: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows naming a known station (exact text) and orphans naming none."""
    ids = stations.select("station_id").distinct()
    return rows.join(ids, "station_id", "left_semi"), rows.join(ids, "station_id", "left_anti")


def station_batch(info_rows: DataFrame) -> DataFrame:
    """The last complete element per station of parsed information payloads.

    ``info_rows`` are parsed elements with ``landed_at``, ``file_name`` and
    ``position``; elements missing any attribute are skipped.
    """
    complete = info_rows.where(
        F.col("station_id").isNotNull() & F.col("name").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & F.col("capacity").isNotNull())
    order = F.struct("landed_at", "file_name", "position")
    return complete.groupBy("station_id").agg(
        F.max_by(F.struct("name", "latitude", "longitude", "capacity"), order).alias("_b")
    ).select("station_id", "_b.*")


def upsert_stations(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Insert new stations, overwrite known ones, leave stations absent from the batch untouched.

    A batch station becomes active with ``updated_at = as_of`` and keeps its
    stored ``created_at``; a new one gets ``created_at = updated_at = as_of``.
    ``as_of`` is a literal time or a one-row DataFrame with column ``_as_of``.
    """
    b = batch.select(
        "station_id", F.col("name").alias("_name"),
        F.col("latitude").cast("decimal(10,8)").alias("_lat"),
        F.col("longitude").cast("decimal(11,8)").alias("_lon"),
        F.col("capacity").cast("int").alias("_cap"), F.lit(True).alias("_in_batch"))
    j = stored.join(b, "station_id", "full_outer")
    if isinstance(as_of, DataFrame):
        j = attach_scalars(j, as_of)
        as_of_col = F.col("_as_of")
    else:
        as_of_col = naive_time(as_of)
    hit = F.coalesce(F.col("_in_batch"), F.lit(False))
    return j.select(
        "station_id",
        F.when(hit, F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(hit, F.col("_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.col("_cap")).otherwise(F.col("capacity")).alias("capacity"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(hit, F.coalesce(F.col("created_at"), as_of_col)).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, as_of_col).otherwise(F.col("updated_at")).alias("updated_at"))


ARCHIVE_MEASURES = ["temperature", "humidity", "wind_speed", "precipitation", "weather_condition"]


def archive_weather_rows(parsed_archive: DataFrame) -> DataFrame:
    """Hourly archive rows as weather rows, one per timestamp (smallest response id).

    Humidity is rounded to an integer, halves away from zero.
    """
    one = parsed_archive.where(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(
        F.min_by(F.struct(
            F.col("temperature").cast("double").alias("temperature"),
            F.round(F.col("humidity")).cast("int").alias("humidity"),
            F.col("wind_speed").cast("double").alias("wind_speed"),
            F.col("precipitation").cast("double").alias("precipitation"),
            F.col("weather_condition").alias("weather_condition")), F.col("response_id")).alias("_a"))
    return one.select("timestamp", "_a.*")


def upsert_weather(stored: DataFrame, incoming: DataFrame, update_cols=ARCHIVE_MEASURES) -> DataFrame:
    """Upsert by timestamp: matched rows take ``update_cols`` from ``incoming``, NULLs included.

    ``stored`` is first reduced to one row per timestamp (smallest
    ``created_at, weather_id``).  Unmatched incoming rows become new rows with
    the other columns NULL.
    """
    order = F.struct("created_at", "weather_id")
    keep = ["temperature", "humidity", "wind_speed", "precipitation", "weather_condition",
            "feels_like", "pressure", "visibility"]
    s = stored.groupBy("timestamp").agg(F.min_by(F.struct(
        F.col("temperature").cast("double").alias("temperature"), F.col("humidity"),
        F.col("wind_speed").cast("double").alias("wind_speed"),
        F.col("precipitation").cast("double").alias("precipitation"), F.col("weather_condition"),
        F.col("feels_like").cast("double").alias("feels_like"), F.col("pressure"),
        F.col("visibility")), order).alias("_s")).select("timestamp", "_s.*")
    inc = incoming.select("timestamp", *[F.col(c).alias(f"_in_{c}") for c in update_cols],
                          F.lit(True).alias("_hit"))
    j = s.join(inc, "timestamp", "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("timestamp", *[
        (F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c)) if c in update_cols else F.col(c)).alias(c)
        for c in keep])

