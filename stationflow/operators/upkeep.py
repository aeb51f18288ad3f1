"""What the fleet's stock tells about repairs and about bikes that move without a trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars, naive_time
from stationflow.operators.episodes import state_spells
from stationflow.operators.series import chunked_forward_fill, chunked_window

MICROS_PER_HOUR = 3_600_000_000


def _micros(time) -> Column:
    return F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))


def _with_previous(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Adds each column's value one snapshot earlier as ``last_<column>``, and the snapshot's ``place`` in its series."""
    def previous(part, order):
        series = Window.partitionBy(*part).orderBy(*order)
        return {f"last_{c}": F.lag(c).over(series) for c in ("timestamp", *columns)} | {"place": F.col(order[0])}

    return chunked_window(snapshots, previous, 1)


def maintenance_backlog(snapshots: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per station, what is broken now, since when, and the hours of service that it cost in the last ``days``.

    Snapshots with an unknown number of disabled bikes or docks don't count.  A
    disabled count lasts until the station's next snapshot.
    """
    rows = snapshots if as_of is None else snapshots.where(F.col("timestamp") <= naive_time(as_of))
    end = (rows.agg(F.max("timestamp").alias("_end")) if as_of is None
           else rows.sparkSession.range(1).select(naive_time(as_of).alias("_end")))
    day = [c for c in rows.columns if c == "_chunk"]  # keeps the partitioning that deduplicated snapshots have
    rows = rows.where("bikes_disabled is not null and docks_disabled is not null").select(
        "station_id", "timestamp", *day, "bikes_disabled", "docks_disabled")
    begin = F.greatest(F.col("last_timestamp"), F.col("_end") - F.make_dt_interval(days=F.lit(days)))
    hours = F.greatest(_micros("timestamp") - _micros(begin), F.lit(0)) / MICROS_PER_HOUR
    cost = attach_scalars(_with_previous(rows, "bikes_disabled", "docks_disabled"), end).withColumn(
        "hours", F.when(F.col("last_timestamp").isNotNull(), hours).otherwise(0.0))
    newest = cost.groupBy("station_id").agg(
        F.max("timestamp").alias("timestamp"), *[F.max_by(c, "timestamp").alias(c) for c in ("bikes_disabled", "docks_disabled")],
        *[F.sum(F.coalesce(f"last_{kind}s_disabled", F.lit(0)) * F.col("hours")).alias(f"{kind}_hours") for kind in ("bike", "dock")])
    broken = F.when((F.col("bikes_disabled") > 0) | (F.col("docks_disabled") > 0), "broken").otherwise("sound")
    spells = state_spells(rows.select("station_id", "timestamp", *day, broken.alias("state")))
    lasting = spells.where("state = 'broken' and end_time is null").select("station_id", F.col("start_time").alias("broken_since"))
    return newest.join(lasting, "station_id", "left").select(
        "station_id", "timestamp", "bikes_disabled", "docks_disabled", "broken_since", "bike_hours", "dock_hours")


def unexplained_bike_moves(snapshots: DataFrame, rides: DataFrame) -> DataFrame:
    """Per station and day, the change in stock that trips don't explain.

    Departures and arrivals take the place of the newest snapshot before them, and
    so belong to the interval that the next snapshot closes.  They are counted per
    interval before they meet the snapshots.
    """
    stock = sum((F.coalesce(c, F.lit(0)).cast("bigint") for c in ("bikes_available", "bikes_disabled")), F.lit(0))
    day = [c for c in snapshots.columns if c == "_chunk"]
    placed = _with_previous(snapshots.select("station_id", "timestamp", *day, stock.alias("stock")), "stock")
    events = None
    for side, when, departures in (("start", "started_at", 1), ("end", "ended_at", 0)):
        own = rides.where(f"{side}_station_id is not null and {when} is not null").select(
            F.col(f"{side}_station_id").alias("station_id"), F.col(when).alias("_t"), F.lit(0).alias("_kind"),
            F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"))
        events = own if events is None else events.unionByName(own)
    marks = events.unionByName(placed.select("station_id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), "place"), allowMissingColumns=True)
    counted = chunked_forward_fill(marks, ["place"], "station_id", ["_t", "_kind"]).where("_kind = 0 and place is not null")
    counted = counted.groupBy("station_id", (F.col("place") + 1).alias("place")).agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    intervals = placed.where("last_timestamp is not null").join(counted, ["station_id", "place"], "left").na.fill(0, ["departures", "arrivals"])
    change = F.col("stock") - F.col("last_stock")
    moved = change + F.col("departures") - F.col("arrivals")
    return intervals.groupBy("station_id", F.to_date("timestamp").alias("date")).agg(
        F.sum(change).alias("stock_change"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.sum(F.greatest(moved, F.lit(0))).alias("bikes_brought"), F.sum(F.greatest(-moved, F.lit(0))).alias("bikes_taken"))
