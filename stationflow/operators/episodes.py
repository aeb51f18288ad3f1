"""Spells of a station's series during which it stays in one state.

A spell may last for weeks, so it isn't bound to the time chunks that a station's
series is cut into.  Only the snapshots at which the state changes are kept; they
know their place in the series and the snapshot before them, so a spell is what
lies between two neighbouring changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.fleet import is_true
from stationflow.operators.series import chunked_window


def _before(column: str, part: list, order: list) -> Column:
    return F.lag(column).over(Window.partitionBy(*part).orderBy(*order))


def state_spells(states: DataFrame) -> DataFrame:
    """Longest unbroken spells of each station's ``state`` (never null), given per ``station_id`` and ``timestamp``.

    Returns ``state``, ``start_time``, ``last_time`` (first and last snapshot),
    ``end_time`` (the next snapshot, null for the newest spell) and ``n_snapshots``.
    """
    placed = chunked_window(states, lambda part, order: {
        "before": _before("state", part, order), "last_time": _before("timestamp", part, order), "place": F.col(order[0])}, 1)
    changes = placed.where("before is null or before <> state").select(
        "station_id", "timestamp", "state", F.col("timestamp").alias("end_time"), "last_time", "place")
    newest = states.groupBy("station_id").agg(F.max("timestamp").alias("last_time"), F.count("*").alias("place"))
    ends = newest.select("station_id", (F.col("last_time") + F.expr("INTERVAL 1 MICROSECOND")).alias("timestamp"),
                         F.lit(None).cast("string").alias("state"), F.lit(None).cast("timestamp_ntz").alias("end_time"), "last_time", "place")
    spells = chunked_window(changes.unionByName(ends), lambda part, order: {
        "spell": _before("state", part, order), "start_time": _before("timestamp", part, order), "first": _before("place", part, order)}, 1)
    return spells.where("spell is not null").select(
        "station_id", F.col("spell").alias("state"), "start_time", "last_time", "end_time", (F.col("place") - F.col("first")).alias("n_snapshots"))


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Every spell in which an operating station had no bikes (``empty``) or no free docks (``full``), and its length."""
    bikes, docks = F.col("bikes_available"), F.col("docks_available")
    operating = is_true("is_installed") & is_true("is_renting") & is_true("is_returning") & (bikes + docks > 0)
    day = [c for c in snapshots.columns if c == "_chunk"]  # keeps the partitioning that deduplicated snapshots have
    states = snapshots.where(operating).select(
        "station_id", "timestamp", *day, F.when(bikes == 0, "empty").when(docks == 0, "full").otherwise("stocked").alias("state"))
    micros = F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))
    return state_spells(states).where("state <> 'stocked'").withColumn("duration_minutes", micros / 60_000_000)
