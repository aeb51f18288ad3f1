"""Chunked windows with a halo equal plain per-series windows on sparse, multi-day series."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationflow.operators import series, windows

T = dt.datetime


@pytest.fixture(scope="module")
def sparse(spark):
    rnd = random.Random(11)
    rows = []
    for s in ("hot", "cold", "x"):
        t = T(2024, 1, 1)
        n = 900 if s == "hot" else 60
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 15, 15, 60, 60 * 20, 60 * 50]))
            rows.append((s, t, rnd.choice([None, rnd.randrange(-1, 40), rnd.randrange(0, 40)])))
    return spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz, v int")


def _plain(df, build):
    return df.withColumns(build(["station_id"], ["timestamp"]))


@pytest.mark.parametrize("lookback", [3, 24, 168])
def test_chunked_lags_and_frames_equal_plain_windows(spark, sparse, lookback):
    def build(part, order):
        cols = windows.lag_columns("v", (1, lookback), part, order)
        cols.update(windows.rolling_columns("v", (lookback + 1,), ("mean", "std", "min", "max"), part, order))
        return cols

    got = sorted(map(tuple, series.chunked_window(sparse, build, lookback).collect()))
    want = sorted(map(tuple, _plain(sparse, build).select(*series.chunked_window(sparse, build, lookback).columns).collect()))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5]
        for a, b in zip(g[5:], w[5:]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_chunked_forward_fill_equals_plain(spark, sparse):
    df = sparse.withColumn("v_lag_1h", F.col("v"))
    got = sorted(map(tuple, series.chunked_forward_fill(df, ["v_lag_1h"]).collect()))
    w = windows.series_window("station_id", ["timestamp"]).rowsBetween(-(10 ** 9), 0)
    want = sorted(map(tuple, df.withColumn("v_lag_1h", F.last("v_lag_1h", ignorenulls=True).over(w)).collect()))
    assert got == want
