"""Streams equal their batch forms, with late rows, repeated keys and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from stationflow.operators.aggregates import hourly_demand
from stationflow.plans.features import history_feature_columns
from stationflow.sources.tables import first_ingested
from stationflow.streaming import status as status_stream

T = dt.datetime
SCHEMA = status_stream.STATUS_SCHEMA


def _rows():
    # Made-up snapshots: two stations, a repeated key with different counts, late rows.
    rows, sid = [], 0
    for station in ("A", "B"):
        for i in range(30):
            ts = T(2024, 1, 1, 6) + dt.timedelta(minutes=15 * i)
            created = ts + dt.timedelta(seconds=30)
            if i in (5, 17):
                created = ts + dt.timedelta(days=2)
            sid += 1
            rows.append((sid, station, ts, (i * 7 + len(station)) % 23, 20, 0, 0, True, True, True, created))
    sid += 1
    rows.append((sid, "A", T(2024, 1, 1, 6, 15), 99, 1, 0, 0, True, True, True, T(2024, 1, 4)))
    return rows


@pytest.fixture(scope="module")
def landed(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    base = tempfile.mkdtemp(prefix="stream-")
    cuts = [T(2024, 1, 1, 9), T(2024, 1, 1, 12), T(2024, 1, 2), T(2024, 1, 5)]
    lo = T(2000, 1, 1)
    for i, hi in enumerate(cuts):
        part = df.where((df.created_at >= lo) & (df.created_at < hi))
        part.coalesce(1).write.parquet(f"{base}/staged/{i}")
        lo = hi
    return df, base, len(cuts)


def _land(spark, base, i):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(f"{base}/staged/{i}")
    fs = src.getFileSystem(conf)
    for st in fs.listStatus(src):
        if st.getPath().getName().endswith(".parquet"):
            dst = jvm.org.apache.hadoop.fs.Path(f"{base}/landing/{i}.parquet")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, st.getPath(), fs, dst, False, conf)


def test_stream_equals_batch_after_restart(spark, landed):
    df, base, n = landed
    for i in range(2):
        _land(spark, base, i)
    status_stream.run_status_stream(spark, f"{base}/landing", f"{base}/state", f"{base}/ckpt")
    for i in range(2, n):
        _land(spark, base, i)
    tables = status_stream.run_status_stream(spark, f"{base}/landing", f"{base}/state", f"{base}/ckpt")
    snaps = first_ingested(df)
    got = sorted(map(tuple, status_stream.stream_hourly_demand(tables).collect()))
    want = sorted(map(tuple, hourly_demand(snaps).select(
        "station_id", "hour", "avg_bikes_available", "min_bikes_available", "max_bikes_available",
        "stddev_bikes_available", "num_observations").collect()))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3:5] == w[3:5] and g[6] == w[6]
        assert g[2] == pytest.approx(w[2]) and (g[5] is None) == (w[5] is None)
    feats = {(r.station_id, r.timestamp): r for r in status_stream.stream_feature_refresh(tables).collect()}
    batch = snaps.withColumns(history_feature_columns()).collect()
    assert len(feats) == len(batch)
    for r in batch:
        f = feats[(r.station_id, r.timestamp)]
        assert f.bikes_lag_1h == (None if r.bikes_lag_1h is None else int(r.bikes_lag_1h))
        assert f.bikes_rolling_mean_6h == pytest.approx(r.bikes_rolling_mean_6h)
    latest = {r.station_id: r.timestamp for r in tables.current("latest", ["station_id"]).collect()}
    assert latest == {"A": T(2024, 1, 1, 13, 15), "B": T(2024, 1, 1, 13, 15)}
    # The repeated key keeps its first-ingested counts, not the late copy's.
    kept = tables.table("snapshots").where("station_id = 'A' AND timestamp = '2024-01-01 06:15:00'").collect()
    assert len(kept) == 1 and kept[0].bikes_available != 99


def test_rows_in_order_read_no_stored_history(spark, tmp_path, monkeypatch):
    """Features of snapshots that arrive in order come from the newest rows that the last batch handed on."""
    rows = [r for r in _rows() if r[-1] < T(2024, 1, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    tables = status_stream.StatusTables(spark, str(tmp_path))
    reads = []
    table = tables.table
    monkeypatch.setattr(tables, "table", lambda name, schema=None: reads.append(name) or table(name, schema))
    cuts = [T(2024, 1, 1), T(2024, 1, 1, 9), T(2024, 1, 1, 11), T(2024, 1, 2)]
    for k in range(3):
        part = df.where((df.timestamp >= cuts[k]) & (df.timestamp < cuts[k + 1]))
        reads.clear()
        tables._features(part, k)
        assert reads == []
    found = {(r.station_id, r.timestamp): r for r in status_stream.stream_feature_refresh(tables).collect()}
    batch = df.withColumns(history_feature_columns()).collect()
    assert len(found) == len(batch)
    for r in batch:
        own = found[r.station_id, r.timestamp]
        assert (own.bikes_lag_24h, own.docks_lag_6h) == (r.bikes_lag_24h, r.docks_lag_6h)
        assert own.bikes_rolling_mean_6h == pytest.approx(r.bikes_rolling_mean_6h)
