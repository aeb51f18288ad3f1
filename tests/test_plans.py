"""Plan guards and incremental refresh: the core jobs stay in the JVM and never join without keys."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators.aggregates import daily_station_stats
from stationflow.plans import ingestion
from stationflow.sources.tables import first_ingested, read_table

CORE_JOBS = ["hourly_demand", "daily_station_stats", "core_features", "lag_features", "rolling_features",
             "join_weather_nearest", "join_weather_by_hour", "latest_station_status", "hourly_trip_counts",
             "point_in_time_features", "chronological_split", "feature_drift", "top_stations",
             "full_feature_refresh", "impute_missing", "resolve_request_weather", "align_model_features",
             "iqr_outliers", "histogram", "holiday_features", "scan_status_history", "backfill_actuals"]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_plan_has_no_python_or_cartesian_product(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_incremental_daily_refresh_equals_full_recompute(spark, small_dir):
    status = read_table(spark, small_dir, "status_history")
    cut = status.agg(F.percentile_approx("created_at", 0.5)).first()[0]
    path = tempfile.mkdtemp(prefix="daily-") + "/stats"
    early = status.where(F.col("created_at") <= F.lit(cut))
    ingestion.refresh_daily_stats(spark, early, path)
    ingestion.refresh_daily_stats(spark, status, path)
    got = sorted(map(tuple, ingestion.read_daily_stats(spark, path).collect()))
    full = daily_station_stats(first_ingested(status)).select(
        "station_id", "date", "avg_bikes_available", "min_bikes_available", "max_bikes_available",
        "stddev_bikes_available", "num_observations")
    want = sorted(map(tuple, full.collect()))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3:5] == w[3:5] and g[6] == w[6]
        assert g[2] == pytest.approx(w[2]) and (g[5] is None) == (w[5] is None)


def test_explicit_as_of_parameters(spark, small_dir):
    from stationflow.functions.scalars import naive_time
    from stationflow.operators import merges, monitoring

    row = spark.range(1).select(naive_time(dt.datetime(2024, 1, 1, 8, 30)).alias("a"),
                                naive_time("2024-01-01 08:30:00").alias("b")).first()
    assert row.a == row.b == dt.datetime(2024, 1, 1, 8, 30)
    status = read_table(spark, small_dir, "status_history")
    evals = read_table(spark, small_dir, "model_evals")
    preds = read_table(spark, small_dir, "predictions")
    assert monitoring.daily_missing_rates(status, as_of=dt.datetime(2024, 6, 7, 23, 45)).count() == \
        monitoring.daily_missing_rates(status).count()
    assert monitoring.performance_degradation(evals, as_of=dt.date(2024, 6, 7)).count() > 0
    assert merges.backfill_actuals(preds, first_ingested(status), as_of="2024-06-08 00:00:00").count() == preds.count()
    scanned = jobs.scan_status_history(spark, small_dir, station_ids=["1000.00"], start="2024-06-01 00:00:00",
                                       end=dt.datetime(2024, 6, 2), closed=False)
    times = [r.timestamp for r in scanned.collect()]
    assert times and min(times) >= dt.datetime(2024, 6, 1) and max(times) < dt.datetime(2024, 6, 2)


def test_approximate_quartiles_stay_within_rank_error(spark, small_dir):
    exact = {r.column_name: r for r in jobs.describe_columns(spark, small_dir).collect()}
    approx = {r.column_name: r for r in jobs.describe_columns_approx(spark, small_dir).collect()}
    snaps = first_ingested(read_table(spark, small_dir, "status_history"))
    for col, a in approx.items():
        e = exact[col]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a.mean == pytest.approx(e.mean) and a.std == pytest.approx(e.std)
        values = sorted(r[0] for r in snaps.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        for q, got in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert got in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n
