"""Jobs that look back a few days push this bound into the scan of the history."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.functions.scalars import from_time
from stationflow.operators import merges, monitoring


def bounded_scans(df):
    """Scans in the plan of ``df`` that filter on the time itself, by a value or by a subquery of one value."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # filters in full
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"PushedFilters: .*GreaterThanOrEqual\(timestamp,(?:ScalarSubquery|\d{4}-)", plan)


def test_bounds_reach_the_scan(spark, tiny_dir):
    status = spark.read.parquet(f"{tiny_dir}/status_history.parquet")
    predictions = spark.read.parquet(f"{tiny_dir}/predictions.parquet")
    assert not bounded_scans(jobs.latest_per_station(spark, tiny_dir))
    for df in [monitoring.daily_missing_rates(status), monitoring.daily_volume_drop(status), jobs.scan_status_history(spark, tiny_dir),
               monitoring.daily_missing_rates(status, as_of=dt.datetime(2024, 5, 30)),
               jobs.scan_status_history(spark, tiny_dir, start="2024-05-25", end="2024-05-26"),
               merges.backfill_actuals(predictions, status)]:
        assert bounded_scans(df)


def scanned_rows(plan):
    """Rows that the scans below a node of an executed plan have returned."""
    name = plan.nodeName()
    if name.startswith("Scan"):
        return plan.metrics().apply("numOutputRows").value()
    inner = [plan.executedPlan()] if name.startswith("AdaptiveSparkPlan") else [plan.children().apply(k) for k in range(plan.children().size())]
    return sum(map(scanned_rows, inner))


def test_a_bound_skips_row_groups(spark, tmp_path):
    """Row groups outside the bound aren't read, where their statistics can be compared with it."""
    spark.range(200_000).repartitionByRange(50, "id").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    recent = from_time(rows, rows.agg((F.max("id") - 1000).alias("start")), "id")
    assert len(recent.collect()) == 1001
    assert scanned_rows(recent._jdf.queryExecution().executedPlan()) < 20_000
