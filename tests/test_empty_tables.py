"""Every report runs on empty tables (same schemas) and on single-row tables without failing."""

from __future__ import annotations

import os
import tempfile

import pytest

from stationflow import jobs
from tests.compare import TABLES

# Jobs that fit models need rows to learn from; they are checked elsewhere.
NEEDS_ROWS = {"train_boosted_trees", "feature_importance", "predict_batch", "forecast_horizon",
              "train_and_select_model", "batch_forecast", "rebalancing_alerts", "station_imbalance_forecast", "prepare_training_data",
              "core_features", "generate_core_features", "load_training_data"}
JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "stationflow.jobs"
              and getattr(jobs, n).__code__.co_varnames[:2] == ("spark", "data_dir")
              and n not in NEEDS_ROWS)


def _copy(spark, data_root, rows):
    folder = tempfile.mkdtemp(prefix=f"tables{rows}-")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
        df.orderBy(*df.columns[:1]).limit(rows).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    return _copy(spark, data_root, 0)


@pytest.fixture(scope="module")
def one_row_dir(spark, data_root):
    return _copy(spark, data_root, 1)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    getattr(jobs, name)(spark, empty_dir).collect()


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_one_row_tables(spark, one_row_dir, name):
    getattr(jobs, name)(spark, one_row_dir).collect()
