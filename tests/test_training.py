"""Training gives the same model on every cluster, and prepares its rows as stated."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.plans import training
from stationflow.plans.features import FEATURE_COLUMNS


def test_two_runs_and_two_layouts_agree(spark, tiny_dir, tmp_path):
    core = jobs.core_features(spark, tiny_dir)
    found = []
    for k, parts in enumerate([3, 3, 11]):  # rows arrive in other partitions, as from more cores
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        _, scored, _ = training.train_boosted_trees(spark, core.repartition(parts), f"{tmp_path}/{k}", trees=8, depth=4)
        found.append({(r["station_id"], r["timestamp"]): r["prediction"] for r in scored.collect()})
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1] == found[2] and len(set(found[0].values())) > 10


def test_prepared_rows(spark, tiny_dir):
    """Scaled by the training rows: there, every feature that varies has mean 0 and deviation 1."""
    rows = jobs.prepare_training_data(spark, tiny_dir).collect()
    snapshots = jobs.remove_zscore_outliers(spark, tiny_dir)
    labels = {(r["station_id"], r["timestamp"]): r["bikes_available"] for r in snapshots.collect()}
    assert {(r["station_id"], r["timestamp"]): r["label"] for r in rows} == labels
    split = {(r["station_id"], r["timestamp"]): r["split"] for r in rows}
    n, order = len(rows), sorted(split, key=lambda key: (key[1], key[0]))
    assert [split[k] for k in order] == ["train"] * int(n * 0.7) + ["validation"] * int(n * 0.15) + ["test"] * (n - int(n * 0.7) - int(n * 0.15))
    train = [r for r in rows if r["split"] == "train"]
    for c in FEATURE_COLUMNS:
        values = [r[c] for r in train]
        assert statistics.fmean(values) == pytest.approx(0, abs=1e-6), c
        assert statistics.pstdev(values) == pytest.approx(1, abs=1e-3) or len(set(values)) == 1, c


def test_a_store_that_exists_is_read(spark, tiny_dir, tmp_path):
    path = f"{tmp_path}/features"
    rows = jobs.generate_core_features(spark, tiny_dir, path)
    assert rows.count() == jobs.core_features(spark, tiny_dir).count()
    assert jobs.generate_core_features(spark, tiny_dir, path).count() == 0  # first write wins
    station = rows.agg(F.min("station_id")).first()[0]
    some = jobs.load_training_data(spark, tiny_dir, path, "2024-05-25", "2024-05-26", [station], include_target=False)
    plain = rows.where((F.col("station_id") == station) & F.col("timestamp").between(F.lit("2024-05-25").cast("timestamp_ntz"), F.lit("2024-05-26").cast("timestamp_ntz")))
    assert some.columns == ["station_id", "timestamp", *FEATURE_COLUMNS]
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, plain.select(*some.columns).collect())) != []
