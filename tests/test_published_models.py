"""Scoring jobs use the models that training jobs published, and fit only when there is none."""

from __future__ import annotations

import json

import pytest

from stationflow import jobs
from stationflow.plans import training


def test_documents_hold_the_feature_rows(spark, tiny_dir):
    rows = {(r["station_id"], r["timestamp"]): r.asDict() for r in jobs.core_features(spark, tiny_dir).collect()}
    stored = jobs.pack_feature_json(spark, tiny_dir).collect()
    assert len(stored) == len(rows)
    for r in stored:
        row = rows[r["station_id"], r["timestamp"]]
        assert json.loads(r["feature_json"]) == {k: pytest.approx(v) for k, v in row.items() if k not in ("station_id", "timestamp")}
