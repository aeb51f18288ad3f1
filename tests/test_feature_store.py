"""Stored feature documents: flattening, and runs that add only what is missing."""

from __future__ import annotations

import json

import pytest

from stationflow import jobs
from stationflow.operators.documents import feature_columns, flatten_feature_documents

#: Made-up documents with the leaves they hold as (feature, kind, value).
DOCUMENTS = [
    ('{"bikes": {"lag": {"1h": 3}}, "sky": "Clear"}', [("bikes_lag_1h", "number", 3.0), ("sky", "string", "Clear")]),
    (' { "Sky" :\n"a \\"b\\" \\u00e9 \\ud83d\\ude00", " x ": null } ', [("Sky", "string", 'a "b" é 😀'), (" x ", "null", None)]),
    ('{"a": {"b": 1}, "a_b": 2}', [("a_b", "number", 2.0)]),
    ('{"a_b": 2, "a": {"b": 1}}', [("a_b", "number", 1.0)]),
    ('{"a": {"x": 1}, "a": {"y": true}, "z": {}}', [("a_x", "number", 1.0), ("a_y", "boolean", "true")]),
    ('{"list": [1, {"k": 2}], "f": false, "n": -1.5e3}', [("list", "array", None), ("f", "boolean", "false"), ("n", "number", -1500.0)]),
    ('{"text": "{\\"a\\": 1}", "": 0, "half": "\\ud800"}', [("text", "string", '{"a": 1}'), ("", "number", 0.0), ("half", "string", "�")]),
    ("{}", []), ("[1]", []), ("3", []), ("", []), (None, []), ('{"a": 1', []), ('{"a": NaN}', []), ('{"a": 1} x', []),
    (json.dumps({"k" * 9: "long " * 300_000}), [("k" * 9, "string", "long " * 300_000)]),
]


def test_documents_of_any_shape(spark):
    rows = spark.createDataFrame([(k, text, "v9", "clash") for k, (text, _) in enumerate(DOCUMENTS)],
                                 "feature_id long, feature_json string, feature_version string, `leaf name` string")
    found = flatten_feature_documents(rows).collect()
    got = sorted((r["feature_id"], r["feature"], r["kind"], str(r["number"] if r["kind"] == "number" else r["text"])) for r in found)
    assert got == sorted((k, name, kind, str(value)) for k, (_, leaves) in enumerate(DOCUMENTS) for name, kind, value in leaves)
    assert all(r["number"] is None or r["text"] is None for r in found) and {r["leaf name"] for r in found} == {"clash"}
    wide = feature_columns(flatten_feature_documents(rows), ["feature_id"]).where("feature_id = 0").first()
    assert wide["bikes_lag_1h"] == 3 and wide["a_b"] is None


def test_stored_documents(spark, tiny_dir):
    def leaves(value, name=""):
        if isinstance(value, dict):
            for key, inner in value.items():
                yield from leaves(inner, f"{name}_{key}" if name else key)
        else:
            yield name, value

    stored = spark.read.parquet(f"{tiny_dir}/features.parquet").collect()
    plain = {(r["feature_id"], name): value for r in stored for name, value in leaves(json.loads(r["feature_json"]))}
    found = {(r["feature_id"], r["feature"]): r["number"] if r["kind"] == "number" else r["text"]
             for r in jobs.flatten_feature_documents(spark, tiny_dir).collect()}
    assert found == plain and {r["feature_version"] for r in stored} == {"v0.9", "v1.0"}


@pytest.mark.parametrize("job", ["backfill_missing_features", "hourly_feature_update"])
def test_a_second_run_adds_nothing(spark, tiny_dir, tmp_path, job):
    added = str(tmp_path / "added")
    first = getattr(jobs, job)(spark, tiny_dir, added)
    documents = spark.read.parquet(added)
    assert 0 < first.count() == documents.count()
    row = first.orderBy("station_id", "timestamp").first().asDict()
    stored = json.loads(documents.orderBy("station_id", "timestamp").first()["feature_json"])
    assert stored == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in row.items() if k not in ("station_id", "timestamp")}
    assert getattr(jobs, job)(spark, tiny_dir, added).count() == 0


def test_audit_deals_documents_by_station_and_time(spark, tiny_dir):
    """Later steps group and join by these two alone, so dealing by more would move all documents again."""
    plan = jobs.feature_store_audit(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("feature_version" in line for line in dealt)
