"""What stations will need, from made-up forecasts and capacities."""

from __future__ import annotations

import pytest

from stationflow.operators.monitoring import station_imbalance_forecast


def test_needs_and_priorities(spark):
    forecasts = spark.createDataFrame([("A", 1, 0.5), ("B", 1, 19.0), ("C", 1, 10.0), ("D", 1, 5.0), ("A", 2, -1.0)],
                                      "station_id string, horizon_hours int, predicted_demand double").selectExpr("*", "timestamp_ntz'2024-01-01' as target_time")
    stations = spark.createDataFrame([("A", 10), ("B", 20), ("C", 20), ("D", 0)], "station_id string, capacity int")
    found = {(r["station_id"], r["horizon_hours"]): r for r in station_imbalance_forecast(forecasts, stations).collect()}
    expected = {("A", 1): (5.0, "bikes", 1.5, 1), ("B", 1): (95.0, "docks", 1.0, 2), ("C", 1): (50.0, "none", 0.0, 3),
                ("D", 1): (None, "none", 0.0, 4), ("A", 2): (-10.0, "bikes", 3.0, 1)}
    assert len(found) == len(expected)
    for key, (fill, need, shortfall, priority) in expected.items():
        r = found[key]
        assert (r["need"], r["priority"]) == (need, priority) and r["shortfall"] == pytest.approx(shortfall)
        assert r["fill_pct"] == (None if fill is None else pytest.approx(fill))
