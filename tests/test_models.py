"""Model-based scores: held-out accuracy and behaviour on rows built here."""

from __future__ import annotations

import datetime as dt
from fleetlake.plans import fleet


def test_next_day_risk_beats_chance_on_held_out_days(spark, medium_dir):
    rows = fleet.next_day_critical_risk_model(spark, medium_dir).collect()
    assert rows, "expected one score per vehicle"
    auc = rows[0].holdout_auc
    assert 0.5 < auc <= 1.0
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    assert len({r.vin for r in rows}) == len(rows)


def test_usage_clusters_cover_every_reporting_vehicle(spark, small_dir):
    out = fleet.fleet_usage_clusters(spark, small_dir)
    vins = fleet.fleet_readings(spark, small_dir).select("vin").distinct().count()
    assert out.count() == vins
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= set(range(4))
