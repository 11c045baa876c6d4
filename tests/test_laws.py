"""Laws and brute-force checks on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import urllib.parse
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, quality
from fleetlake.plans import fleet, vehicle_health
from fleetlake.sources.tables import read_table

D = "2026-03-15"


def test_quarantine_conserves_rows(spark, any_small_dir):
    tagged = vehicle_health.tagged_batch(spark, any_small_dir, D)
    report = {(r.dataset_name, r.metric_name): r.metric_value for r in vehicle_health.data_quality_report(spark, any_small_dir, D).collect()}
    rejects = vehicle_health.quarantine_rejects(spark, any_small_dir, D)
    per = {r.dataset_name: r["count"] for r in rejects.groupBy("dataset_name").count().collect()}
    clean = {
        quality.TELEMETRY: vehicle_health.clean_telemetry(spark, any_small_dir, D).count(),
        quality.SERVICE_EVENTS: vehicle_health.clean_service_events(spark, any_small_dir, D).count(),
        quality.DEALERS: vehicle_health.clean_dealer_directory(spark, any_small_dir).count(),
    }
    for name in quality.DATASETS:
        n_in = tagged[name].count()
        assert report[(name, "input_rows")] == n_in
        assert report[(name, "rejected_rows")] == per.get(name, 0)
        assert report[(name, "valid_rows")] + report[(name, "rejected_rows")] == n_in
        if name in clean:
            assert clean[name] == report[(name, "valid_rows")]
    assert rejects.where(F.col("record_json").isNull()).count() == 0


def test_enrichment_keeps_rows_and_summary_adds_up(spark, any_small_dir):
    readings = vehicle_health.clean_telemetry(spark, any_small_dir, D).count()
    enriched = vehicle_health.vehicle_health_enriched(spark, any_small_dir, D)
    assert enriched.count() == readings
    assert len(enriched.columns) == 35
    total = vehicle_health.daily_vehicle_health_summary(spark, any_small_dir, D).agg(F.sum("telemetry_event_count")).first()[0]
    assert (total or 0) == readings
    for name in ("enrich_with_vehicle", "enrich_with_service", "enrich_with_dealer", "flag_severity"):
        assert getattr(vehicle_health, name)(spark, any_small_dir, D).count() == readings


def _fleet_pd(spark, folder):
    return fleet.fleet_readings(spark, folder).toPandas()


def test_odometer_regressions_brute_force(spark, any_small_dir):
    f = _fleet_pd(spark, any_small_dir)
    f = f[f.odometer_km.notna()]
    per_time = f.groupby(["vin", "event_timestamp"]).odometer_km.max()
    expected = set()
    for vin, grp in f.groupby("vin"):
        times = per_time.loc[vin]
        for r in grp.itertuples():
            earlier = times[times.index < r.event_timestamp]
            if len(earlier) and r.odometer_km < earlier.iloc[-1]:
                expected.add((vin, r.event_timestamp, r.dtc_code, round(earlier.iloc[-1] - r.odometer_km, 6)))
    got = {
        (r.vin, pd.Timestamp(r.event_timestamp), r.dtc_code if r.dtc_code is not None else None, round(r.drop_km, 6))
        for r in fleet.odometer_regressions(spark, any_small_dir).collect()
    }
    norm = {(a, pd.Timestamp(b), c if isinstance(c, str) else None, d) for a, b, c, d in expected}
    assert got == norm


def test_trip_sessions_brute_force(spark, any_small_dir):
    f = _fleet_pd(spark, any_small_dir)
    expected = set()
    for vin, grp in f.groupby("vin"):
        times = sorted(set(grp.event_timestamp))
        start, prev = None, None
        trips = {}
        for t in times:
            if prev is None or (t - prev) > pd.Timedelta(minutes=30):
                start = t
            trips[t] = start
            prev = t
        g = grp.assign(trip=grp.event_timestamp.map(trips))
        for trip, tg in g.groupby("trip"):
            odo = tg.odometer_km.dropna()
            dist = round(odo.max() - odo.min(), 6) if len(odo) else None
            expected.add((vin, trip, tg.event_timestamp.max(), len(tg), dist))
    got = {
        (r.vin, pd.Timestamp(r.trip_start), pd.Timestamp(r.trip_end), r.reading_count,
         None if r.distance_km is None else round(r.distance_km, 6))
        for r in fleet.trip_sessions(spark, any_small_dir).collect()
    }
    assert got == expected


def test_time_since_last_service_brute_force(spark, any_small_dir):
    f = _fleet_pd(spark, any_small_dir)
    visits = fleet.service_visit_current_state(spark, any_small_dir).toPandas()
    visits = visits[visits.service_close_timestamp.notna()]
    by_vin = {v: g for v, g in visits.groupby("vin")}
    expected = []
    for r in f.itertuples():
        g = by_vin.get(r.vin)
        sid = None
        if g is not None:
            q = g[g.service_close_timestamp <= r.event_timestamp]
            if len(q):
                best = q.sort_values(["service_close_timestamp", "service_id"]).iloc[-1]
                sid = best.service_id
        expected.append((r.vin, r.event_timestamp, r.dtc_code if isinstance(r.dtc_code, str) else None, sid))
    got = [(r.vin, pd.Timestamp(r.event_timestamp), r.dtc_code, r.service_id)
           for r in fleet.time_since_last_service(spark, any_small_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_dtc_groups_brute_force(spark, any_small_dir):
    f = _fleet_pd(spark, any_small_dir)
    f = f[f.dtc_code.notna()]
    sets = f.groupby(["vin", "event_date"]).dtc_code.apply(lambda s: sorted(set(s)))
    support = defaultdict(int)
    for codes in sets:
        for i, a in enumerate(codes):
            for b in codes[i + 1:]:
                support[(a, b)] += 1
    parent = {c: c for c in set(f.dtc_code)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in support.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for c in parent:
        comps[find(c)].append(c)
    expected = {(c, min(m), len(m)) for m in comps.values() for c in m}
    got = {(r.dtc_code, r.group_code, r.group_size) for r in fleet.dtc_cooccurrence_groups(spark, any_small_dir).collect()}
    assert got == expected


def test_registry_history_matches_snapshots(spark, any_small_dir):
    hist = fleet.vehicle_registry_history(spark, any_small_dir).toPandas()
    raw = read_table(spark, any_small_dir, "vehicle_registry")
    attrs = cleaning.VEHICLE_ATTRIBUTES
    for d in ("2026-03-02", "2026-03-15", "2026-03-29"):
        snap = cleaning.clean_vehicle_registry(raw, d).toPandas().set_index("vin")[attrs]
        day = dt.date.fromisoformat(d)
        live = hist[(hist.valid_from <= day) & (hist.valid_to.isna() | (hist.valid_to.map(lambda x: x is not None and day < x)))]
        live = live.set_index("vin")[attrs]
        assert sorted(live.index) == sorted(snap.index)
        a = live.sort_index().astype(str)
        b = snap.sort_index().astype(str)
        assert (a.values == b.values).all()


def test_approximate_counts_within_tolerance(spark, any_small_dir):
    rows = fleet.approx_distinct_vehicles_by_model_day(spark, any_small_dir).collect()
    f = _fleet_pd(spark, any_small_dir)
    exact = f.groupby([f.event_date, f.vin.map(lambda v: v)]).size()
    models = fleet._models(spark, any_small_dir).toPandas().set_index("vin").model.to_dict()
    f["model"] = f.vin.map(lambda v: models.get(v))
    truth = f.groupby(["event_date", f.model.fillna("<null>")]).vin.nunique().to_dict()
    assert exact is not None
    for r in rows:
        t = truth[(r.event_date, r.model if r.model is not None else "<null>")]
        assert abs(r.approx_vehicle_count - t) <= max(1, 0.15 * t)


def _decode(v):
    return None if v == "__HIVE_DEFAULT_PARTITION__" else urllib.parse.unquote(v)


def test_discover_partitions_brute_force(spark, any_small_dir):
    keys = {"vehicle_telemetry_clean": ["business_date", "country"], "service_events_clean": ["business_date"],
            "vehicle_health_enriched": ["business_date", "model"], "daily_vehicle_health_summary": ["business_date", "model"],
            "service_kpi_summary": ["business_date", "region"], "rejects": ["business_date", "dataset_name"],
            "data_quality_report": ["business_date"]}
    listing = read_table(spark, any_small_dir, "storage_listing").toPandas()
    expected = defaultdict(lambda: [0, 0])
    prefix = "curated/vehicle-health/"
    for r in listing.itertuples():
        if not r.object_key.startswith(prefix):
            continue
        parts = r.object_key[len(prefix):].split("/")
        table, folders, name = parts[0], parts[1:-1], parts[-1]
        if table not in keys or len(parts) < 2 or not name or name[0] in "_.":
            continue
        ks = keys[table]
        if len(folders) != len(ks) or any("=" not in s or s.split("=", 1)[0] != k for s, k in zip(folders, ks)):
            continue
        vals = tuple(_decode(s.split("=", 1)[1]) for s in folders)
        expected[(table, vals)][0] += 1
        expected[(table, vals)][1] += r.size_bytes
    got = {(r.table_name, tuple(r.partition_values)): [r.file_count, r.total_bytes]
           for r in fleet.discover_partitions(spark, any_small_dir).collect()}
    assert got == dict(expected)
    catalog = read_table(spark, any_small_dir, "catalog_partitions").toPandas()
    registered = set()
    for r in catalog.itertuples():
        v2 = r.partition_value_2 if isinstance(r.partition_value_2, str) else None
        registered.add((r.table_name, (r.partition_value_1,) if len(keys.get(r.table_name, [1])) == 1 else (r.partition_value_1, v2)))
    new = {(r.table_name, tuple(r.partition_values)) for r in fleet.find_new_partitions(spark, any_small_dir).collect()}
    assert new == set(expected) - registered
    stale = {(r.table_name, tuple(r.partition_values)) for r in fleet.stale_registered_partitions(spark, any_small_dir).collect()}
    assert stale == registered - set(expected)


@pytest.mark.parametrize("name", ["unknown_vehicle_readings", "silent_vehicles", "top_dtc_codes_by_model",
                                  "approx_sensor_quantiles_by_model", "approx_service_duration_quantiles",
                                  "dealer_visit_ranking", "reject_reason_breakdown", "storage_layout_anomalies",
                                  "approx_sales_distinct_customers_by_month"])
def test_other_queries_run(spark, any_small_dir, name):
    df = getattr(fleet, name)(spark, any_small_dir)
    assert df.count() >= 0
