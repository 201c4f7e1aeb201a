"""Queries without reference SQL, checked against exact or brute-force versions."""

from collections import defaultdict

from helpers import vincenty_m
from tidemark.plans import load, signal_reports, spatial
from tidemark.sources.tables import read_signals


def test_monthly_trend_near_point_against_brute_force(spark, small_dir):
    groups = defaultdict(list)
    for s in read_signals(spark, small_dir).collect():
        if s.normalized_value is None or s.geom is None:
            continue
        if vincenty_m(19.07, 72.87, s.geom.lat, s.geom.lon) <= 50_000:
            groups[(s.feature_type, s.timestamp.replace(day=1, hour=0, minute=0, second=0, microsecond=0))].append(
                s.normalized_value)
    got = {(r.feature_type, r.month): r for r in spatial.monthly_trend_near_point_job(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        mean = sum(vals) / len(vals)
        assert got[k].reading_count == len(vals)
        assert abs(got[k].avg_value - mean) <= 0.0005 + 1e-9
        if len(vals) == 1:
            assert got[k].stddev_value is None


def test_approx_distinct_sources_within_bound(spark, data_root):
    d = data_root + "/sf0.01"
    sig = read_signals(spark, d)
    from pyspark.sql import functions as F
    exact = {r.dataset_id: (r.n, r.d) for r in sig.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("source_id").alias("d")).collect()}
    for r in signal_reports.approx_distinct_sources_job(spark, d).collect():
        n, dist = exact[r.dataset_id]
        assert r.signals == n
        assert abs(r.distinct_sources - dist) <= (2 if dist < 40 else 0.05 * dist)


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    groups = defaultdict(list)
    for s in read_signals(spark, small_dir).collect():
        if s.normalized_value is not None:
            groups[(s.feature_type, s.timestamp.replace(day=1, hour=0, minute=0, second=0, microsecond=0))].append(
                s.normalized_value)
    for r in signal_reports.approx_value_quantiles_job(spark, small_dir).collect():
        vals = sorted(groups[(r.feature_type, r.month)])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert min(abs(p - target) for p in range(lo, hi + 1)) <= 0.01 * n + 1


def test_wkt_export_round_trips_over_the_table(spark, small_dir):
    geoms = {r.signal_id: r.geom for r in read_signals(spark, small_dir).collect()}
    for r in signal_reports.export_signals_wkt_job(spark, small_dir).collect():
        g = geoms[r.signal_id]
        if g is None:
            assert r.geom_wkt is None
            continue
        assert r.geom_wkt.startswith("POINT(") and "E" not in r.geom_wkt
        lon, lat = r.geom_wkt[6:-1].split(" ")
        assert float(lon) == g.lon and float(lat) == g.lat


def test_empty_columns_report(spark, small_dir):
    got = {(r.table_name, r.column_name) for r in load.empty_columns_report_job(spark, small_dir).collect()}
    assert ("station_readings", "visibility") in got and ("station_readings", "tide") in got
    assert all(t != "stations" or c not in ("station_code", "station_name") for t, c in got)
