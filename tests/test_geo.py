"""Geodesic distances, radius boxes, radius queries and distance joins."""

import math
import random

import pytest

from helpers import vincenty_m
from tidemark.functions.geo import radius_box, with_geodesic_distance
from tidemark.plans import spatial
from tidemark.sources.tables import read_signals, read_table


def _dms(d, m, s, neg):
    v = d + m / 60 + s / 3600
    return -v if neg else v


VECTORS = [
    (_dms(37, 57, 3.72030, True), _dms(144, 25, 29.52440, False),
     _dms(37, 39, 10.15610, True), _dms(143, 55, 35.38390, False), 54972.271),
    (19.076, 72.8777, 19.07, 72.87, 1047.781),
    (19.076, 72.8777, 24.4425, 72.42, 596100.747),
    (19.076, 72.8777, 28.09, 72.8777, 998334.812),
    (19.076, 72.8777, 37.24, 126.02, 5513651.967),
    (19.076, 72.8777, 23.445, -162.279, 12407871.668),
    (0.0, 0.0, 0.0, 1.0, 111319.491),
    (0.0, 0.0, 1.0, 0.0, 110574.389),
    (0.0, 179.5, 0.0, -179.5, 111319.491),
    (89.5, 0.0, 89.5, 180.0, 111693.951),
    (19.07, 72.87, 19.07, 72.87, 0.0),
    (19.07, 72.87, 19.07, 432.87, 0.0),
]


def test_distance_vectors(spark):
    df = spark.createDataFrame([v[:4] for v in VECTORS], "a double, b double, c double, d double")
    got = [r.distance_m for r in with_geodesic_distance(df, "a", "b", "c", "d").collect()]
    for g, v in zip(got, VECTORS):
        assert abs(g - v[4]) < 1e-3, (v, g)


def test_distance_matches_converged_formula(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-80, 80), rng.uniform(-180, 180), rng.uniform(-80, 80), rng.uniform(-180, 180))
           for _ in range(400)]
    pts = [p for p in pts if vincenty_m(*p) < 18_000_000]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    for row, p in zip(with_geodesic_distance(df, "a", "b", "c", "d").collect(), pts):
        assert abs(row.distance_m - vincenty_m(*p)) < 1e-3


def test_null_coordinates_give_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert with_geodesic_distance(df, "a", "b", "c", "d").first().distance_m is None


@pytest.mark.parametrize("lat0,lon0,radius", [(19.076, 72.8777, 1_000_000), (0.0, 179.9, 500_000),
                                              (85.0, 10.0, 800_000), (-60.0, -179.0, 300_000)])
def test_radius_box_keeps_every_true_match(spark, lat0, lon0, radius):
    rng = random.Random(11)
    pts = []
    deg = math.degrees(radius / 6_335_439) * 1.5
    for _ in range(3000):
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-deg, deg)))
        lon = lon0 + rng.uniform(-4 * deg, 4 * deg)
        lon = ((lon + 180) % 360) - 180
        pts.append((lat, lon))
    df = spark.createDataFrame(pts, "lat double, lon double")
    kept = {(r.lat, r.lon) for r in df.where(radius_box("lat", "lon", lat0, lon0, radius)).collect()}
    for p in pts:
        if vincenty_m(lat0, lon0, p[0], p[1]) <= radius:
            assert p in kept


def test_distance_filter_plan_stays_small(spark, small_dir):
    q = spatial.proximity_search(read_signals(spark, small_dir))
    assert len(q._jdf.queryExecution().optimizedPlan().toJSON()) < 2_000_000


def test_radius_filters_reach_the_scan(spark, small_dir):
    plan = spatial.region_time_search(read_signals(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "timestamp" in plan.split("PushedFilters")[1][:400]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _signals(spark, d):
    return [r.asDict() for r in read_signals(spark, d).collect()]


def test_proximity_search_against_brute_force(spark, small_dir):
    lon0, lat0, radius = 72.8777, 19.0760, 1_000_000
    want = {}
    for s in _signals(spark, small_dir):
        if s["normalized_value"] is None or s["geom"] is None:
            continue
        d = vincenty_m(lat0, lon0, s["geom"]["lat"], s["geom"]["lon"])
        if d <= radius:
            want[s["signal_id"]] = round(d / 1000.0)
    got = spatial.proximity_search(read_signals(spark, small_dir)).collect()
    assert {r.signal_id: r.distance_km for r in got} == want
    kms = [r.distance_km for r in got]
    assert kms == sorted(kms)


def test_region_time_search_against_brute_force(spark, small_dir):
    import datetime as dt
    lo, hi = dt.datetime(2020, 1, 1), dt.datetime(2022, 12, 31)
    want = set()
    for s in _signals(spark, small_dir):
        if s["geom"] is None or not (lo <= s["timestamp"] <= hi):
            continue
        if vincenty_m(19.07, 72.87, s["geom"]["lat"], s["geom"]["lon"]) <= 50_000:
            want.add(s["signal_id"])
    got = {r.signal_id for r in spatial.region_time_search(read_signals(spark, small_dir)).collect()}
    assert got == want


def test_region_time_search_boundaries(spark):
    import datetime as dt
    from tidemark.schema import SIGNAL_SCHEMA
    base = dict(source_id="x", latitude=19.07, longitude=72.87, geom=(72.87, 19.07), feature_type="f",
                normalized_value=None, source_reference="r", dataset_id=1, confidence_score=0.9,
                created_at=dt.datetime(2025, 1, 1))
    rows = []
    for i, ts in enumerate([dt.datetime(2022, 12, 31), dt.datetime(2022, 12, 31, 0, 0, 1),
                            dt.datetime(2020, 1, 1), dt.datetime(2019, 12, 31, 23, 59, 59)]):
        r = dict(base, signal_id=i, timestamp=ts)
        rows.append(tuple(r[f.name] for f in SIGNAL_SCHEMA.fields))
    df = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    assert sorted(r.signal_id for r in spatial.region_time_search(df).collect()) == [0, 2]


def test_signals_near_stations_against_brute_force(spark, small_dir):
    stations = [r.asDict() for r in read_table(spark, small_dir, "stations").collect()]
    want = set()
    for st in stations:
        if st["latitude"] is None or st["longitude"] is None:
            continue
        for s in _signals(spark, small_dir):
            if s["normalized_value"] is None or s["geom"] is None:
                continue
            if vincenty_m(st["latitude"], st["longitude"], s["geom"]["lat"], s["geom"]["lon"]) <= 25_000:
                want.add((st["station_code"], s["signal_id"]))
    got = spatial.signals_near_stations(read_table(spark, small_dir, "stations"), read_signals(spark, small_dir))
    assert {(r.station_code, r.signal_id) for r in got.collect()} == want


def test_distance_join_across_the_antimeridian(spark):
    from tidemark.operators.spatial_join import distance_join
    left = spark.createDataFrame([("a", 10.0, 179.99), ("b", 89.99, 0.0)], "code string, la double, lo double")
    right = spark.createDataFrame([(1, 10.0, -179.99), (2, 89.99, 180.0), (3, 10.0, 0.0)],
                                  "id long, rla double, rlo double")
    got = {(r.code, r.id) for r in distance_join(left, right, 5_000, "la", "lo", "rla", "rlo").collect()}
    assert got == {("a", 1), ("b", 2)}


def test_band_counts_against_brute_force(spark, small_dir):
    from collections import Counter
    want = Counter()
    for s in _signals(spark, small_dir):
        if s["normalized_value"] is None or s["geom"] is None:
            continue
        d = vincenty_m(19.076, 72.8777, s["geom"]["lat"], s["geom"]["lon"])
        if d <= 1_000_000:
            want[(s["feature_type"], int(d // 100_000))] += 1
    got = spatial.proximity_band_counts(read_signals(spark, small_dir)).collect()
    assert {(r.feature_type, r.band): r.signal_count for r in got} == dict(want)


def test_geodesic_distance_every_signal(spark, small_dir):
    got = {r.signal_id: r.distance_m for r in spatial.geodesic_distance(read_signals(spark, small_dir)).collect()}
    sigs = [s for s in _signals(spark, small_dir) if s["geom"] is not None]
    assert len(got) == len(sigs)
    for s in sigs[:300]:
        assert abs(got[s["signal_id"]] - vincenty_m(19.076, 72.8777, s["geom"]["lat"], s["geom"]["lon"])) < 1e-3


def test_nearly_antipodal_distances(spark):
    # Published values of hard pairs, the first point at (0, 0).
    expected = {(0.5, 179.5): 19936288.579, (0.5, 179.7): 19944127.421, (0.0, 180.0): 20003931.4586}
    schema = "signal_id long, geom struct<lon:double,lat:double>"
    df = spark.createDataFrame([(i, (lon, lat)) for i, (lat, lon) in enumerate([*expected, (10.0, 10.0)])], schema)
    got = {r.signal_id: r.distance_m for r in spatial.geodesic_distance(df, 0.0, 0.0).collect()}
    for i, metres in enumerate(expected.values()):
        assert abs(got[i] - metres) < 1e-3
    assert abs(got[3] - vincenty_m(0, 0, 10, 10)) < 1e-3
    within = spatial.within_radius(df, 0.0, 0.0, 19_940_000.0)
    assert {r.signal_id for r in within.collect()} == {0, 3}
