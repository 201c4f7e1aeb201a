"""Nearest points, earlier readings, shared outages, shifts and summaries against brute force."""

import bisect
import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from helpers import duck
from tidemark.functions.geo import geodesic_m
from tidemark.operators.nearest import nearest_points
from tidemark.plans import signal_reports, spatial, stations, summaries
from tidemark.sources.tables import read_raw, read_signals

START = dt.datetime(2024, 2, 27)


def expected_nearest(places, points, k):
    """{place: [(distance, code)]}, nearest first."""
    def directions(rows):
        lat, lon = np.radians(np.array(rows, dtype=float)).T
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    places, found = list(places), {}
    towards = directions([p[1:] for p in points])
    for (lat, lon), own in zip(places, directions(places)):
        # Ten more than asked for, by their angle on a sphere, are measured exactly.
        near = [points[i] for i in np.argsort(-(towards @ own), kind="stable")[:k + 10]]
        metres = geodesic_m(lat, lon, np.array([p[1] for p in near]), np.array([p[2] for p in near]))
        found[lat, lon] = sorted(zip(metres.tolist(), [p[0] for p in near]))[:k]
    return found


def assert_nearest(rows, want):
    got = defaultdict(dict)
    for r in rows:
        got[r["latitude"], r["longitude"]][r["rank"]] = (r["distance_m"], r["station_code"])
    assert set(got) == set(want)
    for place, ranks in want.items():
        assert sorted(got[place]) == list(range(1, len(ranks) + 1))
        for rank, (metres, code) in enumerate(ranks, 1):
            assert abs(got[place][rank][0] - metres) < 1e-3
            others = [m for m, c in ranks if c != code]
            assert got[place][rank][1] == code or any(abs(m - metres) < 2e-3 for m in others) or rank == len(ranks)


def test_nearest_points_equal_brute_force_everywhere(spark):
    pick = random.Random(1)
    places = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(300)]
    places += [(90.0, 0.0), (-90.0, 33.0), (0.0, 180.0), (0.0, -180.0), (10.0, 539.5), (89.99, -179.99), (12.0, 34.0)]
    points = [(f"S{i:03}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(40)]
    points += [(f"T{i:03}", 12 + pick.gauss(0, 0.3), 34 + pick.gauss(0, 0.3)) for i in range(60)]
    points += [("U1", 12.0, 34.0), ("U0", 12.0, 34.0), ("V", 90.0, 12.0), ("W", 1.0, 179.9)]
    asked = spark.createDataFrame(places * 2 + [(None, 1.0), (91.0, 1.0), (1.0, float("nan"))], "latitude double, longitude double")
    odd = [("X1", None, 1.0), ("X2", 95.0, 1.0), ("X3", 1.0, float("inf"))]

    def table(rows):
        return spark.createDataFrame(rows + odd, "station_code string, latitude double, longitude double")
    rows = nearest_points(asked, table(points), "station_code", 3).collect()
    assert_nearest(rows, expected_nearest(places, points, 3))
    assert [r["station_code"] for r in sorted(rows) if r["latitude"] == 12.0 and r["rank"] < 3] == ["U0", "U1"]
    assert_nearest(nearest_points(asked, table(points[:2]), "station_code", 3).collect(), expected_nearest(places, points[:2], 3))
    assert nearest_points(asked, table([]), "station_code", 3).count() == 0


def feed(spark, readings):
    """Signals of made-up stations from (code, time, value)."""
    rows = [(f"{code}_{time:%Y-%m-%d %H:%M:%S}", time, value) for code, time, value in readings]
    return spark.createDataFrame(rows, "source_id string, timestamp timestamp_ntz, normalized_value double")


def test_shared_outages_equal_all_pairs(spark):
    pick, readings, outages = random.Random(2), [], defaultdict(list)
    for code in ("a", "b", "B_1", "c", "d"):
        time = START
        for _ in range(150):
            readings.append((code, time, None if pick.random() < 0.2 else 1.0))
            step = dt.timedelta(minutes=pick.choice([5, 10, 29, 30, 31, 200, 3000]))
            if step > dt.timedelta(minutes=30):
                outages[code].append((time, time + step))
            time += step
        outages[code].pop() if outages[code] and outages[code][-1][1] == time else None
    want = {}
    for a, b in itertools.combinations(sorted(outages), 2):
        shared = [(max(x[0], y[0]), min(x[1], y[1])) for x in outages[a] for y in outages[b]]
        shared = [(s, e) for s, e in shared if s < e]
        want[a, b] = (len(shared), sum((e - s).total_seconds() for s, e in shared) / 60, min(shared)[0])
    got = {(r[0], r[1]): tuple(r[2:]) for r in stations.shared_station_outages(feed(spark, readings)).collect()}
    assert got == want


def test_largest_shift_equals_a_plain_search(spark):
    pick, readings = random.Random(3), []
    for code, step in (("slow", 200), ("busy", 37), ("rare", 2000)):
        for i in range(500):
            value = pick.gauss(15 + 4 * (i > 300), 1)
            readings.append((code, START + dt.timedelta(minutes=step * i), pick.choice([value] * 9 + [999.0])))
    span, want = dt.timedelta(days=3), {}
    for code in ("slow", "busy", "rare"):
        own = [(t, v) for c, t, v in readings if c == code and -2 <= v <= 40]
        for time, _ in own:
            before = [v for t, v in own if time - span <= t < time]
            after = [v for t, v in own if time <= t < time + span]
            if min(len(before), len(after)) >= 30 // (1 + 9 * (code == "slow")):
                shift = np.mean(after) - np.mean(before)
                if code not in want or abs(shift) > abs(want[code][1]):
                    want[code] = (time, shift, np.mean(before), np.mean(after), len(before), len(after))
    busy = stations.station_temperature_shifts(feed(spark, readings)).collect()
    assert [r["station_code"] for r in busy] == ["busy"]
    slow = stations.station_temperature_shifts(feed(spark, readings).where("source_id LIKE 'slow%'"), least=3).collect()
    for row in busy + slow:
        time, *numbers = want[row["station_code"]]
        assert row["shift_time"] == time and np.allclose([row[i] for i in range(2, 7)], numbers)


def test_summaries_answer_periods_within_their_bounds(spark, small_dir):
    table = duck(small_dir)
    rows = summaries.summarise_any_period_job(spark, small_dir).collect()
    assert len({r["first_date"] for r in rows}) == 3
    for r in rows:
        span = f"FROM marine_signals WHERE feature_type = '{r['feature_type']}' AND CAST(timestamp AS DATE) BETWEEN '{r['first_date']}' AND '{r['last_date']}'"
        signals, sources = table.execute(f"SELECT count(*), count(DISTINCT source_id) {span}").fetchone()
        values = sorted(v for v, in table.execute(f"SELECT normalized_value {span} AND normalized_value IS NOT NULL").fetchall())
        assert (r["signals"], r["readings"]) == (signals, len(values))
        assert abs(r["distinct_sources"] - sources) <= max(2, 0.05 * sources)
        for name, q in summaries.QUANTILES.items():
            slack = 0.01 * len(values) + 1
            assert r[name] in values if values else r[name] is None
            if values:
                low, high = bisect.bisect_left(values, r[name]), bisect.bisect_right(values, r[name])
                assert low - slack <= q * len(values) <= high + slack


def test_totals_of_an_empty_table(spark, small_dir):
    rows = signal_reports.signal_totals_by_level(read_signals(spark, small_dir).where(F.lit(False))).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None, 0, 0, 0, None, None)]
    assert spatial.nearest_stations_job(spark, small_dir).count() > 0


def test_few_small_places_are_still_measured_by_several_tasks(spark):
    # All in one cell, and far too small to be split by size.
    places = spark.range(2000).selectExpr("10 + id / 10000 AS latitude", "20.0D AS longitude")
    points = spark.createDataFrame([("a", 10.0, 21.0), ("b", 11.0, 21.0)], "code string, latitude double, longitude double")
    measured = nearest_points(places, points, "code", 1)
    assert measured.count() == 2000
    cores = spark.sparkContext.defaultParallelism
    plan = measured._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [latitude" in plan and f"], {cores}" in plan
