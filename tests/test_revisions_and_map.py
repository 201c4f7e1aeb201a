"""Revised readings against a plain rerun in Python, and the depth map against all well-cell pairs."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import vincenty_m
from tidemark.plans import wells

T0 = dt.datetime(2024, 1, 1)


def _signal(signal_id, source_id, value):
    return (signal_id, source_id, T0, 1.0, 2.0, (2.0, 1.0), "f", value, "r", 1, 0.9, T0)


def test_depth_map_against_all_pairs(spark):
    # Made-up wells: at a cell centre, around it, on both sides of the antimeridian, near a pole.
    places = [(10.125, 20.125), (10.2, 20.3), (10.4, 19.9), (0.1, 179.99), (0.1, -179.99), (0.1, 180.02), (89.9, 30.0)]
    rows = [(T0 + dt.timedelta(days=s), la, lo, float(3 * i + s)) for s in (0, 1) for i, (la, lo) in enumerate(places)
            for _ in range(1 + i % 2)]
    rows += [(T0, 10.2, 20.3, None), (T0, 95.0, 20.0, 1.0)]
    got = {(r.timestamp, r.cell_latitude, r.cell_longitude): (r.readings, r.depth_m) for r in wells.groundwater_depth_map(
        spark.createDataFrame(rows, "timestamp timestamp_ntz, latitude double, longitude double, normalized_value double")
    ).collect()}
    near = defaultdict(list)
    for t, la, lo, v in rows:
        if v is None or abs(la) > 90:
            continue
        for i in range(int(la * 4) - 4, int(la * 4) + 5):
            for j in range(-720, 720):
                cell = ((i + 0.5) / 4, (j + 0.5) / 4)
                if abs(cell[0]) < 90 and (la > 80 or min(abs(cell[1] - lo), 360 - abs(cell[1] - lo)) < 1):
                    d = vincenty_m(*cell, la, lo)
                    if d <= 50_000:
                        near[(t, *cell)].append((d, v))
    assert got.keys() == near.keys()
    for cell, found in near.items():
        exact = [v for d, v in found if d == 0]
        mean = sum(exact) / len(exact) if exact else sum(v / d ** 2 for d, v in found) / sum(1 / d ** 2 for d, _ in found)
        assert got[cell] == (len(found), pytest.approx(mean, rel=1e-6))
