"""Site grouping against union-find on all location pairs, and anomaly scores against pandas."""

import pandas as pd
from pyspark.sql import functions as F

from helpers import vincenty_m
from tidemark.operators.components import component_labels
from tidemark.plans import sites
from tidemark.sources.tables import read_signals


def test_components_on_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 130)] + [(200, 201)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.label for r in component_labels(df).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert all(got[j] == 100 for j in range(100, 130))
    assert got[200] == got[201] == 200


def test_sites_against_union_find(spark, small_dir):
    sig = read_signals(spark, small_dir)
    # Made-up extra points close to a stored location, to force links and a chain.
    base = sig.where(F.col("geom").isNotNull()).select("latitude", "longitude").first()
    extra = [(base.latitude + 0.0008 * k, base.longitude) for k in (1, 2, 3)]
    rows = [r.asDict() for r in sig.collect()]
    template = dict(rows[0])
    for i, (la, lo) in enumerate(extra):
        rows.append(dict(template, signal_id=10_000_000 + i, latitude=la, longitude=lo,
                         geom={"lon": lo, "lat": la}))
    df = spark.createDataFrame(rows, sig.schema)
    got = {(r.latitude, r.longitude): r for r in sites.colocated_site_groups(df).collect()}
    locs = sorted({(r["latitude"], r["longitude"]) for r in rows if r["geom"] is not None})
    parent = {p: p for p in locs}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for i, p in enumerate(locs):
        for q in locs[i + 1:]:
            if q[0] - p[0] > 0.002:
                break
            if vincenty_m(p[0], p[1], q[0], q[1]) <= 100:
                a, b = find(p), find(q)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in locs:
        groups.setdefault(find(p), []).append(p)
    assert set(got) == set(locs)
    for root, members in groups.items():
        site = min(members)
        for m in members:
            assert (got[m].site_latitude, got[m].site_longitude) == site
            assert got[m].locations == len(members)
    chained = got[extra[-1]]
    assert chained.locations >= 4


def test_anomaly_scores_against_pandas(spark, small_dir):
    sig = read_signals(spark, small_dir)
    got = {r.signal_id: r for r in sites.seasonal_anomaly_scores(sig).collect()}
    pdf = sig.toPandas()
    assert len(got) == len(pdf)
    pdf["lat_cell"] = (pdf["latitude"] // 1).astype(int)
    pdf["lon_cell"] = (pdf["longitude"] // 1).astype(int)
    pdf["month"] = pdf["timestamp"].dt.month
    v = pdf[pdf["normalized_value"].notna()]
    cell = v.groupby(["feature_type", "lat_cell", "lon_cell", "month"])["normalized_value"].agg(["count", "mean", "std"])
    for _, r in v.head(400).iterrows():
        c = cell.loc[(r.feature_type, r.lat_cell, r.lon_cell, r.month)]
        g = got[r.signal_id]
        if c["count"] >= 8 and c["std"] > 0:
            assert g.baseline_level == "cell_month"
            assert abs(g.z_score - (r.normalized_value - c["mean"]) / c["std"]) < 1e-6
    nulls = pdf[pdf["normalized_value"].isna()]["signal_id"]
    assert all(got[i].z_score is None and not got[i].is_anomaly for i in nulls)


def test_dense_cluster_and_threshold_neighbours(spark):
    import datetime as dt
    import random
    from tidemark.schema import SIGNAL_SCHEMA
    # Made-up positions: a jittered cluster of 60 points within a few metres,
    # one point 99.5 m north of the cluster's northmost point and one 100.6 m
    # north of that one, plus a pair straddling the antimeridian.
    rng = random.Random(3)
    lat0, lon0 = 45.0, 10.0
    pts = {(lat0 + rng.uniform(0, 4e-5), lon0 + rng.uniform(0, 4e-5)) for _ in range(60)}
    top = max(pts)
    step = 99.5 / 111_132.0
    far = (top[0] + step, top[1])
    pts.add(far)
    pts.add((far[0] + 100.6 / 111_132.0, top[1]))
    pts.update({(0.0, 179.9996), (0.0, -179.9997)})
    rows = []
    for i, (la, lo) in enumerate(sorted(pts)):
        rows.append((i, f"s{i}", dt.datetime(2024, 1, 1), la, lo, (lo, la), "f", 1.0, "r", 1, 0.9,
                     dt.datetime(2025, 1, 1)))
    df = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    got = {(r.latitude, r.longitude): (r.site_latitude, r.site_longitude, r.locations)
           for r in sites.colocated_site_groups(df).collect()}
    locs = sorted(pts)
    parent = {p: p for p in locs}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, p in enumerate(locs):
        for q in locs[i + 1:]:
            if vincenty_m(p[0], p[1], q[0], q[1]) <= 100:
                a, b = find(p), find(q)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in locs:
        groups.setdefault(find(p), []).append(p)
    for members in groups.values():
        for m in members:
            assert got[m] == (min(members)[0], min(members)[1], len(members))
    assert got[far][2] == 61
    assert got[(0.0, 179.9996)][2] == 2


def test_dense_square_compares_no_points(spark):
    # Made-up positions: 4,000 points spread evenly over a square of 100 m.
    points = spark.range(4000).select((F.lit(45.0) + F.rand(1) * 0.0009).alias("latitude"),
                                      (F.lit(10.0) + F.rand(2) * 0.00127).alias("longitude"))
    cells = sites.cells_of(sites.with_micro_cells(points))
    linked, undecided = sites.linked_cells(cells, sites.SITE_LINK_M)
    assert undecided.isEmpty()
    assert linked.select("label").distinct().count() == 1
