"""Distance joins on the WGS84 ellipsoid as grid-cell equi-joins.

A pair of points closer than the radius always shares a grid cell once
one side is replicated into every cell its radius box touches and the
other side sits in exactly its own cell. The join is then an ordinary
equi-join on the cell key (hash-partitioned, skew-split by adaptive
execution, or broadcast when the replicated side is small), followed by
the exact geodesic test on the candidates. No side is compared with all
of the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geo import MIN_CURVATURE_RADIUS, with_geodesic_distance, wrap_longitude

CELL_CHOICES = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0, 30.0)


def cell_size_for(radius_m: float) -> float:
    """A cell edge (degrees, dividing 360) of about twice the radius's angle."""
    target = 2.0 * math.degrees(radius_m / MIN_CURVATURE_RADIUS)
    for c in CELL_CHOICES:
        if c >= target:
            return c
    return CELL_CHOICES[-1]


def point_cell(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    """The single grid cell that contains a point."""
    return (F.floor(lat / F.lit(cell_deg)), F.floor(wrap_longitude(lon) / F.lit(cell_deg)))


def covering_cells(lat: Column, lon: Column, radius_m: float, cell_deg: float) -> Column:
    """Array of (cell_lat, cell_lon) structs touched by the radius box of a point."""
    n_lon = int(round(360.0 / cell_deg))
    half = n_lon // 2
    delta = math.degrees(radius_m / MIN_CURVATURE_RADIUS)
    lat_cells = F.sequence(F.floor((lat - F.lit(delta)) / F.lit(cell_deg)),
                           F.floor((lat + F.lit(delta)) / F.lit(cell_deg)))
    ratio = F.lit(math.sin(math.radians(delta))) / F.cos(F.radians(lat))
    reaches_pole = (F.abs(lat) + F.lit(delta) >= F.lit(90.0)) | (ratio >= F.lit(1.0))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(1.000001) + F.lit(1e-9)
    wlon = wrap_longitude(lon)
    lo = F.floor((wlon - dlon) / F.lit(cell_deg))
    hi = F.floor((wlon + dlon) / F.lit(cell_deg))
    all_lon = F.sequence(F.lit(-half).cast("long"), F.lit(n_lon - half - 1).cast("long"))
    spans_all = reaches_pole | ((hi - lo + 1) >= F.lit(n_lon))
    lon_cells = F.when(spans_all, all_lon).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi),
                                     lambda k: F.pmod(k + F.lit(half), F.lit(n_lon)) - F.lit(half))))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(
        lon_cells, lambda b: F.struct(a.alias("cell_lat"), b.alias("cell_lon")))))


def distance_join(small: DataFrame, big: DataFrame, radius_m: float,
                  small_lat: str, small_lon: str, big_lat: str, big_lon: str,
                  out: str = "distance_m", cell_deg: float | None = None,
                  broadcast_small: bool = False) -> DataFrame:
    """All (small row, big row) pairs whose geodesic distance is at most ``radius_m``.

    ``small`` is replicated into the cells its radius box covers, ``big``
    stays in its own cell. Column names of the two sides must not clash,
    except for the coordinate columns named here. Rows with NULL
    coordinates pair with nothing.
    """
    cell = cell_size_for(radius_m) if cell_deg is None else cell_deg
    s = (small.where(F.col(small_lat).isNotNull() & F.col(small_lon).isNotNull())
         .withColumn("_cell", F.explode(covering_cells(F.col(small_lat), F.col(small_lon), radius_m, cell)))
         .withColumn("_clat", F.col("_cell.cell_lat")).withColumn("_clon", F.col("_cell.cell_lon"))
         .drop("_cell"))
    b_lat, b_lon = point_cell(F.col(big_lat), F.col(big_lon), cell)
    b = (big.where(F.col(big_lat).isNotNull() & F.col(big_lon).isNotNull())
         .withColumn("_blat", b_lat).withColumn("_blon", b_lon))
    if broadcast_small:
        s = F.broadcast(s)
    pairs = b.join(s, (b["_blat"] == s["_clat"]) & (b["_blon"] == s["_clon"])).drop(
        "_blat", "_blon", "_clat", "_clon")
    with_d = with_geodesic_distance(pairs, small_lat, small_lon, big_lat, big_lon, out)
    return with_d.where(F.col(out) <= F.lit(float(radius_m)))
